"""Test quotient filters against Counter, and exact deduplication against hand-computed results and reference SQL."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulhouse.llm import exact_dedup, queries, runtime
from haulhouse.llm.quotient_filter import CountingQuotientFilter
from tests.helpers import assert_rows_equal, get_final_plan, run_sql, spark_settings
from tests.llm.corpus import make_documents_df, prose, with_extra_columns

FINGERPRINTS_STRATEGY = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1))
LONG_TEXT = prose(1, 200_000)
# Each case is (doc_id, text, doc_id retained for its group, group size, whether this row is retained).
CASES = [
    (1, "Same Text", 9, 3, False),
    (9, "SAME TEXT", 9, 3, True),
    (None, "same text", 9, 3, False),
    (2, "same text ", 2, 1, True),
    (3, "É", 3, 1, True),
    (3, "é", 3, 1, True),
    (4, None, 5, 2, False),
    (5, "", 5, 2, True),
    (6, "twice", 6, 2, True),
    (6, "twice", 6, 2, False),
    (7, LONG_TEXT + "a", 7, 1, True),
    (8, LONG_TEXT + "b", 8, 1, True),
    (None, "no id", None, 1, True),
]


@settings(deadline=None, database=None)
@given(st.lists(FINGERPRINTS_STRATEGY, min_size=1), st.sampled_from([1, 4, 9, 48, 64]))
def test_quotient_filter_merge_is_lossless(partitions, bits):
    partitions = [[value % 2**bits for value in partition] for partition in partitions]
    serialized = [
        CountingQuotientFilter.of(np.array(partition, np.uint64), bits).to_bytes()
        for partition in partitions
    ]
    merged = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, serialized)
    )
    all_values = [value for partition in partitions for value in partition]
    assert list(zip(*(array.tolist() for array in merged.items()))) == sorted(
        Counter(all_values).items()
    )
    assert (
        merged.to_bytes()
        == CountingQuotientFilter.of(np.array(all_values, np.uint64), bits).to_bytes()
    )


def test_hot_fingerprint_uses_one_slot():
    assert (
        len(CountingQuotientFilter.of(np.full(1_000_000, 7, np.uint64), 48).to_bytes())
        < 32
    )


def test_returns_only_duplicate_fingerprints(spark):
    fingerprints_df = spark.range(3000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 1, id % 2990) * 1001 AS fingerprint"
    )
    expected = [
        (value,)
        for (value,), count in Counter(fingerprints_df.collect()).items()
        if count > 1
    ]
    assert_rows_equal(
        exact_dedup.find_duplicate_fingerprints(fingerprints_df, 24, 7), expected
    )


@pytest.mark.parametrize("bits", [1, exact_dedup.FINGERPRINT_BITS])
def test_groups_are_exact_despite_fingerprint_collisions(spark, bits):
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, CASES), fingerprint_bits=bits
    )
    digests = [
        hashlib.sha256((case[1] or "").encode().lower()).hexdigest() for case in CASES
    ]
    assert_rows_equal(
        result_df,
        [(case[0], *case[2:], digest) for case, digest in zip(CASES, digests)],
    )


def test_deduplicates_skewed_input_without_window_or_broadcast(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    docs_df = spark.range(9000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id", "string(doc_id) AS text"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts_df = (
            exact_dedup.find_exact_duplicates(docs_df)
            .groupBy("group_size", "kept")
            .count()
        )
        assert_rows_equal(
            counts_df, [(1, True, 6000), (3000, True, 1), (3000, False, 2999)]
        )
        plan = get_final_plan(counts_df)
    assert "Window" not in plan
    assert "Broadcast" not in plan


def test_retained_rows_are_unchanged(spark):
    deduplicated_df = exact_dedup.drop_exact_duplicates(make_documents_df(spark, CASES))
    assert_rows_equal(
        deduplicated_df, with_extra_columns(case[:2] for case in CASES if case[-1])
    )


def test_handles_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, queries.EXACT_DUPLICATES_SQL)
    assert not all(row.kept for row in expected)
    assert_rows_equal(queries.exact_duplicates(spark, sample), expected)
