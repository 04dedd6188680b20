"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from haulhouse.llm import jaccard, queries
from haulhouse.llm.prefix_filter import FREQUENCY_SLOTS, TokenizedDocument, PrefixFilter
from tests.helpers import assert_rows_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_extra_columns,
)
from tests.llm.test_words import shingles

FREQUENCIES = np.random.default_rng(0).integers(0, 3, FREQUENCY_SLOTS, np.uint8)


def brute_force_groups(sets: list[set], threshold_percent: int) -> list[int]:
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= threshold_percent * len(
            sets[i] | sets[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = [f"new{rng.randrange(3)}"] * rng.randrange(2)
    return " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=12),
    st.sampled_from([1, 50, 80, 100]),
)
def test_prefix_filter_preserves_connected_components(sets, threshold_percent):
    docs = [
        TokenizedDocument(doc_id, np.array(sorted(tokens), np.uint64))
        for doc_id, tokens in enumerate(sets)
    ]
    component_ids = dict(
        PrefixFilter(threshold_percent, FREQUENCIES).connect(
            docs, [], among_residents=True
        )
    )
    assert [
        component_ids.get(doc_id, doc_id) for doc_id in range(len(sets))
    ] == brute_force_groups(sets, threshold_percent)


def test_additional_token_orderings_prune_more_candidate_pairs():
    prefix_filter = PrefixFilter(80, FREQUENCIES)
    rng = np.random.default_rng(0)
    sets = [
        np.sort(rng.choice(200, 30, replace=False)).astype(np.uint64) for _ in range(60)
    ]
    prefixes = [
        [set(tokens[selection]) for selection in prefix_filter.prefixes(tokens)]
        for tokens in sets
    ]
    overlaps = [
        [bool(a & b) for a, b in zip(*pair)] for pair in combinations(prefixes, 2)
    ]
    assert sum(map(all, overlaps)) < 0.5 * sum(
        by_ordering[0] for by_ordering in overlaps
    )


def test_groups_match_brute_force_with_small_cell_size(spark):
    rng = Random(0)
    original = prose(1, 90)
    excluded_original = prose(2, 90)
    shared_passage = prose(3, 60)
    window_words = prose(4, 300).split()
    texts = [original] * 20 + [
        apply_random_edits(original, rng.randrange(7), rng) for _ in range(70)
    ]
    texts += [apply_random_edits(excluded_original, 3, rng) for _ in range(70)]
    texts += [
        f"{prose(seed, rng.randrange(25))} {shared_passage}" for seed in range(10, 60)
    ]
    texts += [" ".join(window_words[start : start + 49]) for start in range(0, 250, 5)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
    ]
    rng.shuffle(texts)

    sets = list(map(shingles, texts))
    expected = zip(range(len(texts)), map(len, sets), brute_force_groups(sets, 80))
    assert_rows_equal(
        jaccard.find_similarity_groups(
            make_documents_df(spark, enumerate(texts)), cell_documents=3
        ),
        expected,
    )


def test_retains_one_row_per_group_and_preserves_columns(spark):
    long_text = prose(1, 120_000)
    partial_match = f"{long_text[:300_000]} {prose(2, 60_000)}"
    retained_rows = [
        ("a", long_text),
        ("c", partial_match),
        ("d", None),
        ("e", ""),
        (None, long_text),
        ("f", "x"),
    ]
    rows = [
        *retained_rows,
        ("b", f"{long_text[5000:]} tail"),
        ("f", "x"),
        ("g", "X"),
        ("g", "X"),
    ]
    assert_rows_equal(
        jaccard.drop_near_duplicates(make_documents_df(spark, rows, pa.string())),
        with_extra_columns(retained_rows),
    )


def test_handles_empty_input(spark):
    assert jaccard.find_similarity_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, queries.NEAR_DUPLICATE_GROUPS_SQL)
    assert any(row.doc_id != row.component_id for row in expected)
    assert_rows_equal(queries.near_duplicate_groups(spark, sample), expected)
