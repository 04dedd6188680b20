"""Tests for the shuffle volume and accuracy of distinct key counts."""

import pytest

from haulhouse.operators.constraints import count_distinct
from tests.helpers import table
from tests.volume.meter import measure_shuffle_bytes


def test_consecutive_keys_shuffle_less_than_one_byte_each(spark):
    keys_df, counts = spark.range(200_000), []
    assert (
        measure_shuffle_bytes(
            spark, lambda: counts.append(count_distinct(keys_df, ["id"]))
        )
        < 200_000
    )
    assert counts == [200_000]


@pytest.mark.parametrize(
    "key", [["id"], ["id", "flag"], ["string(id)", "flag"], ["try_cast(id AS int)"]]
)
def test_distinct_count_is_exact(spark, key):
    ids = [None, -(2**63), 2**63 - 1, 2**32, *range(-130, 130)]
    df = table(
        spark,
        "id bigint, flag boolean",
        zip(ids * 2, [True, False, None, True, True] * len(ids)),
    )
    assert (
        count_distinct(df, key)
        == df.selectExpr(f"count(DISTINCT {', '.join(key)})").first()[0]
    )
    assert count_distinct(df.limit(0), key) == 0
