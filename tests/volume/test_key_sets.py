"""Tests for filtering rows by a key set that is too large to broadcast."""

from haulhouse.operators.key_set import KeySet, BitmapFilter
from haulhouse.sources.scratch import ScratchSpace
from tests.helpers import assert_rows_equal, table
from tests.volume.meter import (
    TOTAL_TEXT_BYTES,
    ROW_COUNT,
    build_incompressible_text_sql,
    measure_shuffle_bytes,
)


def test_unmatched_rows_between_sparse_keys_are_not_shuffled(spark):
    df = spark.range(ROW_COUNT).selectExpr(
        "id * 101 AS id", f"{build_incompressible_text_sql('id')} AS note"
    )
    actual_rows = []
    with ScratchSpace(spark) as scratch:
        key_set = KeySet(spark.range(0, 300_000, 10), scratch)
        assert (
            measure_shuffle_bytes(
                spark, lambda: actual_rows.extend(key_set.select(df, "id").collect())
            )
            < TOTAL_TEXT_BYTES / 4
        )
    assert sorted(row.id for row in actual_rows) == list(
        range(0, ROW_COUNT * 101, 1010)
    )


def test_saturated_bitmap_filter_does_not_drop_or_duplicate_rows(spark):
    keys = [-(2**63), -65, -1, 2**63 - 1, *(7 * i**5 for i in range(100))]
    df = table(spark, "id bigint", zip([*keys, *keys, None]))
    with ScratchSpace(spark) as scratch:
        bitmap_filter = BitmapFilter(df, scratch, words=3)
        assert_rows_equal(bitmap_filter.select(df, "id"), zip(keys * 2))
        assert_rows_equal(
            bitmap_filter.mark(df, "id", "passes"),
            [*((key, True) for key in keys * 2), (None, False)],
        )
