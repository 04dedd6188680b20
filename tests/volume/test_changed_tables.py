"""Tests for the shuffle volume of reading a table with several uncompacted upserts."""

from haulhouse.sources.versioned import VersionedTable
from tests.helpers import assert_rows_equal
from tests.volume.meter import (
    TOTAL_TEXT_BYTES,
    ROW_COUNT,
    build_incompressible_text_sql,
    measure_shuffle_bytes,
)


def test_unselected_columns_are_not_shuffled(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), {"id": "bigint", "size": "int", "note": "string"}, ["id"]
    )
    for load_id, size_expr in enumerate(("1", "2", "if(id % 2 = 0, NULL, 3)"), start=1):
        versioned_table.upsert(
            spark.range(ROW_COUNT).selectExpr(
                "id",
                f"{size_expr} AS size",
                f"{build_incompressible_text_sql('id')} AS note",
            ),
            load_id,
        )
    actual_rows = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: actual_rows.extend(
                versioned_table.read().select("id", "size").collect()
            ),
        )
        < TOTAL_TEXT_BYTES / 4
    )
    assert_rows_equal(
        actual_rows,
        [(row_id, 3 if row_id % 2 else None) for row_id in range(ROW_COUNT)],
    )
