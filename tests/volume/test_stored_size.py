"""Tests for the on-disk size of tables."""

from haulhouse.sources.tables import write_table
from tests.volume.meter import (
    TOTAL_TEXT_BYTES,
    ROW_COUNT,
    build_incompressible_text_sql,
    measure_stored_bytes,
)


def test_non_repeating_text_is_compressed_on_disk(spark, tmp_path):
    write_table(
        spark.range(ROW_COUNT, numPartitions=1).selectExpr(
            f"{build_incompressible_text_sql('id')} AS note"
        ),
        f"{tmp_path}/notes",
    )
    assert measure_stored_bytes(tmp_path) < 0.7 * TOTAL_TEXT_BYTES
