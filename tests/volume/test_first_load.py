"""Tests that the initial load uses the same range partitions to join and write the fact table."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, input_file_name, spark_partition_id

from haulhouse.operators import ranges
from haulhouse.plans.gold.load import StarSchemaLoader
from haulhouse.plans.gold.store import StarSchema
from tests.helpers import assert_rows_equal, table
from tests.volume.meter import (
    TOTAL_TEXT_BYTES,
    ROW_COUNT,
    build_incompressible_text_sql,
    measure_shuffle_bytes,
    make_valid_shipment_tables,
)


def assert_balanced_range_partitions(
    partitioned_ids_df: DataFrame, num_partitions: int, rows_per_partition: int
) -> None:
    stats_df = (
        partitioned_ids_df.toDF("part", "id")
        .groupBy("part")
        .agg(F.min("id"), F.max("id"), count("*"))
    )
    partition_stats = sorted(row[1:] for row in stats_df.collect())
    assert len(partition_stats) == num_partitions
    assert all(lower[1] < higher[0] for lower, higher in pairwise(partition_stats))
    assert all(
        abs(row_count - rows_per_partition) <= 5 for *_, row_count in partition_stats
    )


def test_joined_fact_is_not_reshuffled_on_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGE_ROWS", ROW_COUNT // 4)
    status_override = {
        "delivery_status": expr(build_incompressible_text_sql("shipment_id"))
    }
    silver = make_valid_shipment_tables(spark).map(
        lambda name, df: df.withColumns(status_override) if name == "shipment" else df
    )
    star = StarSchema(spark, str(tmp_path))
    assert (
        measure_shuffle_bytes(
            spark, lambda: StarSchemaLoader(star, silver).run(["fact_shipments"])
        )
        < 1.5 * TOTAL_TEXT_BYTES
    )
    assert star.read("fact_shipments").count() == ROW_COUNT
    assert_balanced_range_partitions(
        star.read("fact_shipments").select(input_file_name(), "shipment_id"),
        4,
        ROW_COUNT // 4,
    )


def test_range_partitions_are_balanced_for_skewed_ids(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGE_ROWS", 20)
    ids = [-(2**63), 2**63 - 1, *(i**9 for i in range(-20, 98))]
    notes_df = table(
        spark,
        "id bigint, note string",
        [(row_id, str(row_id)) for row_id in [*ids[::2], 5]],
    )
    joined_df = ranges.join_range_partitioned(
        table(spark, "id bigint", zip(ids)), "id", [notes_df]
    )
    assert_rows_equal(
        joined_df,
        [(row_id, str(row_id) if row_id in ids[::2] else None) for row_id in ids],
    )
    assert_balanced_range_partitions(
        joined_df.select(spark_partition_id(), "id"), 6, 20
    )
