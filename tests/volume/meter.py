"""Helpers for measuring a job's shuffle writes and storage size."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from haulhouse.plans.silver import build_silver_views
from haulhouse.sources.tables import Layer
from tests.helpers import make_raw_feeds, spark_settings

ROW_COUNT = 1000
TEXT_BYTES = 4096
# Approximate bytes written by a single shuffle with one long string per row.
TOTAL_TEXT_BYTES = ROW_COUNT * TEXT_BYTES


def build_incompressible_text_sql(seed: str) -> str:
    """Return a SQL expression for a synthetic string, derived from ``seed``, that barely compresses in a shuffle."""
    return f"array_join(transform(sequence(1, {TEXT_BYTES // 32}), part -> md5(concat({seed}, '/', part))), '')"


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job with automatic broadcast joins disabled and return the shuffle bytes it writes."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bytes_before = get_total_shuffle_bytes()
        job()
        return get_total_shuffle_bytes() - bytes_before


def measure_stored_bytes(directory: Path) -> int:
    """Return the total size in bytes of the data files under a directory."""
    return sum(file.stat().st_size for file in directory.rglob("part-*"))


def make_valid_shipment_tables(
    spark: SparkSession, pickup_point: str = "'A'", goods: str = "'Tea'"
) -> Layer:
    """Build silver tables of synthetic shipments that all qualify for the fact table.

    ``pickup_point`` and ``goods`` are SQL string expressions that may reference the numeric ``id`` column.
    """
    route_exprs = [
        f"{pickup_point} AS pickup_point",
        "'B' AS delivery_point",
        "'2026-01-01' AS delivery_date",
    ]
    exprs_by_table = {
        "shipment": ["id AS shipment_id", "id AS tender_id", *route_exprs],
        "internal_shipment": ["id AS internal_shipment_id"],
        "tender": [
            "id AS tender_id",
            "0L AS client_id",
            f"{goods} AS product_description",
        ],
        "client": ["0L AS client_id"],
    }

    def populate_table(name: str, empty_df: DataFrame) -> DataFrame:
        if name not in exprs_by_table:
            return empty_df
        df = spark.range(ROW_COUNT, numPartitions=1).selectExpr(
            *exprs_by_table[name], "DATE'2026-01-01' AS load_date"
        )
        return empty_df.unionByName(df, allowMissingColumns=True)

    return build_silver_views(make_raw_feeds(spark).map(populate_table))
