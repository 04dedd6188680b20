"""The feed archive: one Parquet table per feed, ``raw_<feed>.parquet``, containing all historical deliveries.

An archive can be used directly in place of Bronze, or exported back to CSV files.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulhouse.model.feeds import FEEDS
from haulhouse.plans.bronze import Bronze
from haulhouse.session import configure_session, run_concurrently
from haulhouse.sources.landing import write_csv, write_daily_csv
from haulhouse.sources.tables import LOAD_DATE, Layer, days_of, to_schema_ddl

BATCH_DATE = "batch_date"


def open_archive(spark: SparkSession, archive_dir: str) -> Layer:
    """Open the archived raw feeds as a layer, renaming the arrival date ``batch_date`` to ``load_date``."""

    def read_feed(feed_name: str) -> DataFrame:
        schema = to_schema_ddl({**FEEDS[feed_name].raw_columns, BATCH_DATE: "date"})
        df = spark.read.schema(schema).parquet(f"{archive_dir}/raw_{feed_name}.parquet")
        return df.withColumnRenamed(BATCH_DATE, LOAD_DATE)

    return Layer(configure_session(spark), read_feed)


def export_csv(
    raw: Layer,
    landing_dir: str,
    feeds: Iterable[str] = FEEDS,
    by_day: bool = True,
    gzip: bool = False,
) -> None:
    """Export feeds as CSV to a new landing directory, partitioned by day or as one undated delivery per feed."""

    def export_feed(feed_name: str) -> None:
        if by_day:
            write_daily_csv(raw[feed_name], f"{landing_dir}/{feed_name}", gzip)
        else:
            write_csv(
                raw[feed_name].drop(LOAD_DATE), f"{landing_dir}/{feed_name}", gzip
            )

    run_concurrently(
        raw.spark, [partial(export_feed, feed_name) for feed_name in feeds]
    )


def restore_bronze(raw: Layer, bronze: Bronze, feeds: Iterable[str] = FEEDS) -> None:
    """Load archived rows directly into Bronze, bypassing CSV and overwriting the matching load dates."""

    def restore_feed(feed_name: str) -> None:
        bronze.store(feed_name, raw[feed_name], days_of(raw[feed_name]))

    run_concurrently(
        raw.spark, [partial(restore_feed, feed_name) for feed_name in feeds]
    )
