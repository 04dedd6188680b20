"""Shared query inputs, built as views over a feed archive."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from haulhouse.plans.archive import open_archive
from haulhouse.plans.silver import build_silver_views
from haulhouse.reports.mart import Mart
from haulhouse.sources.tables import LOAD_DATE, Layer

# Incremental jobs process an archive in two runs: load dates before this date, then the rest.
CUTOVER_DATE = date(2026, 2, 1)


def open_silver(spark: SparkSession, data_dir: str) -> Layer:
    """Return Silver views that clean the archive on the fly."""
    return build_silver_views(open_archive(spark, data_dir))


def open_mart(spark: SparkSession, data_dir: str) -> Mart:
    """Return a data mart that computes the star schema's data from the archive on the fly."""
    return Mart(open_silver(spark, data_dir))


def split_by_load_date(layer: Layer, cutover: date) -> tuple[Layer, Layer]:
    """Split a layer into rows loaded before ``cutover`` and rows loaded on or after it."""
    is_before_cutover = col(LOAD_DATE) < cutover
    return layer.where(is_before_cutover), layer.where(~is_before_cutover)
