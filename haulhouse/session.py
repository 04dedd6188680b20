"""Spark session configuration and a helper for running independent jobs concurrently."""

import warnings
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Applied only where the cluster or the caller has not already set a value.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions at lower thresholds, even if that introduces an extra shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile methods above this size, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike the INT96 default, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every row is stored once per layer, and zstd produces much smaller files than Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # Listing a few months of date partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Let each task keep one writer open per date partition, up to this limit, to avoid sorting and spilling by date.
    "spark.sql.maxConcurrentOutputFileWriters": "128",
}

# Above this many partitions Spark reports only average shuffle block sizes, which hides skew from AQE.
_MAX_EXACT_STATS_PARTITIONS = 2000
_SKEWED_BLOCK_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

# These only take effect at application startup.
STARTUP_SETTINGS = {_SKEWED_BLOCK_FACTOR_KEY: "2"}

MAX_CONCURRENT_JOBS = 16

T = TypeVar("T")


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the default settings and set the session time zone to UTC, which all warehouse dates use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if _shuffle_stats_hide_skew(spark):
        warnings.warn(
            f"start Spark with {_SKEWED_BLOCK_FACTOR_KEY}=2, or joins will not split hot keys",
            stacklevel=1,
        )
    return spark


def _shuffle_stats_hide_skew(spark: SparkSession) -> bool:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        num_partitions > _MAX_EXACT_STATS_PARTITIONS
        and float(spark.conf.get(_SKEWED_BLOCK_FACTOR_KEY, None) or 0) <= 0
    )


def get_or_create_session(app_name: str = "haulhouse") -> SparkSession:
    """Configure and return the active session or a new one. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return configure_session(SparkSession.getActiveSession() or builder.getOrCreate())


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs in a thread pool so that small tables don't leave the cluster idle.

    Results are returned in submission order. If a job fails, its exception is raised after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
