"""Replay archived rows through a streaming job to backfill its table or test checkpoint recovery."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from haulhouse.session import run_concurrently
from haulhouse.sources.files import StoragePath
from haulhouse.sources.tables import LOAD_DATE, Layer, days_of
from haulhouse.streaming.base import StreamJob

# Takes a feed's rows and the number of batches, and returns each row's zero-based batch index.
Schedule = Callable[[DataFrame, int], Column]


def in_order(rows: DataFrame, num_batches: int) -> Column:
    """Assign whole days to batches in chronological order."""
    load_dates = days_of(rows)
    start_dates = [
        load_dates[len(load_dates) * i // num_batches]
        for i in range(1, num_batches)
        if load_dates
    ]
    return sum(
        ((col(LOAD_DATE) >= start_date).cast("int") for start_date in start_dates),
        lit(0),
    )


def scattered(rows: DataFrame, num_batches: int) -> Column:
    """Assign rows to batches by hash, so that each day spans all batches and most rows arrive out of order."""
    return pmod(xxhash64(*rows.columns), lit(num_batches))


def replay(
    job: StreamJob,
    raw_layer: Layer,
    work_dir: str,
    schedule: Schedule = in_order,
    num_batches: int = 3,
) -> DataFrame:
    """Replay all raw rows of the job's feeds and return its output. ``work_dir`` must be a new directory.

    The query is stopped before the last batch arrives and then restarted from its checkpoint.
    """
    spark = raw_layer.spark
    feed_names = [feed.name for feed in job.feeds]

    def stage_feed(feed_name: str) -> None:
        scheduled_df = raw_layer[feed_name].withColumn(
            "increment", schedule(raw_layer[feed_name], num_batches)
        )
        scheduled_df.write.partitionBy("increment").parquet(
            f"{work_dir}/waiting/{feed_name}"
        )
        StoragePath(spark, f"{work_dir}/inbox/{feed_name}").make_folder()

    def publish_batch(batch_index: int) -> None:
        for feed_name in feed_names:
            staged_dir = StoragePath(
                spark, f"{work_dir}/waiting/{feed_name}/increment={batch_index}"
            )
            if staged_dir.exists():
                staged_dir.move_to(f"{work_dir}/inbox/{feed_name}/{batch_index}")

    run_concurrently(
        spark, [partial(stage_feed, feed_name) for feed_name in feed_names]
    )
    for first_batch, *remaining_batches in filter(
        None, (range(num_batches - 1), [num_batches - 1])
    ):
        publish_batch(first_batch)
        query = job.writer(f"{work_dir}/inbox").start()
        try:
            query.processAllAvailable()
            for batch_index in remaining_batches:
                publish_batch(batch_index)
                query.processAllAvailable()
        finally:
            query.stop()
    return job.read()
