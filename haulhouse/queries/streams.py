"""Queries that replay an archive through the streaming jobs in several increments, with a restart in between."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from haulhouse.model.feeds import SHIPMENT, TENDER
from haulhouse.plans.archive import open_archive
from haulhouse.sources.scratch import new_folder
from haulhouse.sources.tables import LOAD_DATE
from haulhouse.streaming.base import StreamJob
from haulhouse.streaming.dimensions import DriverDimensionStream, VehicleStatusStream
from haulhouse.streaming.landing import BronzeStream, SilverStream
from haulhouse.streaming.replay import Schedule, in_order, replay, scattered
from haulhouse.streaming.shipments import (
    DailyDeliveriesStream,
    DispatchMatchStream,
    ShipmentStatusStream,
)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream shipments into Bronze and return row and ID counts per load date."""
    bronze_df = _replay_archive(
        spark, data_dir, partial(BronzeStream, feed=SHIPMENT), in_order
    )
    return bronze_df.groupBy(LOAD_DATE).agg(
        expr("count(1) AS row_count"),
        expr("count_if(shipment_id IS NULL) AS null_id_rows"),
        expr("count(DISTINCT shipment_id) AS shipments"),
    )


def stream_silver_tender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tenders as they arrive, quarantining rejected rows, and return the Silver table."""
    return _replay_archive(
        spark, data_dir, partial(SilverStream, feed=TENDER), scattered
    )


def stream_dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the driver dimension from out-of-order changes."""
    return _replay_archive(spark, data_dir, DriverDimensionStream, scattered)


def stream_shipment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each shipment's latest status and milestones from out-of-order records."""
    return _replay_archive(spark, data_dir, ShipmentStatusStream, scattered)


def stream_vehicle_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each vehicle's status history, correcting it for late-arriving records."""
    return _replay_archive(spark, data_dir, VehicleStatusStream, scattered)


def stream_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered shipments per day, counting each once despite duplicate or late records."""
    return _replay_archive(spark, data_dir, DailyDeliveriesStream, scattered)


def stream_dispatch_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shipment and dispatch rows that arrive within a week of each other and flag whether their drivers match."""
    return _replay_archive(spark, data_dir, DispatchMatchStream, in_order)


def _replay_archive(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[SparkSession, str], StreamJob],
    schedule: Schedule,
) -> DataFrame:
    work_dir = new_folder(spark, "stream")
    return replay(
        job_factory(spark, f"{work_dir}/job"),
        open_archive(spark, data_dir),
        f"{work_dir}/replay",
        schedule,
    )
