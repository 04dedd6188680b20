"""Streaming jobs for shipment status, daily delivery counts and shipment-to-dispatch matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    to_date,
    xxhash64,
)

from haulhouse.model.feeds import DISPATCH, SHIPMENT
from haulhouse.operators.joins import salted_join
from haulhouse.operators.key_set import KeySet
from haulhouse.operators.latest import get_latest_records
from haulhouse.operators.summaries import add_label_columns
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import LOAD_DATE, days_of, read_date_partitions, union_all
from haulhouse.sources.versioned import VersionedTable
from haulhouse.streaming.base import MicroBatchTable, StreamJob

# A delivery counts as reported late if it is first reported more than this many days after it took place.
REPORTING_WINDOW_DAYS = 3
# A dispatch matches a shipment row only if their load dates are at most this many days apart.
MATCHING_WINDOW_DAYS = 7


class ShipmentStatusStream(StreamJob):
    """Tracks each shipment's latest status and when it was first seen, last seen and first delivered."""

    feeds = (SHIPMENT,)

    _DECIDING = SHIPMENT.deciding("delivery_status", "delivery_date")

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        columns = {name: SHIPMENT.columns[name] for name in self._DECIDING}
        date_columns = dict.fromkeys(
            (LOAD_DATE, "first_seen", "first_delivered"), "date"
        )
        key = SHIPMENT.key
        self._status = VersionedTable(
            spark,
            f"{job_dir}/shipment_status",
            columns | date_columns,
            key,
            sort_by=key,
        )

    def read(self) -> DataFrame:
        return self._status.read().selectExpr(
            "shipment_id",
            "delivery_status",
            "delivery_date",
            "first_seen",
            f"{LOAD_DATE} AS last_seen",
            "first_delivered",
            "first_delivered IS NOT NULL AND NOT delivery_status <=> 'Delivered' AS reopened",
        )

    def process(self, raw_df: DataFrame, load: int) -> None:
        if self._status.has_load(load):
            return
        incoming_df = SHIPMENT.clean(raw_df).selectExpr(
            *self._DECIDING,
            LOAD_DATE,
            f"{LOAD_DATE} AS first_seen",
            f"if(delivery_status = 'Delivered', {LOAD_DATE}, NULL) AS first_delivered",
        )
        first_dates = expr(
            "struct(min(first_seen) AS first_seen, min(first_delivered) AS first_delivered) AS firsts"
        )
        with ScratchSpace(self.spark) as scratch:
            # A stored row summarizes its shipment's history, so it can be deduplicated along with the incoming rows.
            existing_df = KeySet(incoming_df.select("shipment_id"), scratch).select(
                self._status.read(), "shipment_id"
            )
            latest_df = get_latest_records(
                incoming_df.unionByName(existing_df), "shipment_id", first_dates
            )
            self._status.upsert(
                latest_df.select(*self._DECIDING, LOAD_DATE, "firsts.*"), load
            )


class DailyDeliveriesStream(StreamJob):
    """Counts distinct delivered shipments per delivery day, and how many of them were reported late."""

    feeds = (SHIPMENT,)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        report_schema = {
            "shipment_id": "bigint",
            "delivery_day": "date",
            "is_late": "boolean",
        }
        count_schema = {
            "delivery_day": "date",
            "shipments": "bigint",
            "reported_late": "bigint",
        }
        key = ["shipment_id", "delivery_day"]
        self._reports = VersionedTable(
            spark, f"{job_dir}/reports", report_schema, key, sort_by=key
        )
        self._counts = VersionedTable(
            spark, f"{job_dir}/daily_counts", count_schema, ["delivery_day"]
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def process(self, raw_df: DataFrame, load: int) -> None:
        """Update the counts before upserting the reports, so a retry between the two writes finds the same changes."""
        if self._reports.has_load(load):
            return
        with ScratchSpace(self.spark) as scratch:
            changes_df = scratch.keep(self._news(raw_df, scratch))
            if not self._counts.has_load(load):
                deltas_df = changes_df.selectExpr(
                    "delivery_day",
                    "bigint(was_late IS NULL) AS shipments",
                    "bigint(is_late) - bigint(was_late <=> true) AS reported_late",
                )
                by_day = deltas_df.unionByName(self._counts.read()).groupBy(
                    "delivery_day"
                )
                self._counts.overwrite(
                    by_day.agg(
                        *(F.sum(name).alias(name) for name in deltas_df.columns[1:])
                    ),
                    load,
                )
            self._reports.upsert(changes_df.drop("was_late"), load)

    def _news(self, raw_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the delivery reports that are new or have changed from late to on time."""
        delivered_df = SHIPMENT.clean(raw_df).where(
            "delivery_status = 'Delivered' AND shipment_id IS NOT NULL"
        )
        reports_df = (
            delivered_df.groupBy(
                "shipment_id", to_date("delivery_date").alias("delivery_day")
            )
            .agg(F.min(LOAD_DATE).alias("reported_on"))
            .selectExpr(
                *self._reports.key,
                f"datediff(reported_on, delivery_day) > {REPORTING_WINDOW_DAYS} AS is_late",
            )
            .where("is_late IS NOT NULL")
        )
        existing_df = KeySet(delivered_df.select("shipment_id"), scratch).select(
            self._reports.read(), "shipment_id"
        )
        joined_df = reports_df.join(
            existing_df.withColumnRenamed("is_late", "was_late"),
            self._reports.key,
            "left",
        )
        return joined_df.where("was_late IS NULL OR (was_late AND NOT is_late)")


class DispatchMatchStream(StreamJob):
    """Joins shipments to dispatches to check whether the assigned driver is the one dispatched.

    A stream-stream join would keep all rows for a shipment ID in one task's state and drop rows
    behind the watermark. Instead, incoming rows are stored partitioned by load date, and each micro-batch
    is batch-joined with the partitions in its matching window. Salting spreads hot keys across tasks.
    """

    feeds = (SHIPMENT, DISPATCH)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        assignment_columns = {
            "assigned_driver_id": "bigint",
            "driver_id": "bigint",
            "truck_id": "string",
        }
        date_columns = {"shipment_batch": "date", "dispatch_batch": "date"}
        match_schema = {
            "shipment_id": "bigint",
            **date_columns,
            **assignment_columns,
            "driver_matches": "boolean",
        }
        self._arrival = {
            "feed": "string",
            "shipment_id": "bigint",
            **assignment_columns,
            "salt": "bigint",
            "increment": "bigint",
        }
        self._matches = MicroBatchTable(spark, f"{job_dir}/matches", match_schema)

    def read(self) -> DataFrame:
        return self._matches.read()

    def process(self, raw_df: DataFrame, load: int) -> None:
        path = f"{self.folder}/arrivals"
        # Persist the salt so that a retried task partitions rows the same way as its first attempt.
        salted_df = raw_df.withColumns(
            {"salt": xxhash64(monotonically_increasing_id()), "increment": lit(load)}
        )
        writer = salted_df.select(*self._arrival, LOAD_DATE).write.partitionBy(
            LOAD_DATE, "increment"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(path, "overwrite")

        window_dates = {
            day + timedelta(offset)
            for day in days_of(raw_df)
            for offset in range(-MATCHING_WINDOW_DAYS, MATCHING_WINDOW_DAYS + 1)
        }
        stored_df = read_date_partitions(self.spark, path, self._arrival, window_dates)
        current_df = stored_df.where(f"increment = {load}")
        previous_df = stored_df.where(f"increment < {load}")
        # Emit each match in the micro-batch in which the later of its two rows arrived.
        self._matches.append(
            self._pairs(current_df, stored_df).union(
                self._pairs(previous_df, current_df)
            ),
            load,
        )

    def _combine(self, *raw_dfs: DataFrame) -> DataFrame:
        return union_all(
            add_label_columns(feed.clean(df), feed=feed.name)
            for feed, df in zip(self.feeds, raw_dfs)
        )

    @staticmethod
    def _pairs(
        shipment_source_df: DataFrame, dispatch_source_df: DataFrame
    ) -> DataFrame:
        shipments_df = shipment_source_df.where(f"feed = '{SHIPMENT.name}'").selectExpr(
            "shipment_id",
            "salt",
            f"{LOAD_DATE} AS shipment_batch",
            "assigned_driver_id",
        )
        dispatches_df = dispatch_source_df.where(
            f"feed = '{DISPATCH.name}'"
        ).selectExpr(
            "shipment_id",
            "salt",
            f"{LOAD_DATE} AS dispatch_batch",
            "driver_id",
            "truck_id",
        )
        joined_df = salted_join(shipments_df, dispatches_df, "shipment_id", "salt")
        in_window_df = joined_df.where(
            f"abs(datediff(shipment_batch, dispatch_batch)) <= {MATCHING_WINDOW_DAYS}"
        )
        return in_window_df.withColumn(
            "driver_matches", expr("assigned_driver_id = driver_id")
        )
