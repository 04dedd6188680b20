"""Streaming jobs that maintain dimensions from changes that may arrive out of order.

A micro-batch may contain only part of a day, and ties within a day are broken by comparing full Silver
rows. Both jobs therefore store the deduplicated rows, sorted so that a batch reads only the keys it affects.
Merging into these rows is idempotent, which makes retries safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from haulhouse.model.feeds import DRIVER, VEHICLE
from haulhouse.model.star import DIM_DRIVER
from haulhouse.operators.dimensions import build_scd2_versions
from haulhouse.operators.key_set import KeySet
from haulhouse.operators.latest import get_latest_records, deduplicate_daily
from haulhouse.operators.merge import merge
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import LOAD_DATE
from haulhouse.sources.versioned import VersionedTable
from haulhouse.streaming.base import StreamJob


class DriverDimensionStream(StreamJob):
    """Maintains the SCD Type 1 driver dimension. The latest record is chosen by load date, not arrival order."""

    feeds = (DRIVER,)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        columns = {
            "driver_key": "bigint",
            **DRIVER.columns,
            LOAD_DATE: "date",
            "effective_date": "date",
        }
        self._drivers = VersionedTable(
            spark,
            f"{job_dir}/dim_driver",
            columns,
            DRIVER.key,
            "driver_key",
            DRIVER.key,
        )

    def read(self) -> DataFrame:
        validity_columns = {
            "expiry_date": lit(None).cast("date"),
            "is_current": lit(True),
        }
        return (
            self._drivers.read()
            .withColumns(validity_columns)
            .select(*DIM_DRIVER.columns)
        )

    def process(self, raw_df: DataFrame, load: int) -> None:
        if self._drivers.has_load(load):
            return
        incoming_df = DRIVER.clean(raw_df).withColumn("effective_date", col(LOAD_DATE))
        with ScratchSpace(self.spark) as scratch:
            existing_df = KeySet(incoming_df.select("driver_id"), scratch).select(
                self._drivers.read(), "driver_id"
            )
            candidates_df = incoming_df.unionByName(existing_df.drop("driver_key"))
            latest_df = get_latest_records(
                candidates_df, "driver_id", F.min("effective_date").alias("first_day")
            )
            updates_df = latest_df.drop("effective_date").withColumnRenamed(
                "first_day", "effective_date"
            )
            merge(self._drivers, updates_df, DRIVER.key, load, replacing=existing_df)


class VehicleStatusStream(StreamJob):
    """Maintains each vehicle's SCD Type 2 status history. A late row may split, merge or shift periods."""

    feeds = (VEHICLE,)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        daily_schema = {**VEHICLE.columns, LOAD_DATE: "date"}
        period_schema = {
            "vehicle_id": "string",
            "vehicle_status": "string",
            "effective_date": "date",
            "expiry_date": "date",
        }
        self._days = self._by_vehicle("daily_states", daily_schema, LOAD_DATE)
        self._periods = self._by_vehicle(
            "status_periods",
            {**period_schema, "is_current": "boolean"},
            "effective_date",
        )

    def read(self) -> DataFrame:
        return self._periods.read().drop("vehicle_hash")

    def process(self, raw_df: DataFrame, load: int) -> None:
        if self._periods.has_load(load):
            return
        incoming_df = VEHICLE.clean(raw_df).withColumn(
            "vehicle_hash", xxhash64("vehicle_id")
        )
        with ScratchSpace(self.spark) as scratch:
            affected_keys = KeySet(incoming_df.select("vehicle_hash"), scratch)
            existing_daily_df, existing_periods_df = (
                affected_keys.select(table.read(), "vehicle_hash")
                for table in (self._days, self._periods)
            )
            daily_df = scratch.keep(
                deduplicate_daily(
                    incoming_df.unionByName(existing_daily_df), "vehicle_id"
                )
            )
            merge(
                self._days, daily_df, self._days.key, load, replacing=existing_daily_df
            )
            statuses_df = daily_df.select(*self._days.key, "vehicle_status")
            periods_df = build_scd2_versions(
                statuses_df, "vehicle_id", ["vehicle_status"]
            )
            merge(
                self._periods,
                periods_df,
                self._periods.key,
                load,
                replacing=existing_periods_df,
            )

    def _by_vehicle(
        self, table_name: str, columns: dict[str, str], date_column: str
    ) -> VersionedTable:
        """Return a table keyed by vehicle and date. IDs are strings, so sorting and lookups use their numeric hash."""
        key = ["vehicle_hash", "vehicle_id", date_column]
        return VersionedTable(
            self.spark,
            f"{self.folder}/{table_name}",
            {key[0]: "bigint", **columns},
            key,
            sort_by=key,
        )
