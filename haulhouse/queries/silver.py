"""Queries that clean an archive's feeds into Silver and document the resulting tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulhouse.model.feeds import FEEDS
from haulhouse.plans import dictionary
from haulhouse.plans.archive import export_csv, open_archive, restore_bronze
from haulhouse.plans.bronze import Bronze, csv_tables
from haulhouse.plans.daily_silver import DailySilver
from haulhouse.plans.silver import (
    SilverLog,
    build_silver_views,
    get_current_records,
    refresh_silver,
    write_silver,
)
from haulhouse.queries.inputs import CUTOVER_DATE, open_silver, split_by_load_date
from haulhouse.sources.scratch import new_folder
from haulhouse.sources.tables import LOAD_DATE, write_table


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all twelve Silver tables from CSV files and return the row count reconciliation."""
    work_dir = new_folder(spark, "silver")
    export_csv(open_archive(spark, data_dir), f"{work_dir}/bronze", by_day=False)
    refresh_silver(
        csv_tables(spark, f"{work_dir}/bronze"),
        f"{work_dir}/silver",
        f"{work_dir}/logs",
    )
    return SilverLog(spark, f"{work_dir}/logs").reconciliation()


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all Silver tables and return how many of them retained every Bronze row."""
    work_dir = new_folder(spark, "silver")
    refresh_silver(
        open_archive(spark, data_dir), f"{work_dir}/silver", f"{work_dir}/logs"
    )
    return SilverLog(spark, f"{work_dir}/logs").totals()


def silver_incremental_load(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Load Silver in two increments, interrupting and resuming the second, and return the log per table and day."""
    work_dir = new_folder(spark, "silver")
    initial_batch, incremental_batch = split_by_load_date(
        open_archive(spark, data_dir), cutover
    )
    bronze = Bronze(spark, f"{work_dir}/bronze")

    restore_bronze(initial_batch, bronze)
    DailySilver(spark, f"{work_dir}/silver").load(bronze.tables(), bronze.deliveries)

    restore_bronze(incremental_batch, bronze)
    first_half_feeds = list(FEEDS)[: len(FEEDS) // 2]
    DailySilver(spark, f"{work_dir}/silver").load(
        bronze.tables(), bronze.deliveries, first_half_feeds
    )

    resumed_loader = DailySilver(spark, f"{work_dir}/silver")
    resumed_loader.load(bronze.tables(), bronze.deliveries)
    return resumed_loader.reconciliation()


def _refresh_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Overwrite one Silver table, along with its rule report and reconciliation, and return the stored rows."""
    work_dir = new_folder(spark, "silver")
    silver = refresh_silver(
        open_archive(spark, data_dir),
        f"{work_dir}/silver",
        f"{work_dir}/logs",
        [table_name],
    )
    return silver[table_name].drop(LOAD_DATE)


def silver_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles that have an ID, with service times parsed and status and type standardized."""
    return _refresh_table(spark, data_dir, "vehicle")


def silver_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trucks that have an ID, with negative mileage set to null and engine types standardized."""
    return _refresh_table(spark, data_dir, "trucks")


def silver_trailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailers that have an ID, with invalid capacities set to null and the refrigeration flag parsed."""
    return _refresh_table(spark, data_dir, "trailers")


def silver_service_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service events that have an ID and no negative cost, with known misspellings corrected."""
    return _refresh_table(spark, data_dir, "service_event")


def silver_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers that have an ID, with contact fields normalized. Licenses expired before 2000 are reported."""
    return _refresh_table(spark, data_dir, "driver")


def silver_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that have an ID, with contact fields normalized."""
    return _refresh_table(spark, data_dir, "client")


def silver_third_party_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carriers that have an ID, with contact fields normalized and compliance status standardized."""
    return _refresh_table(spark, data_dir, "third_party_carrier")


def silver_tender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenders that have an ID and a valid weight and distance, with temperatures standardized."""
    return _refresh_table(spark, data_dir, "tender")


def silver_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with a valid distance. Duplicate IDs and temperature conflicts are reported."""
    return _refresh_table(spark, data_dir, "shipment")


def silver_internal_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return internal shipments, excluding those with a negative fuel cost."""
    return _refresh_table(spark, data_dir, "internal_shipment")


def silver_brokered_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brokered shipments with a valid rate. Negative margins are reported."""
    return _refresh_table(spark, data_dir, "brokered_shipment")


def silver_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatches with a complete key. Duplicate keys are reported."""
    return _refresh_table(spark, data_dir, "dispatch")


def current_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each shipment."""
    return get_current_records(open_silver(spark, data_dir), "shipment")


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, then profile and describe each of its columns."""
    work_dir = new_folder(spark, "dictionary")
    write_silver(open_archive(spark, data_dir), f"{work_dir}/silver")
    return dictionary.write_dictionary(spark, f"{work_dir}/silver", work_dir)


def dictionary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, then list the size and shape of each of its tables."""
    work_dir = new_folder(spark, "dictionary")
    write_silver(open_archive(spark, data_dir), f"{work_dir}/silver")
    return dictionary.write_dictionary_index(spark, f"{work_dir}/silver", work_dir)


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source and cleaning rule of every Silver column, with null counts before and after cleaning."""
    raw = open_archive(spark, data_dir)
    return write_table(
        dictionary.build_column_lineage(raw, build_silver_views(raw)),
        new_folder(spark, "lineage"),
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of every Silver column."""
    return dictionary.quick_profile(open_silver(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenders, addresses, clients and carriers that are hot keys in their feeds."""
    return dictionary.hot_keys(open_silver(spark, data_dir))
