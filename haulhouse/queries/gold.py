"""Star schema loads from an archive: single tables, incremental loads, backfills, restarts and end-to-end runs."""

from collections.abc import Collection
from datetime import date
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, inline, lit, to_date

from haulhouse.functions.text import decode
from haulhouse.model.feeds import FEEDS
from haulhouse.model.star import (
    DIM_DRIVER,
    DIM_VEHICLE,
    FACT_SHIPMENTS,
    GOLD_TABLES,
    UNKNOWN_KEY,
)
from haulhouse.operators.dimensions import build_scd1_change_log
from haulhouse.operators.joins import lookup_join
from haulhouse.operators.merge import diff_by_key, last_known_value_sql
from haulhouse.plans import orders
from haulhouse.plans.archive import BATCH_DATE, export_csv, open_archive
from haulhouse.plans.gold import changes
from haulhouse.plans.gold.audit import audit_star, key_stability
from haulhouse.plans.gold.facts import assess_shipments, get_rejected_shipments
from haulhouse.plans.gold.key_map import SurrogateKeyMap
from haulhouse.plans.gold.load import DIMENSIONS, FACT_DIMENSIONS, StarSchemaLoader
from haulhouse.plans.gold.members import VEHICLE_FEEDS
from haulhouse.plans.gold.store import NATURAL_KEYS, NULLABLE_FOREIGN_KEYS, StarSchema
from haulhouse.plans.silver import write_silver
from haulhouse.plans.warehouse import Warehouse, load_gold
from haulhouse.queries.inputs import CUTOVER_DATE, open_silver, split_by_load_date
from haulhouse.reports.published import summarize_vehicle_usage
from haulhouse.session import run_concurrently
from haulhouse.sources.files import StoragePath
from haulhouse.sources.landing import CsvDialect
from haulhouse.sources.scratch import new_folder
from haulhouse.sources.tables import LOAD_DATE, days_of, union_all, write_table
from haulhouse.sources.versioned import CHANGE_TYPE, DELETE, INSERT, UPDATE

MISSED_WEEK = (date(2026, 1, 12), date(2026, 1, 18))

_FACT_AND_DIMENSIONS = (*FACT_DIMENSIONS, FACT_SHIPMENTS.name)


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily CSV files through Bronze, Silver and Gold, and aggregate the fact table by month and shipment type."""
    work_dir = new_folder(spark, "warehouse")
    export_csv(open_archive(spark, data_dir), f"{work_dir}/landing", gzip=True)
    star = Warehouse(spark, work_dir, dialect=CsvDialect(gzip=True)).rebuild(
        f"{work_dir}/landing"
    )
    return star.totals(
        {
            "year": "delivery_date.year",
            "month": "delivery_date.month",
            "shipment_type": "shipment_type",
        }
    )


def warehouse_restart(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Stop the second of two runs between the dimension and fact loads, restart it, and audit row counts and keys."""
    work_dir = new_folder(spark, "warehouse")
    bronze = open_archive(spark, data_dir)
    get_load_dates = cache(lambda name: days_of(bronze[name]))

    def run_load(until: date, gold_tables: Collection[str] = GOLD_TABLES) -> StarSchema:
        def get_deliveries(name: str) -> dict[date, int]:
            return {
                load_date: 1 for load_date in get_load_dates(name) if load_date < until
            }

        return Warehouse(spark, work_dir).catch_up(bronze, get_deliveries, gold_tables)

    star = run_load(until=cutover)
    first_run_tables = {name: star.read(name) for name in GOLD_TABLES}
    run_load(until=date.max, gold_tables=DIMENSIONS)
    star = run_load(until=date.max)
    audit_df = key_stability(first_run_tables, star).join(
        audit_star(star), "table_name"
    )
    count_exprs = (
        "earlier_rows AS rows_first",
        "row_count AS rows_final",
        "rekeyed_rows",
        "orphan_rows",
    )
    return audit_df.selectExpr("table_name", *count_exprs)


def warehouse_daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the history, then on undated files for each of the last two days, and return the run log."""
    work_dir = new_folder(spark, "warehouse")
    bronze = open_archive(spark, data_dir)
    warehouse = Warehouse(spark, work_dir, dialect=CsvDialect(gzip=True))
    landing_dir = f"{work_dir}/landing"
    staging_dir = f"{work_dir}/outbox"
    dates_by_feed = dict(
        zip(
            FEEDS,
            run_concurrently(spark, [partial(days_of, bronze[name]) for name in FEEDS]),
        )
    )
    export_csv(
        bronze, staging_dir, [name for name in FEEDS if dates_by_feed[name]], gzip=True
    )
    *_, previous_date, latest_date = (
        None,
        None,
        *sorted({day for load_dates in dates_by_feed.values() for day in load_dates}),
    )

    for name, load_dates in dates_by_feed.items():
        StoragePath(spark, f"{landing_dir}/{name}").make_folder()
        for day in set(load_dates) - {previous_date, latest_date}:
            StoragePath(spark, f"{staging_dir}/{name}/{LOAD_DATE}={day}").move_to(
                f"{landing_dir}/{name}/{LOAD_DATE}={day}"
            )
    warehouse.update(landing_dir, required=())
    for day in (previous_date, latest_date):
        for name in FEEDS:
            partition_dir = StoragePath(
                spark, f"{staging_dir}/{name}/{LOAD_DATE}={day}"
            )
            for filename in partition_dir.matches("*.csv.gz"):
                StoragePath(spark, f"{partition_dir.path}/{filename}").move_to(
                    f"{landing_dir}/{name}/{uuid4().hex}.csv.gz"
                )
        warehouse.update(landing_dir, day, required=())
    return warehouse.run_log.read()


def gold_publish(
    spark: SparkSession,
    data_dir: str,
    cutover: date = CUTOVER_DATE,
    database: str = "gold",
) -> DataFrame:
    """Load and publish the star schema twice, and return vehicle version usage from the catalog tables for each run."""
    star = _create_star_schema(spark)
    silver = open_silver(spark, data_dir)
    initial, incremental = split_by_load_date(silver, cutover)
    usage_snapshots = []
    for run_number, (source, arrivals) in enumerate(
        [(initial, None), (silver, incremental)], start=1
    ):
        StarSchemaLoader(star, source, arrivals).run().publish(database)
        usage_df = summarize_vehicle_usage(spark, database).select(
            lit(run_number).alias("run_number"), "*"
        )
        usage_snapshots.append(
            write_table(usage_df, new_folder(spark, "vehicle-usage"))
        )
    return union_all(usage_snapshots)


def gold_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, load the full star schema from it, and return row, key, member and orphan statistics per table."""
    return _load_and_audit(spark, data_dir).drop("constraints")


def gold_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full star schema and count the violations of each declared constraint."""
    return _load_and_audit(spark, data_dir).select("table_name", inline("constraints"))


def _load_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    work_dir = new_folder(spark, "warehouse")
    write_silver(open_archive(spark, data_dir), f"{work_dir}/silver")
    return load_gold(spark, f"{work_dir}/silver", f"{work_dir}/gold")


def _create_star_schema(spark: SparkSession) -> StarSchema:
    return StarSchema(spark, new_folder(spark, "gold"))


def _load_in_two_runs(
    spark: SparkSession, data_dir: str, cutover: date, *tables: str
) -> StarSchema:
    star = _create_star_schema(spark)
    silver = open_silver(spark, data_dir)
    initial, incremental = split_by_load_date(silver, cutover)
    StarSchemaLoader(star, initial).run(tables)
    return StarSchemaLoader(star, silver, arrivals=incremental).run(tables)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension and return it with the number of shipment rows per delivery date."""
    silver = open_silver(spark, data_dir)
    dates_df = (
        StarSchemaLoader(_create_star_schema(spark), silver)
        .run(["dim_date"])
        .read("dim_date")
    )
    daily_counts_df = (
        silver["shipment"].groupBy(to_date("delivery_date").alias("full_date")).count()
    )
    return dates_df.join(daily_counts_df, "full_date", "left").selectExpr(
        *dates_df.columns, "coalesce(count, 0) AS shipment_rows"
    )


def dim_driver(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Upsert drivers into their SCD Type 1 dimension in two runs."""
    return _load_in_two_runs(spark, data_dir, cutover, "dim_driver").read("dim_driver")


def dim_client(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Upsert clients into their SCD Type 1 dimension in two runs."""
    return _load_in_two_runs(spark, data_dir, cutover, "dim_client").read("dim_client")


def dim_carrier(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Upsert carriers into their SCD Type 1 dimension in two runs."""
    return _load_in_two_runs(spark, data_dir, cutover, "dim_carrier").read(
        "dim_carrier"
    )


def dim_vehicle(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Merge vehicles with their truck and trailer details into their SCD Type 2 dimension in two runs."""
    return _load_in_two_runs(spark, data_dir, cutover, "dim_vehicle").read(
        "dim_vehicle"
    )


def dim_location(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Add pickup and delivery addresses to the location dimension in two runs."""
    return _load_in_two_runs(spark, data_dir, cutover, "dim_location").read(
        "dim_location"
    )


def dim_vehicle_service(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Load service events in two runs, and return each event with the vehicle version it references."""
    star = _load_in_two_runs(
        spark, data_dir, cutover, "dim_vehicle", "dim_vehicle_service"
    )
    events_df = star.read("dim_vehicle_service")
    versions_df = star.read("dim_vehicle").withColumnRenamed(
        "effective_date", "vehicle_effective_date"
    )
    key_columns = events_df.columns[:3]
    detail_columns = events_df.columns[3:]
    return lookup_join(events_df, versions_df, "vehicle_key").select(
        *key_columns, "vehicle_id", "vehicle_effective_date", *detail_columns
    )


def vehicle_history_backfill(
    spark: SparkSession, data_dir: str, missed: tuple[date, date] = MISSED_WEEK
) -> DataFrame:
    """Load vehicles without the ``missed`` date range, backfill it, and report the effect on each version."""
    star = _create_star_schema(spark)
    silver = open_silver(spark, data_dir)
    is_missed = col(LOAD_DATE).between(*missed)
    before_df = (
        StarSchemaLoader(star, silver.where(~is_missed))
        .run(["dim_vehicle"])
        .read("dim_vehicle")
    )
    after_df = (
        StarSchemaLoader(star, silver, arrivals=silver.where(is_missed))
        .run(["dim_vehicle"])
        .read("dim_vehicle")
    )
    action = coalesce(
        decode(
            col(CHANGE_TYPE), {INSERT: "added", UPDATE: "changed", DELETE: "removed"}
        ),
        lit("kept"),
    )
    key_sql, status_sql, expiry_sql = (
        f"{last_known_value_sql(name)} AS {name}"
        for name in ("vehicle_key", "vehicle_status", "expiry_date")
    )
    diff_df = diff_by_key(before_df, after_df, DIM_VEHICLE.natural_key).withColumn(
        "action", action
    )
    return diff_df.selectExpr(
        *DIM_VEHICLE.natural_key, key_sql, "action", status_sql, expiry_sql
    )


def fact_after_vehicle_backfill(
    spark: SparkSession,
    data_dir: str,
    cutover: date = CUTOVER_DATE,
    missed: tuple[date, date] = MISSED_WEEK,
) -> DataFrame:
    """Run two loads without the vehicle feeds' ``missed`` dates, backfill them, and report foreign key changes."""
    star = _create_star_schema(spark)
    silver = open_silver(spark, data_dir)

    def is_late_arriving(name: str) -> Column:
        return col(LOAD_DATE).between(*missed) & lit(name in VEHICLE_FEEDS)

    on_time_silver = silver.map(lambda name, df: df.where(~is_late_arriving(name)))
    initial, incremental = split_by_load_date(on_time_silver, cutover)
    StarSchemaLoader(star, initial).run()
    references_before = changes.vehicle_references(
        StarSchemaLoader(star, on_time_silver, arrivals=incremental).run()
    )
    StarSchemaLoader(
        star,
        silver,
        arrivals=silver.map(lambda name, df: df.where(is_late_arriving(name))),
    ).run()
    return changes.reference_repairs(
        references_before, changes.vehicle_references(star)
    )


def driver_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 1 merge action for each driver in each daily batch."""
    change_log_df = build_scd1_change_log(
        open_silver(spark, data_dir)["driver"], "driver_id", DIM_DRIVER.attributes
    )
    return change_log_df.withColumnRenamed(LOAD_DATE, BATCH_DATE)


def surrogate_key_assignment(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Assign consecutive surrogate keys to shipments in two runs."""
    key_map = SurrogateKeyMap(
        spark, new_folder(spark, "key-map"), "shipment_id", "shipment_key"
    )
    for run_number, batch in enumerate(
        split_by_load_date(open_silver(spark, data_dir), cutover), start=1
    ):
        key_map.extend(batch["shipment"], run_number)
    return key_map.read()


def fact_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and return it with its surrogate keys resolved to natural keys."""
    return changes.natural_facts(
        StarSchemaLoader(_create_star_schema(spark), open_silver(spark, data_dir)).run(
            _FACT_AND_DIMENSIONS
        )
    )


def star_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and aggregate it by quarter, pickup state and delivery state."""
    star = StarSchemaLoader(
        _create_star_schema(spark), open_silver(spark, data_dir)
    ).run(_FACT_AND_DIMENSIONS)
    return star.totals(
        {
            "year": "delivery_date.year",
            "quarter": "delivery_date.quarter",
            "pickup_state": "pickup_location.state",
            "delivery_state": "delivery_location.state",
        }
    )


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the shipments rejected from the fact table, each with its rejection reason."""
    silver = open_silver(spark, data_dir)
    return write_table(
        get_rejected_shipments(assess_shipments(silver), silver),
        new_folder(spark, "rejected-shipments"),
    )


def fact_incremental_upsert(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Load the fact table in two runs, and return the second run's merge action for each shipment."""
    star = _create_star_schema(spark)
    silver = open_silver(spark, data_dir)
    initial, incremental = split_by_load_date(silver, cutover)
    before_df = (
        StarSchemaLoader(star, initial)
        .run(_FACT_AND_DIMENSIONS)
        .read(FACT_SHIPMENTS.name)
    )
    after_df = (
        StarSchemaLoader(star, silver, arrivals=incremental)
        .run(_FACT_AND_DIMENSIONS)
        .read(FACT_SHIPMENTS.name)
    )

    diff_df = diff_by_key(
        before_df, after_df, FACT_SHIPMENTS.natural_key, ignore=["etl_load_timestamp"]
    ).select(
        "shipment_id",
        expr("coalesce(after.shipment_key, before.shipment_key) AS shipment_key"),
        coalesce(decode(col(CHANGE_TYPE), changes.ACTIONS), lit("unchanged")).alias(
            "action"
        ),
        expr("before.delivery_status AS old_status"),
        expr("after.delivery_status AS new_status"),
        "after.vehicle_key",
    )
    versions_df = star.read("dim_vehicle").selectExpr(
        "vehicle_key", "effective_date AS vehicle_effective_date"
    )
    return lookup_join(diff_df, versions_df, "vehicle_key").drop("vehicle_key")


def fact_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema with unknown (N/A) members, and resolve each fact row's optional foreign keys."""
    star = StarSchemaLoader(
        _create_star_schema(spark), open_silver(spark, data_dir), unknown_members=True
    ).run(_FACT_AND_DIMENSIONS)
    natural_keys = [NATURAL_KEYS[key] for key in NULLABLE_FOREIGN_KEYS]
    unknown_count_sql = " + ".join(
        f"int({key} = {UNKNOWN_KEY})" for key in NULLABLE_FOREIGN_KEYS
    )
    resolved_df = star.shipments(*natural_keys, show_unknown=True)
    return resolved_df.selectExpr(
        "shipment_id", "shipment_type", *natural_keys, f"{unknown_count_sql} AS na_keys"
    )


def orders_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ``orders.parquet`` to an order fact table and a customer dimension, and return the two joined."""
    facts_df, customers_df = orders.load_orders(
        spark.read.parquet(f"{data_dir}/orders.parquet"), new_folder(spark, "orders")
    )
    return lookup_join(facts_df, customers_df, "customer_key").select(
        *facts_df.columns, "customer_id"
    )


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly tender summary, whose mapping uses all seven transform kinds."""
    summary_df = orders.summarize_tenders(open_archive(spark, data_dir)["tender"])
    return write_table(summary_df, new_folder(spark, "tender-summary"))
