"""Tests for star schema loads: idempotency, failures, late-arriving data, corrections and unknown (N/A) members."""

import pytest
from pyspark.sql.functions import col, month

from haulhouse.model.star import GOLD_TABLES
from haulhouse.plans.gold.load import StarSchemaLoader
from haulhouse.plans.gold.store import NATURAL_KEYS, REJECTED_SHIPMENTS, StarSchema
from haulhouse.plans.orders import load_orders
from haulhouse.plans.silver import build_silver_views
from haulhouse.queries.inputs import open_silver
from haulhouse.reports import dispatch, fleet, network, partners, shipments
from haulhouse.reports.mart import GoldMart
from haulhouse.sources.tables import load_date_filter
from tests.archives import LOAD_DATES, generate_edge_case_rows, write_archive
from tests.helpers import (
    assert_columns_match,
    assert_rows_equal,
    day,
    make_raw_feeds,
    run_reference_query,
    table,
)


def make_shipment(shipment_id: int, **overrides) -> dict:
    route = {
        "pickup_point": "Depot 1",
        "delivery_point": "Depot 2",
        "delivery_date": "2026-01-20",
    }
    return {"shipment_id": shipment_id, "tender_id": 1, **route, **overrides}


def make_minimal_feeds(**extra_rows) -> dict[str, list]:
    """Return feeds with one client, tender, truck, service event and internal shipment on day 5, plus ``extra_rows``."""
    base_rows = {
        "client": {"client_id": 1},
        "tender": {"tender_id": 1, "client_id": 1},
        "vehicle": {"vehicle_id": "T1", "v_type": "Truck", "v_status": "Active"},
        "service_event": {"service_event_id": 1, "vehicle_id": "T1"},
        "shipment": make_shipment(1),
        "internal_shipment": {"internal_shipment_id": 1},
        "dispatch": {"shipment_id": 1, "driver_id": 7, "truck_id": "T1"},
    }
    feeds = {name: [(day(5), row)] for name, row in base_rows.items()}
    return feeds | {
        name: feeds.get(name, []) + rows for name, rows in extra_rows.items()
    }


@pytest.fixture(scope="module")
def star(spark, archive, tmp_path_factory) -> StarSchema:
    """Return a star schema loaded from the archive, with unknown (N/A) members."""
    empty_star = StarSchema(spark, str(tmp_path_factory.mktemp("gold")))
    return StarSchemaLoader(
        empty_star, open_silver(spark, archive), unknown_members=True
    ).run()


def test_reloading_same_rows_writes_nothing(spark, archive, star):
    def get_data_dirs() -> dict:
        return {
            name: (
                star.tables[name].version().base,
                star.tables[name].version().changes,
            )
            for name in GOLD_TABLES
        }

    dirs_before = get_data_dirs()
    silver = open_silver(spark, archive)
    StarSchemaLoader(star, silver, unknown_members=True).run()
    StarSchemaLoader(
        star,
        silver,
        arrivals=silver.where(month("load_date") == 2),
        unknown_members=True,
    ).run()
    assert get_data_dirs() == dirs_before


def test_each_fact_dimension_has_one_unknown_member(star):
    assert_rows_equal(
        star.read("dim_location").where("location_key = -1"),
        [(-1, "N/A", None, None, None)],
    )
    for name in ("dim_driver", "dim_vehicle", "dim_client", "dim_carrier"):
        unknown_df = star.read(name).where(f"{GOLD_TABLES[name].primary_key} = -1")
        assert_rows_equal(
            unknown_df.selectExpr("string(effective_date)", "is_current"),
            [("1900-01-01", True)],
        )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (shipments.calendar_rollup, "shipment_calendar_rollup"),
        (partners.client_ranking, "client_volume_ranking"),
        (partners.carrier_scorecard, "carrier_scorecard"),
        (dispatch.driver_workload, "driver_workload"),
        (fleet.truck_costs, "truck_operating_cost"),
        (fleet.vehicle_at_delivery, "vehicle_as_of_delivery"),
        (network.top_lanes, "top_lanes"),
    ],
)
def test_reports_on_persisted_star_schema_match_reference_sql(
    spark, archive, star, report, statement
):
    assert_rows_equal(
        report(GoldMart(open_silver(spark, archive), star)),
        run_reference_query(archive, statement),
    )


def test_published_tables_can_be_queried_in_sql(spark, star):
    for _ in range(2):
        star.publish("freight")
    for name, table_spec in GOLD_TABLES.items():
        assert spark.table(f"freight.{name}").columns == table_spec.columns
    assert_rows_equal(
        spark.table("freight.dim_driver"), star.read("dim_driver").collect()
    )


def test_late_data_replacing_vehicle_version_leaves_no_orphaned_keys(spark, tmp_path):
    late_row = (day(2), {"vehicle_id": "T1", "v_type": "Truck", "v_status": "Active"})
    silver = build_silver_views(
        make_raw_feeds(spark, **make_minimal_feeds(vehicle=[late_row]))
    )
    star = StarSchema(spark, str(tmp_path))
    is_late = col("load_date") == day(2)
    StarSchemaLoader(star, silver.where(~is_late)).run()
    StarSchemaLoader(star, silver, arrivals=silver.where(is_late)).run()

    (version,) = star.read("dim_vehicle").collect()
    assert version.effective_date == day(2)
    assert_rows_equal(
        star.read("fact_shipments").select("vehicle_key"), [(version.vehicle_key,)]
    )
    assert_rows_equal(
        star.service_history(version.vehicle_key).select("service_event_id"), [(1,)]
    )


def test_builds_vehicle_versions_from_daily_snapshots_without_history(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    for day_number, status in ((1, "Active"), (2, "Active"), (3, "Parked")):
        snapshot = make_raw_feeds(
            spark, vehicle=[(day(day_number), {"vehicle_id": "T1", "v_status": status})]
        )
        StarSchemaLoader(star, build_silver_views(snapshot)).run(["dim_vehicle"])
    versions_df = star.read("dim_vehicle").select(
        "vehicle_status", "effective_date", "expiry_date"
    )
    assert_rows_equal(
        versions_df, [("Active", day(1), day(3)), ("Parked", day(3), None)]
    )


def test_full_load_reverts_overwrite_when_source_row_is_removed(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    client_rows = [
        (day(day_number), {"client_id": 1, "company_name": name})
        for day_number, name in ((1, "Ash"), (2, "Mistake"))
    ]
    for rows in (client_rows, client_rows[:1]):
        StarSchemaLoader(
            star, build_silver_views(make_raw_feeds(spark, client=rows))
        ).run(["dim_client"])
    assert_rows_equal(star.read("dim_client").select("company_name"), [("Ash",)])


def test_reloading_orders_overwrites_fact_table_and_preserves_customer_keys(
    spark, tmp_path
):
    def load_customer_orders(*customer_ids: int):
        schema = "o_orderkey bigint, o_custkey bigint, o_orderdate date, o_totalprice double, o_orderstatus string"
        return load_orders(
            table(
                spark, schema, [(key, key, day(1), None, "C") for key in customer_ids]
            ),
            str(tmp_path),
        )

    _, initial_customers_df = load_customer_orders(1, 2)
    facts_df, customers_df = load_customer_orders(2, 3)
    assert_rows_equal(
        facts_df.select("order_key", "order_status"),
        [(2, "Completed"), (3, "Completed")],
    )
    assert_rows_equal(
        customers_df.where("customer_id < 3"), initial_customers_df.collect()
    )


def test_out_of_order_loads_produce_same_star_schema(spark, tmp_path):
    archive = write_archive(tmp_path / "archive", generate_edge_case_rows(seed=6))
    silver = open_silver(spark, archive)
    star = StarSchema(spark, str(tmp_path / "gold"))
    received_dates = []
    for batch_dates in (LOAD_DATES[2::3], LOAD_DATES[::3], LOAD_DATES[1::3]):
        received_dates += batch_dates
        StarSchemaLoader(
            star,
            silver.where(load_date_filter(received_dates)),
            arrivals=silver.where(load_date_filter(batch_dates)),
        ).run()

    for name in (
        "dim_driver",
        "dim_client",
        "dim_carrier",
        "dim_vehicle",
        "dim_location",
    ):
        assert_columns_match(star.read(name), run_reference_query(archive, name))
    assert_columns_match(
        star.shipments(*NATURAL_KEYS.values()),
        run_reference_query(archive, "fact_shipments"),
    )
    assert_rows_equal(
        star.read(REJECTED_SHIPMENTS), run_reference_query(archive, "fact_rejects")
    )
