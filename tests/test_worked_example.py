"""Test each report and data quality check on a small synthetic dataset against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from haulhouse.queries import quality, reports
from tests.archives import write_archive
from tests.helpers import assert_rows_equal, day

ASH = "1 Elm St, Ash, AA 11111"
BAY = "2 Oak St, Bay, BB 22222"
DEPOT = "Depot"

# Each feed lists its column names, then rows of (batch day in January, *column values).
SAMPLE_FEEDS = {
    "client": [
        "client_id company_name phone email",
        (1, 1, "Ash", "(555) 010-0000", "a@x"),
        (1, 2, "Birch", "5550100000", "B@X"),
        (1, 3, "Cedar", "n/a", "b@x"),
        (1, 4, "Dune", "n/a", None),
    ],
    "third_party_carrier": [
        "carrier_id carrier_name compliance_status",
        (1, 1, "Swift", "COMPLIANT"),
        (1, 2, "Idle"),
    ],
    "driver": [
        "driver_id license_expiry_date hos first_name",
        (1, 1, "2026-01-05", "Compliant", "é" * 50),
        (1, 2, None, "Non-Compliant", "é" * 51),
    ],
    "vehicle": [
        "vehicle_id v_type v_status registration_number next_service_date",
        (1, "T1", "Truck", "Active", "R1", "2026-01-04"),
        (4, "T1", "Truck", "Undermaintainence", "R1", "2026-01-04"),
        (7, "t1", "Truck", "Active", "R1", "2026-02-27"),
        (1, "L1", "Trailer", "Sold", "R1"),
    ],
    "trucks": ["truck_id engine_type", (1, "T1", "diesel")],
    "trailers": ["trailer_id capacity refrigeration", (1, "L1", "150", "no")],
    "service_event": [
        "service_event_id vehicle_id service_date service_type mechanic_cost",
        (4, 1, "T1", "2026-01-04", "Repair", "100"),
        (5, 1, "T1", "2026-01-04", "Repair", "999"),
        (6, 2, "T1", "2026-01-06", "Tires"),
        (6, 3, "T9"),
    ],
    "tender": [
        "tender_id client_id weight expected_delivery_date pickup_location dropoff_location",
        (1, 1, 1, "200", "2026-01-05 12:00", ASH, BAY),
        (1, 2, 2, "100", "2026-01-05"),
        (1, 3, 1),
    ],
    "shipment": [
        "shipment_id tender_id pickup_point delivery_point delivery_status delivery_date distance temp_requirements",
        (1, 1, 1, ASH, BAY, "Pending", "2026-01-01", "90"),
        (3, 1, 1, ASH, BAY, "Delivered", "2026-01-05 15:00", "100"),
        (1, 2, 1, ASH, BAY, "In Transit", "2026-04-02", "300", "Frozen"),
        (2, 3, 2, BAY, DEPOT, "Delivered", "2026-01-05", "50"),
        (3, 4, 1, ASH, DEPOT),
    ],
    "internal_shipment": [
        "internal_shipment_id fuel_costs",
        (1, 1, "40"),
        (1, 2, "60"),
    ],
    "brokered_shipment": [
        "brokered_shipment_id carrier_id rate profit_margin",
        (2, 3, 1, "200", "-20"),
    ],
    "dispatch": [
        "shipment_id driver_id truck_id trailer_id",
        (1, 1, 1, "T1"),
        (1, 2, 1, "T1", "L1"),
        (1, 2, 2, "l1", " t1"),
    ],
}


def to_decimals(*values: int | None) -> list[Decimal | None]:
    return [None if value is None else Decimal(value) for value in values]


BROKERED_TOTALS = (1, 1, *to_decimals(50, 100, None, 200, -20))
JANUARY_TOTALS = {
    "Internal": (1, 1, *to_decimals(100, 200, 40, None, None)),
    "Brokered": BROKERED_TOTALS,
    "All": (2, 2, *to_decimals(150, 300, 40, 200, -20)),
}
APRIL_TOTALS = dict.fromkeys(
    ("Internal", "All"), (1, 0, *to_decimals(300, 200, 60, None, None))
)
YEAR_TOTALS = {
    "Internal": (2, 1, *to_decimals(400, 400, 100, None, None)),
    "Brokered": BROKERED_TOTALS,
    "All": (3, 2, *to_decimals(450, 500, 100, 200, -20)),
}
TOTALS_BY_PERIOD = {
    ("month", 2026, 1, 1): JANUARY_TOTALS,
    ("quarter", 2026, 1, None): JANUARY_TOTALS,
    ("month", 2026, 2, 4): APRIL_TOTALS,
    ("quarter", 2026, 2, None): APRIL_TOTALS,
    ("year", 2026, None, None): YEAR_TOTALS,
    ("total", None, None, None): YEAR_TOTALS,
}

EXPECTED_RESULTS = {
    reports.shipment_calendar_rollup: [
        (*period, shipment_type, *totals)
        for period, totals_by_type in TOTALS_BY_PERIOD.items()
        for shipment_type, totals in totals_by_type.items()
    ],
    reports.on_time_delivery: [
        (1, "Internal", 1, 1, 0.0, 3.0, 3.0),
        (2, "Brokered", 1, 0, 1.0, None, None),
    ],
    reports.tender_fulfilment: [
        (1, 1, 3, 1, 1, datetime(2026, 1, 5, 15), "partial"),
        (2, 2, 1, 1, 0, datetime(2026, 1, 5), "complete"),
        (3, 1, 0, 0, 0, None, "unshipped"),
    ],
    reports.daily_shipment_backlog: [
        (day(1), 1, 1, 0, 0, 0),
        (day(2), 1, 1, 1, 0, 1),
        (day(3), 0, 1, 2, 1, 0),
    ],
    reports.client_volume_ranking: [
        (1, "Ash", 2, 0, *to_decimals(400, 0, 0), 2 / 3, 1),
        (2, "Birch", 1, 1, *to_decimals(100, 200, -20), 1 / 3, 2),
        (3, "Cedar", 0, 0, *to_decimals(0, 0, 0), 0.0, 3),
        (4, "Dune", 0, 0, *to_decimals(0, 0, 0), 0.0, 3),
    ],
    reports.carrier_scorecard: [
        (1, "Swift", "Compliant", 1, 1, *to_decimals(200, -20), -0.1, 4.0),
        (2, "Idle", None, 0, 0, *to_decimals(0, 0), None, None),
    ],
    reports.duplicate_client_groups: [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    reports.driver_workload: [
        (1, "2026-01", 1, 0, 100.0),
        (1, "2026-04", 1, 1, 150.0),
        (2, "2026-04", 1, 1, 150.0),
    ],
    reports.trailer_cross_check: [
        (1, 1, "T1", None, "ok", "none", False),
        (2, 1, "T1", "L1", "ok", "ok", False),
        (2, 2, "L1", "T1", "wrong_type", "wrong_type", True),
    ],
    reports.dispatch_compliance: [
        (2, "expired_license", "1"),
        (2, "hours_of_service", "2"),
        (2, "no_refrigeration", "L1"),
        (2, "overweight", "L1"),
    ],
    reports.truck_operating_cost: [
        ("T1", "Diesel", 2, *to_decimals(400, 100), 2, *to_decimals(100), 0.5)
    ],
    reports.vehicle_service_history: [
        ("T1", 1, 1, datetime(2026, 1, 4), "Repair", Decimal(100), None, Decimal(100)),
        ("T1", 2, 2, datetime(2026, 1, 6), "Tires", None, 2, Decimal(100)),
    ],
    reports.vehicle_as_of_delivery: [
        (1, "T1", day(5), day(4), "UnderMaintenance", "Active"),
        (2, "T1", date(2026, 4, 2), day(7), "Active", "Active"),
    ],
    reports.fleet_service_due: [
        ("T1", "Truck", "Active", date(2026, 2, 27), -2, True, 3, 3),
        ("L1", "Trailer", "Sold", None, None, False, 1, 0),
    ],
    reports.top_lanes: [("Ash", "AA", 1, "Bay", "BB", 2, 200.0)],
    reports.hub_reach: list(
        zip((ASH, BAY, DEPOT), (0, 1, 2), to_decimals(0, 100, 150))
    ),
    quality.check_domain: [
        ("vehicle", "vehicle_status", "Sold", "word_list", 1),
        ("brokered_shipment", "profit_margin_usd", "-20.00", "range", 1),
    ],
    quality.check_foreign_keys: [
        ("service_event", "vehicle_id", "vehicle", "T9", 1),
        ("dispatch", "truck_id", "trucks", "L1", 1),
        ("dispatch", "trailer_id", "trailers", "T1", 1),
    ],
    quality.check_subtypes: [("shipment", "4", "no_subtype")],
    quality.check_length: [("driver", "first_name", 50, 51, 1)],
    quality.check_not_null: [("shipment", "delivery_date", 5, 1, 0, "FAIL")],
    quality.check_unique: [
        ("vehicle", "primary_key", 4, 0, 2, 1, 2),
        ("vehicle", "registration_number", 2, 0, 1, 1, 1),
        ("service_event", "primary_key", 4, 0, 3, 1, 1),
        ("shipment", "primary_key", 5, 0, 4, 1, 1),
    ],
}

# These checks also return passing results; only their violations are compared.
VIOLATION_FILTERS = {
    quality.check_length: "too_long > 0",
    quality.check_not_null: "null_rows > 0 OR status != 'PASS'",
    quality.check_unique: "duplicate_keys + surplus_rows + null_rows > 0",
}


@pytest.fixture(scope="module")
def company(tmp_path_factory) -> str:
    tables = {
        name: [
            {"batch_date": day(batch_day), **dict(zip(columns.split(), values))}
            for batch_day, *values in rows
        ]
        for name, (columns, *rows) in SAMPLE_FEEDS.items()
    }
    return write_archive(tmp_path_factory.mktemp("company"), tables)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(spark, company, query):
    assert_rows_equal(
        query(spark, company).where(VIOLATION_FILTERS.get(query, "true")),
        EXPECTED_RESULTS[query],
    )
