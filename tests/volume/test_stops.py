"""Tests for the shuffle volume of resolving stop locations."""

from haulhouse.reports.locations import resolve_stop_locations
from haulhouse.reports.mart import Mart
from tests.helpers import assert_rows_equal, table
from tests.volume.meter import (
    TOTAL_TEXT_BYTES,
    build_incompressible_text_sql,
    measure_shuffle_bytes,
    make_valid_shipment_tables,
)


def test_routes_of_shipments_without_stops_are_not_shuffled(spark):
    address_expr = f"translate({build_incompressible_text_sql('id % 20')}, '0123456789', 'ghijklmnop')"
    mart = Mart(make_valid_shipment_tables(spark, f"if(id = 1, 'A', {address_expr})"))
    stop_rows = [(1, "Pickup", "a"), (2, "Delivery", "a"), (None, "Pickup", "b")]
    stops_df = table(
        spark, "shipment_id bigint, stop_type string, address string", stop_rows
    )
    resolved_df = resolve_stop_locations(mart, stops_df)
    actual_rows = []
    assert (
        measure_shuffle_bytes(spark, lambda: actual_rows.extend(resolved_df.collect()))
        < TOTAL_TEXT_BYTES / 4
    )
    assert_rows_equal(
        [row[-3:] for row in actual_rows],
        [("A", "A", True), ("A", "B", False), ("B", None, None)],
    )
