"""Tests for the shuffle volume of selecting the latest record for each tender."""

from haulhouse.operators.latest import blank_unless_tied, get_latest_records
from haulhouse.plans.gold.load import StarSchemaLoader
from haulhouse.plans.gold.store import StarSchema
from haulhouse.sources.scratch import ScratchSpace
from tests.helpers import assert_rows_equal, day, table
from tests.volume.meter import (
    TOTAL_TEXT_BYTES,
    ROW_COUNT,
    build_incompressible_text_sql,
    measure_shuffle_bytes,
    make_valid_shipment_tables,
)


def test_fact_load_does_not_shuffle_product_descriptions(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    loader = StarSchemaLoader(
        star,
        make_valid_shipment_tables(spark, goods=build_incompressible_text_sql("id")),
    )
    assert (
        measure_shuffle_bytes(spark, lambda: loader.run(["fact_shipments"]))
        < TOTAL_TEXT_BYTES / 4
    )
    assert star.read("fact_shipments").count() == ROW_COUNT


def test_text_columns_still_break_ties_within_load_date(spark):
    rows = [
        (1, "b", 1, day(2)),
        (1, "a", 2, day(2)),
        (1, None, 0, day(2)),
        (2, "a", 3, day(1)),
        (2, "b", 4, day(2)),
    ]
    history_df = table(
        spark, "id bigint, note string, weight int, load_date date", rows
    )
    with ScratchSpace(spark) as scratch:
        latest_df = get_latest_records(
            blank_unless_tied(history_df, "id", ["note"], scratch), "id"
        )
        assert_rows_equal(latest_df.select("id", "weight"), [(1, 2), (2, 4)])
