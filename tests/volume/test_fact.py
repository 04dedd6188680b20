"""Tests for the shuffle volume of loading and reading the fact table when no dimension can be broadcast."""

from haulhouse.plans.gold.load import StarSchemaLoader
from haulhouse.plans.gold.store import NATURAL_KEYS, StarSchema, with_natural_keys
from tests.volume.meter import (
    TOTAL_TEXT_BYTES,
    ROW_COUNT,
    build_incompressible_text_sql,
    measure_shuffle_bytes,
    make_valid_shipment_tables,
)


def test_addresses_are_not_shuffled_in_tender_join(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    silver = make_valid_shipment_tables(spark, build_incompressible_text_sql("id"))
    loader = StarSchemaLoader(star, silver, arrivals=silver)
    assert (
        TOTAL_TEXT_BYTES / 2
        < measure_shuffle_bytes(spark, lambda: loader.run(["fact_shipments"]))
        < 1.5 * TOTAL_TEXT_BYTES
    )
    assert (
        star.read("fact_shipments").select("shipment_key").distinct().count()
        == ROW_COUNT
    )


def test_facts_are_shuffled_once_for_all_natural_key_lookups(spark):
    key_exprs = [f"id % 10 AS {key}" for key in NATURAL_KEYS]
    fact_df = spark.range(ROW_COUNT).selectExpr(
        "id AS shipment_id",
        f"{build_incompressible_text_sql('id')} AS delivery_status",
        *key_exprs,
    )
    dimension_columns = (
        *NATURAL_KEYS,
        *NATURAL_KEYS.values(),
        "location_key",
        "full_address",
    )
    dimension_df = spark.range(9).selectExpr(
        *(f"id AS {name}" for name in dimension_columns)
    )
    actual_rows = []
    enriched_df = with_natural_keys(
        fact_df, lambda _: dimension_df, NATURAL_KEYS.values()
    )
    assert (
        measure_shuffle_bytes(spark, lambda: actual_rows.extend(enriched_df.collect()))
        < 1.5 * TOTAL_TEXT_BYTES
    )
    assert enriched_df.columns == [*fact_df.columns, *reversed(NATURAL_KEYS.values())]
    expected_rows = [
        (shipment_id, *[shipment_id % 10 if shipment_id % 10 < 9 else None] * 6)
        for shipment_id in range(ROW_COUNT)
    ]
    assert sorted((row.shipment_id, *row[-6:]) for row in actual_rows) == expected_rows
