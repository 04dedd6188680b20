"""Tests that a full load looks up locations using address hashes as the join key."""

import pytest
from pyspark.sql.functions import length

from haulhouse.plans.gold.load import StarSchemaLoader
from haulhouse.plans.gold.store import StarSchema
from tests.helpers import assert_rows_equal
from tests.volume.meter import (
    TOTAL_TEXT_BYTES,
    ROW_COUNT,
    build_incompressible_text_sql,
    measure_shuffle_bytes,
    make_valid_shipment_tables,
)

TABLES = ["dim_location", "fact_shipments"]


def test_addresses_are_shuffled_only_for_location_dimension(spark, tmp_path):
    silver = make_valid_shipment_tables(spark, build_incompressible_text_sql("id"))
    star = StarSchema(spark, f"{tmp_path}/both")
    dim_shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: StarSchemaLoader(StarSchema(spark, f"{tmp_path}/alone"), silver).run(
            ["dim_location"]
        ),
    )
    assert (
        measure_shuffle_bytes(spark, lambda: StarSchemaLoader(star, silver).run(TABLES))
        - dim_shuffle_bytes
        < TOTAL_TEXT_BYTES / 4
    )
    actual_df = star.shipments("pickup_address").select("shipment_id", "pickup_address")
    assert_rows_equal(
        actual_df, silver["shipment"].select("shipment_id", "pickup_point").collect()
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_selects_min_address_per_day_even_with_hash_collisions(
    spark, tmp_path, monkeypatch, colliding
):
    for module in ("facts", "load") if colliding else ():
        monkeypatch.setattr(f"haulhouse.plans.gold.{module}.address_hash", length)
    conflicting_df = make_valid_shipment_tables(
        spark, "concat(if(id % 4 = 0, 'A', 'Z'), id)"
    )["shipment"].where("shipment_id % 2 = 0")
    silver = make_valid_shipment_tables(spark, "concat('M', id)")
    silver = silver.map(
        lambda name, df: df.union(conflicting_df) if name == "shipment" else df
    )
    star = StarSchemaLoader(StarSchema(spark, str(tmp_path)), silver).run(TABLES)
    actual_df = star.shipments("pickup_address").select("shipment_id", "pickup_address")
    assert_rows_equal(
        actual_df,
        [
            (shipment_id, f"{'M' if shipment_id % 4 else 'A'}{shipment_id}")
            for shipment_id in range(ROW_COUNT)
        ],
    )
