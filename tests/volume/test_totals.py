"""Tests for the shuffle volume of aggregating the fact table."""

from haulhouse.model.star import MEASURES
from haulhouse.plans.gold.store import StarSchema
from tests.helpers import assert_rows_equal
from tests.volume.meter import measure_shuffle_bytes


def test_measures_are_not_shuffled_per_client(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    actual_rows = []
    measure_exprs = [
        f"CAST(pmod(hash(id, '{name}'), 9999999) / 100 AS decimal(10,2)) AS {name}"
        for name in MEASURES
    ]
    key_exprs = [
        "id AS shipment_id",
        "nullif(id % 40000, 7) AS client_key",
        "string(nullif(id % 2, 0)) AS delivery_status",
    ]
    fact_df = spark.range(50_000).selectExpr(*key_exprs, *measure_exprs)
    fact_table = star.tables["fact_shipments"]
    fact_table.insert(
        fact_table.read().unionByName(fact_df, allowMissingColumns=True), 1
    )

    distinct_clients_bytes = measure_shuffle_bytes(
        spark, fact_df.select("delivery_status", "client_key").distinct().count
    )
    totals_df = star.totals({"status": "delivery_status"})
    assert (
        measure_shuffle_bytes(spark, lambda: actual_rows.extend(totals_df.collect()))
        < 3 * distinct_clients_bytes
    )
    sums_sql = ", ".join(f"sum({name})" for name in MEASURES)
    reference_sql = f"SELECT delivery_status, count(1), count(DISTINCT client_key), {sums_sql} FROM {{rows}} GROUP BY 1"
    assert_rows_equal(spark.sql(reference_sql, rows=fact_df), actual_rows)
