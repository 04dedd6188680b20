"""Test the physical plan properties that let jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql.functions import expr

from haulhouse.operators.joins import lookup_join
from haulhouse.plans.gold.facts import assess_shipments
from haulhouse.queries import quality, reports, silver
from haulhouse.queries.inputs import open_silver
from haulhouse.reports.mart import Mart
from haulhouse.reports.shipments import tender_fulfilment
from haulhouse.session import configure_session
from tests.helpers import get_final_plan, spark_settings

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def one_hot_tender(spark, data_dir):
    """Return sample Silver tables with shipments heavily skewed toward a single tender."""
    sample_tables = open_silver(spark, str(data_dir / "sf0.001"))
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS shipment_id",
        "string(hash(id)) AS pickup_point",
        "7L AS tender_id",
        "DATE'2026-01-01' AS load_date",
    )
    shipments_df = sample_tables["shipment"].unionByName(
        skewed_df, allowMissingColumns=True
    )
    return sample_tables.map({"shipment": shipments_df}.get)


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "hash(id) AS payload"
    )
    lookup_df = spark.range(30_000).groupBy(expr("id DIV 2 AS key")).count()
    with spark_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" not in get_final_plan(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert "skew=true" in get_final_plan(lookup_join(skewed_df, lookup_df, "key"))


def test_warns_when_session_config_would_prevent_skew_detection(spark):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2001"}), pytest.warns(
        UserWarning, match="hot keys"
    ):
        configure_session(spark)


@pytest.mark.parametrize(
    "job", [assess_shipments, lambda tables: tender_fulfilment(Mart(tables))]
)
def test_skewed_tender_is_split_across_tasks(spark, one_hot_tender, job):
    with spark_settings(spark, LARGE_TABLE_CONF):
        assert re.search(
            r"Join\(skew=true\) \[tender_id", get_final_plan(job(one_hot_tender))
        )


def test_each_fact_feed_is_shuffled_by_shipment_id_only_once(spark, data_dir):
    with spark_settings(spark, LARGE_TABLE_CONF):
        plan = get_final_plan(
            assess_shipments(
                open_silver(spark, str(data_dir / "sf0.001")), with_dispatch=True
            )
        )
    assert len(re.findall(r"Exchange hashpartitioning\(\w*shipment_id", plan)) == 4
    assert plan.count("FileScan") == 6


def test_partial_aggregation_runs_before_shuffle(spark, data_dir):
    plan = get_final_plan(silver.current_shipments(spark, str(data_dir / "sf0.001")))
    assert re.search(r"Exchange.*\n.*partial_min", plan)
    assert "Window" not in plan


def test_scans_prune_unused_columns(spark, data_dir):
    plan = get_final_plan(
        quality.duplicate_shipment_keys(spark, str(data_dir / "sf0.001"))
    )
    assert "ReadSchema: struct<shipment_id:bigint,batch_date:date>" in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.temperature_consistency,
        reports.vehicle_as_of_delivery,
        reports.daily_shipment_backlog,
    ],
)
def test_join_queries_avoid_cross_joins_and_python_udfs(spark, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        get_final_plan(query(spark, str(data_dir / "sf0.001"))),
    )
