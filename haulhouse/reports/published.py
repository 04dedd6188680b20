"""Reports that query the published star schema by table name only, as a downstream consumer would."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from haulhouse.functions.text import quoted
from haulhouse.reports.mart import sum_measures


def service_events(spark: SparkSession, database: str, vehicle_key: int) -> DataFrame:
    """Return the service events for one vehicle version."""
    return spark.table(f"{quoted(database)}.dim_vehicle_service").where(
        col("vehicle_key") == vehicle_key
    )


def summarize_vehicle_usage(spark: SparkSession, database: str) -> DataFrame:
    """Aggregate the service events and shipments that reference each vehicle version."""
    versions, events, facts = (
        spark.table(f"{quoted(database)}.{name}")
        for name in ("dim_vehicle", "dim_vehicle_service", "fact_shipments")
    )
    service_stats = events.groupBy("vehicle_key").agg(
        count("*").alias("service_events"),
        F.max("service_date").alias("latest_service"),
        *sum_measures("mechanic_cost_usd"),
    )
    shipment_counts = facts.groupBy("vehicle_key").agg(count("*").alias("shipments"))
    usage = versions.select("vehicle_key", "vehicle_id", "effective_date", "is_current")
    usage = usage.join(service_stats, "vehicle_key", "left").join(
        shipment_counts, "vehicle_key", "left"
    )
    return usage.fillna(0, ["service_events", "shipments"])
