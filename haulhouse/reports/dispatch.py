"""Reports on driver and vehicle dispatch assignments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, to_date, trunc

from haulhouse.functions.times import date_from_key, iso_month
from haulhouse.model.vocabulary import COLD_CHAIN_TEMPERATURES, UNDELIVERED_STATUSES
from haulhouse.operators.joins import lookup_join
from haulhouse.plans.silver import get_current_records
from haulhouse.reports.mart import Mart
from haulhouse.sources.tables import LOAD_DATE


def driver_workload(mart: Mart) -> DataFrame:
    """Aggregate shipments per driver and month, allocating each shipment's miles equally among its crew."""
    crews = mart.silver["dispatch"].select("shipment_id", "driver_id").distinct()
    crew_sizes = crews.groupBy("shipment_id").agg(count("*").alias("crew_size"))
    allocations = (
        mart.facts()
        .where("shipment_type = 'Internal'")
        .join(crew_sizes, "shipment_id")
        .select(
            "shipment_id",
            trunc(date_from_key(col("delivery_date_key")), "month").alias(
                "delivery_month"
            ),
            "crew_size",
            expr("coalesce(double(distance_miles), 0) / crew_size AS miles"),
        )
    )
    return (
        lookup_join(crews, allocations, "shipment_id", "inner")
        .groupBy("driver_id", "delivery_month")
        .agg(
            expr("count(1) AS shipments"),
            expr("count_if(crew_size > 1) AS team_shipments"),
            expr("sum(miles) AS allocated_miles"),
        )
        .withColumn("delivery_month", iso_month(col("delivery_month")))
    )


def dispatch_fanout(mart: Mart) -> DataFrame:
    """Return shipments with multiple driver-truck pairs, along with the pair the fact table uses for each."""
    pair_counts = (
        mart.silver["dispatch"].groupBy("shipment_id", "driver_id", "truck_id").count()
    )
    shipments = pair_counts.groupBy("shipment_id").agg(
        expr("sum(count) AS dispatch_rows"),
        expr("count(1) AS pairs"),
        expr("min(struct(driver_id, truck_id)) AS shown"),
    )
    return shipments.where("pairs > 1").select(
        "shipment_id", "dispatch_rows", "pairs", "shown.*"
    )


def vehicle_roles(mart: Mart) -> DataFrame:
    """Check that each distinct dispatch references a valid truck and trailer, and flag swapped IDs."""
    dispatches = mart.silver["dispatch"].drop(LOAD_DATE).distinct()
    vehicles = get_current_records(mart.silver, "vehicle", "vehicle_type").fillna(
        {"vehicle_type": ""}
    )
    enriched = dispatches
    for role in ("truck", "trailer"):
        enriched = lookup_join(
            enriched, vehicles.toDF(f"{role}_id", f"{role}_is"), f"{role}_id"
        )

    def build_check_sql(role: str, expected_type: str) -> str:
        return f"""CASE WHEN {role}_id IS NULL THEN 'none' WHEN {role}_is IS NULL THEN 'unknown'
                        WHEN {role}_is = '{expected_type}' THEN 'ok' ELSE 'wrong_type' END AS {role}_check"""

    return enriched.selectExpr(
        *dispatches.columns,
        build_check_sql("truck", "Truck"),
        build_check_sql("trailer", "Trailer"),
        "truck_is <=> 'Trailer' AND trailer_is <=> 'Truck' AS swapped",
    )


def compliance_violations(mart: Mart) -> DataFrame:
    """Return each license, hours-of-service, refrigeration or weight violation with its driver or trailer."""
    silver = mart.silver
    shipments = get_current_records(
        silver,
        "shipment",
        "delivery_status",
        "delivery_date",
        "temp_requirements",
        "tender_id",
    )
    loads = lookup_join(
        shipments, get_current_records(silver, "tender", "weight_lbs"), "tender_id"
    ).select(
        "shipment_id",
        "weight_lbs",
        to_date("delivery_date").alias("delivery_day"),
        col("delivery_status").isin(*UNDELIVERED_STATUSES).alias("is_under_way"),
        col("temp_requirements").isin(*COLD_CHAIN_TEMPERATURES).alias("is_cold"),
    )
    drivers = get_current_records(silver, "driver", "license_expiry_date", "hos_status")
    enriched = lookup_join(silver["dispatch"], loads, "shipment_id", "inner")
    enriched = lookup_join(enriched, drivers, "driver_id")
    enriched = lookup_join(
        enriched,
        get_current_records(silver, "trailers", "capacity_lbs", "has_refrigeration"),
        "trailer_id",
    )

    def flag_violation(violation: str, subject_col: str, condition: str) -> Column:
        return expr(
            f"if({condition}, struct('{violation}' AS violation, string({subject_col}) AS subject_id), NULL)"
        )

    violations = array(
        flag_violation(
            "expired_license", "driver_id", "license_expiry_date < delivery_day"
        ),
        flag_violation(
            "hours_of_service",
            "driver_id",
            "hos_status = 'Non-Compliant' AND is_under_way",
        ),
        flag_violation(
            "no_refrigeration", "trailer_id", "is_cold AND NOT has_refrigeration"
        ),
        flag_violation("overweight", "trailer_id", "weight_lbs > capacity_lbs"),
    )
    return (
        enriched.select("shipment_id", inline(violations))
        .where("violation IS NOT NULL")
        .distinct()
    )
