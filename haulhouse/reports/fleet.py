"""Reports on the company-owned fleet."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    least,
    lit,
    max_by,
    to_date,
    when,
)

from haulhouse.functions.times import date_from_key
from haulhouse.operators.joins import join_version_as_of
from haulhouse.operators.ordered import add_running_values
from haulhouse.reports.mart import Mart, sum_measures


def service_due(mart: Mart, report_date: date | None = None) -> DataFrame:
    """Return each vehicle's current state, days until its next service and total days under maintenance."""
    as_of_date = lit(report_date or datetime.now(UTC).date())
    days_valid = greatest(
        datediff(least("expiry_date", as_of_date), "effective_date"), lit(0)
    )
    maintenance_days = when(
        col("vehicle_status") == "UnderMaintenance", days_valid
    ).otherwise(0)
    attribute_cols = ("vehicle_type", "vehicle_status", "next_service_date")
    fleet = (
        mart.vehicles()
        .groupBy("vehicle_id")
        .agg(
            *(max_by(name, "effective_date").alias(name) for name in attribute_cols),
            count("*").alias("versions"),
            F.sum(maintenance_days).alias("maintenance_days"),
        )
    )
    days_to_service = datediff("next_service_date", as_of_date)
    return fleet.select(
        "vehicle_id",
        *attribute_cols,
        days_to_service.alias("days_to_service"),
        coalesce(days_to_service < 0, lit(False)).alias("is_overdue"),
        "versions",
        "maintenance_days",
    )


def service_history(mart: Mart) -> DataFrame:
    """Number each vehicle's service events by date, adding days since the previous event and the running cost."""
    service_day = to_date("service_date")
    events = add_running_values(
        mart.services(),
        "vehicle_id",
        [asc_nulls_last("service_date"), "service_event_id"],
        mart.scratch,
        totals={"visit_number": lit(1), "running_cost_usd": col("mechanic_cost_usd")},
        previous={"previous_day": service_day},
    )
    return events.select(
        "vehicle_id",
        "service_event_id",
        col("visit_number").cast("int"),
        "service_date",
        "service_type",
        "mechanic_cost_usd",
        datediff(service_day, "previous_day").alias("days_since_previous"),
        col("running_cost_usd").cast("decimal(20,2)"),
    )


def truck_costs(mart: Mart) -> DataFrame:
    """Return each truck's fuel and maintenance costs and its combined cost per mile."""
    trucks = (
        mart.vehicles()
        .where("is_current AND vehicle_type = 'Truck'")
        .select("vehicle_id", "engine_type")
    )
    shipments_by_vehicle = mart.facts("vehicle_id").groupBy("vehicle_id")
    services_by_vehicle = mart.services().groupBy("vehicle_id")
    for totals in (
        shipments_by_vehicle.agg(
            count("*").alias("shipments"),
            *sum_measures("distance_miles", "fuel_cost_usd"),
        ),
        services_by_vehicle.agg(
            count("*").alias("service_events"), *sum_measures("mechanic_cost_usd")
        ),
    ):
        trucks = trucks.join(totals, "vehicle_id", "left").fillna(0, totals.columns[1:])
    cost_per_mile_sql = (
        "try_divide(double(fuel_cost_usd + mechanic_cost_usd), double(distance_miles))"
    )
    return trucks.withColumn("cost_per_mile", expr(cost_per_mile_sql))


def vehicle_at_delivery(mart: Mart) -> DataFrame:
    """Return each internal shipment with its truck's status as of the delivery date and its current status."""
    delivery_day = date_from_key(col("delivery_date_key")).alias("delivery_day")
    deliveries = mart.facts("vehicle_id").select(
        "shipment_id", "vehicle_id", delivery_day
    )
    history = mart.vehicles().select(
        "vehicle_id", "vehicle_status", "effective_date", "expiry_date", "is_current"
    )
    return join_version_as_of(
        deliveries, history, "vehicle_id", "delivery_day"
    ).selectExpr(
        *deliveries.columns,
        "as_of.effective_date AS version_date",
        "as_of.vehicle_status AS status_then",
        "current.vehicle_status AS status_now",
    )
