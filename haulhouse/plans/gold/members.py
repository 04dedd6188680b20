"""Derive dimension members from Silver, before surrogate keys are assigned."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, explode, last, lead, struct

from haulhouse.functions.addresses import parse_address
from haulhouse.model.star import DIM_VEHICLE
from haulhouse.operators.latest import deduplicate_daily
from haulhouse.sources.tables import LOAD_DATE, Layer, union_all

VEHICLE_FEEDS = ("vehicle", "trucks", "trailers")

# These columns change frequently in normal operation, so they don't create a new SCD2 version.
_SCD1_VEHICLE_COLUMNS = ("current_mileage_k", "last_service_date", "next_service_date")
SCD2_VEHICLE_COLUMNS = [
    name for name in DIM_VEHICLE.attributes if name not in _SCD1_VEHICLE_COLUMNS
]


def build_vehicle_snapshots(silver: Layer) -> DataFrame:
    """Build a snapshot of each vehicle for every load date on which it appears in any of its three feeds.

    A snapshot combines the latest vehicle, truck and trailer rows as of that date. There are no snapshots
    before the first vehicle row, and attributes that don't apply to the vehicle type are set to null.
    """
    daily_updates = union_all(
        deduplicate_daily(silver[name], "vehicle_id").select(
            "vehicle_id", LOAD_DATE, struct("*").alias(name)
        )
        for name in VEHICLE_FEEDS
    )
    # The default range frame includes all rows with the same load date, so any of them has that day's full state.
    window = Window.partitionBy("vehicle_id").orderBy(LOAD_DATE)
    forward_fill_columns = {
        name: last(name, ignorenulls=True).over(window) for name in VEHICLE_FEEDS
    }
    filled_df = daily_updates.withColumns(
        {**forward_fill_columns, "_next_day": lead(LOAD_DATE).over(window)}
    )

    null_conditions = {
        name: condition
        for condition, names in DIM_VEHICLE.null_when.items()
        for name in names
    }
    attribute_exprs = [
        f"CAST(if({null_conditions.get(field.name, 'false')}, NULL, {field.origin}) AS {field.data_type}) AS {field.name}"
        for field in DIM_VEHICLE.fields
        if field.name in DIM_VEHICLE.attributes
    ]
    return (
        filled_df.where(f"vehicle IS NOT NULL AND NOT _next_day <=> {LOAD_DATE}")
        .withColumn("vehicle_type", col("vehicle.vehicle_type"))
        .selectExpr("vehicle_id", LOAD_DATE, *attribute_exprs)
    )


def extract_locations(shipments: DataFrame) -> DataFrame:
    """Return the distinct pickup and delivery addresses, with city, state and ZIP parsed where present."""
    addresses = shipments.select(
        explode(array("pickup_point", "delivery_point")).alias("full_address")
    )
    return addresses.dropna().distinct().withColumns(parse_address(col("full_address")))
