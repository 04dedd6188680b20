"""Reports on the network of pickup and delivery locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, split_part

from haulhouse.functions.addresses import extract_city_state
from haulhouse.operators.graph import find_shortest_paths
from haulhouse.plans.silver import get_current_records
from haulhouse.reports.mart import Mart


def top_lanes(mart: Mart, lanes: int = 5) -> DataFrame:
    """Return the top destinations by volume for each pickup city, excluding addresses without a city and state."""
    roles = ("pickup", "delivery")
    endpoint_cols = {
        f"{role}_{part}": split_part(role, lit(", "), lit(position))
        for role in roles
        for position, part in enumerate(("city", "state"), start=1)
    }
    # Filter on the count rather than the locations, so predicate pushdown doesn't parse every address twice.
    lane_stats = (
        mart.facts("pickup_address", "delivery_address")
        .withColumns(
            {role: extract_city_state(col(f"{role}_address")) for role in roles}
        )
        .groupBy(*roles)
        .agg(
            expr("count(pickup, delivery) AS shipments"),
            expr("avg(double(distance_miles)) AS avg_distance_miles"),
        )
        .where("shipments > 0")
        .withColumns(endpoint_cols)
    )
    # Filtering on the rank lets each task keep only its local top lanes before the window shuffle.
    rank_window = Window.partitionBy("pickup_city", "pickup_state").orderBy(
        desc("shipments"), "delivery_state", "delivery_city"
    )
    ranked = lane_stats.withColumn("lane_rank", row_number().over(rank_window)).where(
        col("lane_rank") <= lanes
    )
    return ranked.select(
        "pickup_city",
        "pickup_state",
        "lane_rank",
        "delivery_city",
        "delivery_state",
        "shipments",
        "avg_distance_miles",
    )


def hub_reach(mart: Mart) -> DataFrame:
    """Return every address reachable from the busiest pickup point, using the path with the fewest shipment legs."""
    legs = get_current_records(
        mart.silver, "shipment", "pickup_point", "delivery_point", "distance_miles"
    ).where(
        "pickup_point != '' AND delivery_point != '' AND distance_miles IS NOT NULL"
    )
    routes = mart.scratch.keep(
        legs.groupBy(
            col("pickup_point").alias("origin"),
            col("delivery_point").alias("destination"),
        ).agg(
            F.min("distance_miles").cast("decimal(20,2)").alias("length"),
            count("*").alias("legs"),
        )
    )
    pickup_counts = routes.groupBy(col("origin").alias("node")).agg(
        F.sum("legs").alias("legs")
    )
    hub = pickup_counts.orderBy(desc("legs"), "node").limit(1)
    return find_shortest_paths(routes, hub, mart.scratch).toDF(
        "full_address", "legs", "miles"
    )
