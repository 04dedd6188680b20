"""Reports on clients and third-party carriers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    length,
    regexp_replace,
    try_divide,
    when,
)

from haulhouse.operators.graph import connected_components, build_token_edges
from haulhouse.operators.joins import lookup_join
from haulhouse.plans.silver import get_current_records
from haulhouse.reports.mart import Mart, sum_measures

# Shorter phone numbers are placeholders or extensions and cannot identify a client.
MIN_PHONE_DIGITS = 7


def client_ranking(mart: Mart) -> DataFrame:
    """Return every client with its totals, share of shipments and rank by shipment volume."""
    measures = ("weight_lbs", "rate_usd", "profit_margin_usd")
    totals = (
        mart.facts("client_id")
        .groupBy("client_id")
        .agg(
            expr("count(1) AS shipments"),
            expr("count_if(shipment_type = 'Brokered') AS brokered_shipments"),
            *sum_measures(*measures),
        )
    )
    clients = mart.scratch.keep(
        mart.clients().join(totals, "client_id", "left").fillna(0, totals.columns[1:])
    )

    # Rank over a histogram to keep the unpartitioned window small: n facts give at most sqrt(2n) + 1 distinct volumes.
    rank_window = Window.orderBy(desc("shipments"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_shipments = F.sum(col("shipments") * col("count")).over(total_window)
    volume_histogram = clients.groupBy("shipments").count()
    ranks = volume_histogram.select(
        "shipments",
        try_divide("shipments", total_shipments).alias("shipment_share"),
        (F.sum("count").over(rank_window) - col("count") + 1).alias("volume_rank"),
    )
    return lookup_join(clients, ranks, "shipments").select(
        *clients.columns, "shipment_share", "volume_rank"
    )


def carrier_scorecard(mart: Mart) -> DataFrame:
    """Return every carrier with its volume, loss-making shipments, margin and rate per mile."""

    def build_ratio_sql(numerator: str, denominator: str) -> str:
        non_null_filter = (
            f"FILTER (WHERE {numerator} IS NOT NULL AND {denominator} IS NOT NULL)"
        )
        return f"try_divide(double(sum({numerator}) {non_null_filter}), double(sum({denominator}) {non_null_filter}))"

    totals = (
        mart.facts("carrier_id")
        .groupBy("carrier_id")
        .agg(
            expr("count(1) AS shipments"),
            expr("count_if(profit_margin_usd < 0) AS loss_shipments"),
            *sum_measures("rate_usd", "profit_margin_usd"),
            expr(build_ratio_sql("profit_margin_usd", "rate_usd")).alias(
                "margin_ratio"
            ),
            expr(build_ratio_sql("rate_usd", "distance_miles")).alias("rate_per_mile"),
        )
    )
    scorecard = mart.carriers().join(totals, "carrier_id", "left")
    return scorecard.fillna(
        0, ["shipments", "loss_shipments", "rate_usd", "profit_margin_usd"]
    )


def client_groups(mart: Mart) -> DataFrame:
    """Group client accounts into connected components linked by shared phone numbers or email addresses.

    ``group_id`` is the smallest client ID in the group and ``group_size`` is its number of accounts.
    """
    accounts = get_current_records(
        mart.silver, "client", "phone", "email"
    ).withColumnRenamed("client_id", "node")
    phone_digits = regexp_replace("phone", "[^0-9]+", "")
    contacts = array(
        when(length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
        when(col("email").contains("@"), col("email")),
    )
    tokens = mart.scratch.keep(
        accounts.select("node", explode(contacts).alias("token"))
    )
    components = connected_components(build_token_edges(tokens.dropna()), mart.scratch)

    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        expr("count(1) + 1 AS group_size")
    )
    memberships = tokens.select("node").distinct().join(components, "node", "left")
    memberships = memberships.selectExpr(
        "node AS client_id", "coalesce(root, node) AS group_id"
    )
    return lookup_join(memberships, group_sizes, "group_id").fillna(1, "group_size")
