"""Reports on shipment trends, delivery performance and order fulfilment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    greatest,
    lead,
    lit,
    to_date,
    when,
)

from haulhouse.model.feeds import SHIPMENT
from haulhouse.model.star import MEASURES
from haulhouse.model.vocabulary import UNDELIVERED_STATUSES
from haulhouse.operators.joins import lookup_join
from haulhouse.operators.latest import deduplicate_daily
from haulhouse.operators.profile import estimate_quantiles
from haulhouse.plans.silver import get_current_records
from haulhouse.reports.mart import Mart, sum_measures
from haulhouse.sources.tables import LOAD_DATE

_BACKLOG_STATES = {
    "Pending": "pending",
    "In_Transit": "in_transit",
    "Delivered": "delivered",
}


def calendar_rollup(mart: Mart) -> DataFrame:
    """Roll up the measures by month, quarter, year and grand total, per shipment type and for ``All`` types."""
    # Pre-aggregate the facts by month, because each of the eight grouping sets duplicates its input rows.
    monthly_df = (
        mart.facts()
        .groupBy(expr("delivery_date_key DIV 100 AS period"), "shipment_type")
        .agg(
            expr("count(1) AS shipments"),
            expr("count_if(delivery_status = 'Delivered') AS delivered"),
            *sum_measures(*MEASURES),
        )
        .selectExpr("*", "int(period DIV 100) AS year", "int(period % 100) AS month")
        .withColumn("quarter", expr("int((month + 2) DIV 3)"))
    )
    period_cols = ["year", "quarter", "month"]
    grouping_sets = [
        period_cols[:depth] + type_cols
        for depth in range(4)
        for type_cols in ([], ["shipment_type"])
    ]
    count_cols = ("shipments", "delivered")
    level_sql = """CASE WHEN year IS NULL THEN 'total' WHEN quarter IS NULL THEN 'year'
                    WHEN month IS NULL THEN 'quarter' ELSE 'month' END AS level"""
    return (
        monthly_df.groupingSets(grouping_sets, *period_cols, "shipment_type")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols), *sum_measures(*MEASURES)
        )
        .selectExpr(
            level_sql,
            *period_cols,
            "coalesce(shipment_type, 'All') AS shipment_type",
            *count_cols,
            *MEASURES,
        )
    )


def measure_quantiles(mart: Mart) -> DataFrame:
    """Estimate each measure's min, max, median and upper quantiles per shipment type, to set validation thresholds."""
    return estimate_quantiles(mart.facts(), MEASURES, by=["shipment_type"])


def on_time_delivery(mart: Mart) -> DataFrame:
    """Compute late delivery counts, on-time rate and hours late per client and shipment type."""
    delay_sql = "unix_micros(delivery_date) - unix_micros(expected_delivery_date)"
    return (
        mart.promised_facts()
        .where("delivery_status = 'Delivered'")
        .withColumn(
            "hours_late", expr(f"if({delay_sql} > 0, ({delay_sql}) / 3.6e9, NULL)")
        )
        .groupBy("client_id", "shipment_type")
        .agg(
            expr("count(1) AS delivered"),
            expr("count(hours_late) AS late"),
            expr("1 - count(hours_late) / count(1) AS on_time_rate"),
            expr("avg(hours_late) AS avg_hours_late"),
            expr("max(hours_late) AS max_hours_late"),
        )
    )


def tender_fulfilment(mart: Mart) -> DataFrame:
    """Return each order's fulfilment status and its counts of total, delivered and rerouted shipments."""
    tenders_df = get_current_records(
        mart.silver, "tender", "pickup_location", "dropoff_location", "client_id"
    )
    route_cols = ("pickup_point", "delivery_point")
    shipments_df = get_current_records(
        mart.silver,
        "shipment",
        *route_cols,
        "delivery_status",
        "delivery_date",
        "tender_id",
    )
    # A standing order is a hot key: the join spreads it across tasks, which partially aggregate before the next shuffle.
    progress_df = (
        lookup_join(shipments_df, tenders_df, "tender_id")
        .groupBy("tender_id")
        .agg(
            expr("count(1) AS shipments"),
            expr("count_if(delivery_status = 'Delivered') AS delivered"),
            expr(
                "count_if(pickup_point != pickup_location OR delivery_point != dropoff_location) AS rerouted"
            ),
            expr(
                "max(if(delivery_status = 'Delivered', delivery_date, NULL)) AS last_delivery"
            ),
        )
    )
    count_cols = ["shipments", "delivered", "rerouted"]
    fulfilment_sql = """CASE WHEN shipments = 0 THEN 'unshipped' WHEN delivered = shipments THEN 'complete'
                         WHEN delivered = 0 THEN 'open' ELSE 'partial' END AS fulfilment"""
    orders_df = tenders_df.join(progress_df, "tender_id", "left").fillna(0, count_cols)
    return orders_df.selectExpr(
        "tender_id", "client_id", *count_cols, "last_delivery", fulfilment_sql
    )


def daily_backlog(mart: Mart, received: DataFrame | None = None) -> DataFrame:
    """Return a daily snapshot of shipment counts by last known status, plus the overdue count.

    The date range spans the min to max ``load_date`` of ``received``, which defaults to the Silver
    shipments. To avoid cross joining shipments with dates, each status interval emits +1 at its
    start and -1 at its end, and the counts are running totals of those deltas.
    """
    history_df = mart.silver["shipment"].select(
        *SHIPMENT.deciding("delivery_status", "delivery_date"), LOAD_DATE
    )
    daily_status_df = deduplicate_daily(history_df, "shipment_id")
    status = col("delivery_status")
    status_bucket = coalesce(
        *(when(status == value, name) for value, name in _BACKLOG_STATES.items()),
        lit("other"),
    )
    due_date = when(status.isin(*UNDELIVERED_STATUSES), to_date("delivery_date"))
    intervals_df = daily_status_df.select(
        status_bucket.alias("counter"),
        col(LOAD_DATE).alias("begins"),
        lead(LOAD_DATE)
        .over(Window.partitionBy("shipment_id").orderBy(LOAD_DATE))
        .alias("ends"),
        when(due_date.isNotNull(), greatest(date_add(due_date, 1), LOAD_DATE)).alias(
            "late_from"
        ),
    )
    deltas_df = intervals_df.selectExpr(
        """stack(4,
                 counter, begins, 1,
                 counter, ends, -1,
                 'overdue', if(ends <= late_from, NULL, late_from), 1,
                 'overdue', if(ends > late_from, ends, NULL), -1) AS (counter, snapshot_date, step)"""
    )
    date_spine_df = (history_df if received is None else received).selectExpr(
        f"explode(sequence(min({LOAD_DATE}), max({LOAD_DATE}))) AS snapshot_date",
        "true AS is_reported",
    )
    count_cols = [*_BACKLOG_STATES.values(), "other", "overdue"]
    daily_deltas_df = (
        deltas_df.unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            expr("some(is_reported) AS is_reported"),
            *(
                expr(f"sum(if(counter = '{name}', step, 0)) AS {name}")
                for name in count_cols
            ),
        )
        .where("is_reported")
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    running_window = Window.orderBy("snapshot_date")
    return daily_deltas_df.select(
        "snapshot_date",
        *(F.sum(name).over(running_window).alias(name) for name in count_cols),
    )
