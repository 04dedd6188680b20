"""Business reports that run directly on a feed archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulhouse.plans.archive import open_archive
from haulhouse.plans.silver import build_silver_views
from haulhouse.queries.inputs import open_mart
from haulhouse.reports import dispatch, fleet, locations, network, partners, shipments
from haulhouse.reports.mart import Mart

REPORT_DATE = date(2026, 3, 1)


def shipment_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the five measures by month, quarter and year, with subtotals."""
    return shipments.calendar_rollup(open_mart(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of each measure."""
    return shipments.measure_quantiles(open_mart(spark, data_dir))


def on_time_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time delivery performance per client and shipment type."""
    return shipments.on_time_delivery(open_mart(spark, data_dir))


def tender_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tender's fulfilment progress and whether it was shipped as ordered."""
    return shipments.tender_fulfilment(open_mart(spark, data_dir))


def daily_shipment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per status for each day from the feed's first load date to its last."""
    bronze = open_archive(spark, data_dir)
    return shipments.daily_backlog(
        Mart(build_silver_views(bronze)), received=bronze["shipment"]
    )


def client_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by shipment count."""
    return partners.client_ranking(open_mart(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, price per mile, margin and losses for each third-party carrier."""
    return partners.carrier_scorecard(open_mart(spark, data_dir))


def duplicate_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client accounts into companies by shared phone numbers and email addresses."""
    return partners.client_groups(open_mart(spark, data_dir))


def driver_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment counts and allocated miles per driver and month."""
    return dispatch.driver_workload(open_mart(spark, data_dir))


def dispatch_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments that would fan out into multiple rows when joined to their dispatches."""
    return dispatch.dispatch_fanout(open_mart(spark, data_dir))


def trailer_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each dispatch references a valid truck and a valid trailer."""
    return dispatch.vehicle_roles(open_mart(spark, data_dir))


def dispatch_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatches that violate the licence, hours, refrigeration or weight rules."""
    return dispatch.compliance_violations(open_mart(spark, data_dir))


def truck_operating_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's fuel and maintenance costs per mile."""
    return fleet.truck_costs(open_mart(spark, data_dir))


def vehicle_service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's service events in order, with service intervals and cumulative costs."""
    return fleet.service_history(open_mart(spark, data_dir))


def vehicle_as_of_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each own-fleet shipment with its truck's version as of the delivery date."""
    return fleet.vehicle_at_delivery(open_mart(spark, data_dir))


def fleet_service_due(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DATE
) -> DataFrame:
    """Return the current fleet with overdue services and days under maintenance."""
    return fleet.service_due(open_mart(spark, data_dir), report_day)


def top_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest destinations from each pickup city."""
    return network.top_lanes(open_mart(spark, data_dir))


def hub_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every address reachable from the busiest hub in the graph of driven legs."""
    return network.hub_reach(open_mart(spark, data_dir))


def location_spelling_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each address spelling variant to the canonical spelling of its location."""
    return locations.match_spellings(open_mart(spark, data_dir))


def stop_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each driver-entered stop in ``stop_log.parquet`` to a location, and flag whether it was planned."""
    return locations.resolve_stop_locations(
        open_mart(spark, data_dir), spark.read.parquet(f"{data_dir}/stop_log.parquet")
    )
