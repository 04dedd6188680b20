"""Machine learning jobs that run directly on a feed archive."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.learning.common import ScoringResult
from haulhouse.learning.fuel_cost import estimate_fuel_costs
from haulhouse.learning.late_delivery import estimate_late_risk
from haulhouse.learning.segments import segment_clients
from haulhouse.queries.inputs import open_mart
from haulhouse.sources.files import StoragePath
from haulhouse.sources.scratch import new_folder


def fuel_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fuel cost of each own-fleet shipment."""
    return _write_evaluation_report(
        estimate_fuel_costs(open_mart(spark, data_dir)), "fuel-cost"
    )


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late delivery for each shipment."""
    return _write_evaluation_report(
        estimate_late_risk(open_mart(spark, data_dir)), "late-delivery"
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into four segments by weight, distance and refrigeration."""
    return segment_clients(open_mart(spark, data_dir))


def _write_evaluation_report(result: ScoringResult, model_name: str) -> DataFrame:
    """Write the test set metrics for the model and its baseline, and return the scored rows."""
    spark = result.rows.sparkSession
    StoragePath(spark, f"{new_folder(spark, model_name)}/test_metrics.json").write_json(
        result.test_metrics
    )
    return result.rows
