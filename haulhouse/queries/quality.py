"""Data quality reports on an archive's raw rows, and audits of its Silver rows."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.plans import audits, quality
from haulhouse.plans.archive import BATCH_DATE, open_archive
from haulhouse.plans.gold.audit import control_totals
from haulhouse.plans.silver import build_silver_views
from haulhouse.queries.inputs import open_silver
from haulhouse.reports.mart import Mart
from haulhouse.sources.scratch import new_folder
from haulhouse.sources.tables import LOAD_DATE, write_table


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the violation count for each of the 24 data quality rules."""
    bronze = open_archive(spark, data_dir)
    return write_table(
        quality.build_rule_report(bronze, build_silver_views(bronze)),
        new_folder(spark, "rule-report"),
    )


def quarantine_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every dropped row in full, and return each row's key and drop reason."""
    quarantine_df = write_table(
        quality.dropped_rows(open_archive(spark, data_dir)),
        new_folder(spark, "quarantine"),
    )
    return quarantine_df.drop("record").withColumnRenamed(LOAD_DATE, BATCH_DATE)


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that reach Silver with a value that was flagged or set to null."""
    return quality.flagged_rows(open_archive(spark, data_dir)).withColumnRenamed(
        LOAD_DATE, BATCH_DATE
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each cast column that fail to convert and become null."""
    return quality.cast_failures(open_archive(spark, data_dir))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each mixed-format delivery date into a timestamp, an ISO date and a date key."""
    return quality.delivery_times(open_archive(spark, data_dir))


def duplicate_shipment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment IDs that occur more than once."""
    return quality.repeated_shipments(open_archive(spark, data_dir))


def duplicate_dispatch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatch keys that occur more than once."""
    return quality.repeated_dispatches(open_archive(spark, data_dir))


def temperature_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment rows whose temperature differs from that of a matching tender row."""
    bronze = open_archive(spark, data_dir)
    return quality.find_temperature_conflicts(bronze, build_silver_views(bronze))


def layer_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and sums of the five measures in Bronze, Silver and Gold."""
    bronze = open_archive(spark, data_dir)
    return control_totals(bronze, Mart(build_silver_views(bronze)).facts())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the uniqueness of Silver primary keys and registration numbers."""
    return audits.unique_keys(open_silver(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check Silver tables for foreign keys with no matching parent row."""
    return audits.foreign_keys(open_silver(spark, data_dir))


def late_arriving_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often, and by how many days, each parent table's rows arrive after their child rows."""
    return audits.late_parents(open_silver(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for missing values in the Silver columns that Gold requires."""
    return audits.required_columns(open_silver(spark, data_dir))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check Silver columns against their allowed values and ranges."""
    return audits.domains(open_silver(spark, data_dir))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for Silver strings that exceed the maximum lengths declared in Gold."""
    return audits.text_lengths(open_silver(spark, data_dir))


def check_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for vehicles and shipments that appear in both subtype tables, in neither, or in the wrong one."""
    return audits.subtypes(open_silver(spark, data_dir))
