"""Bronze ingestion of an archive's feeds, and checks on the delivered files."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.model.feeds import DISPATCH, SERVICE_EVENT
from haulhouse.operators.inference import with_inferred_types
from haulhouse.plans import deliveries
from haulhouse.plans.archive import export_csv, open_archive
from haulhouse.plans.bronze import day_counts, ingest, source_columns
from haulhouse.sources.landing import INGESTION_TIMESTAMP, SOURCE_FILENAME, LandingZone
from haulhouse.sources.scratch import new_folder
from haulhouse.sources.tables import LOAD_DATE, write_table


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feeds from daily CSV files and return the row, cell and file counts per day."""
    work_dir = new_folder(spark, "bronze")
    export_csv(open_archive(spark, data_dir), f"{work_dir}/landing")
    return day_counts(ingest(spark, f"{work_dir}/landing", f"{work_dir}/bronze"))


def bronze_verbatim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the free-text service event feed from CSV files and return its Bronze rows with unmodified values."""
    work_dir = new_folder(spark, "bronze")
    feed_names = [SERVICE_EVENT.name]
    export_csv(open_archive(spark, data_dir), f"{work_dir}/landing", feed_names)
    bronze = ingest(spark, f"{work_dir}/landing", f"{work_dir}/bronze", feed_names)
    audit_columns = (LOAD_DATE, SOURCE_FILENAME, INGESTION_TIMESTAMP)
    return bronze.records(SERVICE_EVENT.name).select(
        *SERVICE_EVENT.raw_columns, *audit_columns
    )


def file_existence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a file exists in the landing zone for each feed and day, and log the missing files."""
    work_dir = new_folder(spark, "deliveries")
    export_csv(open_archive(spark, data_dir), f"{work_dir}/landing")
    calendar_df = deliveries.delivery_calendar(
        LandingZone(spark, f"{work_dir}/landing")
    )
    deliveries.log_missing_deliveries(calendar_df, f"{work_dir}/missing_deliveries")
    return calendar_df


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dispatch feed from CSV files, inferring the schema from all of its values."""
    landing_dir = new_folder(spark, "landing")
    export_csv(
        open_archive(spark, data_dir), landing_dir, [DISPATCH.name], by_day=False
    )
    raw_df = LandingZone(spark, landing_dir).read(DISPATCH.name)
    return with_inferred_types(raw_df.select(*source_columns(raw_df)))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each column in each daily batch."""
    return deliveries.daily_types(open_archive(spark, data_dir))


def schema_drift_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a log of the columns that are added, removed or change type between consecutive batches."""
    return write_table(
        deliveries.type_changes(open_archive(spark, data_dir)),
        new_folder(spark, "schema-drift"),
    )
