"""Slowly changing dimensions (SCD).

These functions compute the rows a dimension should contain after a batch; ``merge.merge`` writes them.
Windows run over one row per member and day, so partition size is bounded by the number of days
rather than by data volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
)

from haulhouse.functions.times import date_key
from haulhouse.operators.latest import get_latest_records, deduplicate_daily
from haulhouse.sources.tables import LOAD_DATE

SOURCE_DATE = "source_date"


def merge_scd1(
    existing_df: DataFrame, batch_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the merged SCD Type 1 row for each member in a batch of complete days.

    ``source_date`` is the load date that supplied the attributes, so late-arriving data never
    overwrites newer values. ``effective_date`` is the date on which the member was first seen.
    """
    incoming_df = get_latest_records(
        batch_df, key, F.min(LOAD_DATE).alias("effective_date")
    )
    incoming_df = incoming_df.withColumnRenamed(LOAD_DATE, SOURCE_DATE)
    is_stale = f"new.{SOURCE_DATE} < old.{SOURCE_DATE}"
    return (
        incoming_df.alias("new")
        .join(existing_df.alias("old"), key, "left")
        .selectExpr(
            key,
            *(
                f"if({is_stale}, old.{name}, new.{name}) AS {name}"
                for name in (*attributes, SOURCE_DATE)
            ),
            "least(old.effective_date, new.effective_date) AS effective_date",
        )
    )


def build_scd1_change_log(
    history_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the SCD Type 1 ``action`` and ``changed_columns`` for each member and load date."""
    previous_values = lag(struct(*attributes)).over(
        Window.partitionBy(key).orderBy(LOAD_DATE)
    )
    change_exprs = [
        f"if(before IS NULL OR before.{name} <=> {name}, NULL, '{name}')"
        for name in attributes
    ]
    action_expr = "CASE WHEN before IS NULL THEN 'insert' WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END"
    return (
        deduplicate_daily(history_df, key)
        .withColumn("before", previous_values)
        .withColumn("changed_columns", concat_ws(",", *map(expr, change_exprs)))
        .selectExpr(key, LOAD_DATE, f"{action_expr} AS action", "changed_columns")
    )


def build_scd2_versions(
    snapshots_df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions from one snapshot per member and ``load_date``.

    A change in a tracked column starts a new version, valid from ``effective_date`` (inclusive) to
    ``expiry_date`` (exclusive). Untracked columns take their latest value within the version.
    """
    attributes = [name for name in snapshots_df.columns if name not in (key, LOAD_DATE)]
    window = Window.partitionBy(key).orderBy(LOAD_DATE)
    tracked_values = struct(*tracked_columns)
    version_start = when(
        ~tracked_values.eqNullSafe(lag(tracked_values).over(window)), col(LOAD_DATE)
    )
    flagged_df = snapshots_df.withColumns(
        {
            "_opened": version_start,
            "_closes": ~tracked_values.eqNullSafe(lead(tracked_values).over(window)),
            "expiry_date": lead(LOAD_DATE).over(window),
        }
    )
    return (
        flagged_df.withColumn("effective_date", F.max("_opened").over(window))
        .where("_closes")
        .selectExpr(
            key,
            *attributes,
            "effective_date",
            "expiry_date",
            "expiry_date IS NULL AS is_current",
        )
    )


def merge_scd2(
    existing_df: DataFrame,
    snapshots_df: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Merge snapshots into an SCD Type 2 dimension and return all versions of the members in either input.

    A member's history is rebuilt from its earliest snapshot onward; existing versions that started
    before then are retained. New days therefore extend a history, and a full set of snapshots repairs it.
    """
    existing_snapshots_df = existing_df.withColumnRenamed(
        "effective_date", LOAD_DATE
    ).select(*snapshots_df.columns)
    combined_df = snapshots_df.withColumn("_stated_on", col(LOAD_DATE)).unionByName(
        existing_snapshots_df, allowMissingColumns=True
    )
    first_snapshot_date = F.min("_stated_on").over(
        Window.partitionBy(key).orderBy(LOAD_DATE)
    )
    retained_df = combined_df.withColumn("_since", first_snapshot_date).where(
        "_stated_on IS NOT NULL OR _since IS NULL"
    )
    return build_scd2_versions(
        retained_df.select(*snapshots_df.columns), key, tracked_columns
    )


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day from ``start_date`` through ``end_date``, with English month and weekday names."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    dates_df = offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("full_date")
    )
    return dates_df.withColumn("date_key", date_key(col("full_date"))).selectExpr(
        "date_key",
        "full_date",
        "day(full_date) AS day",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "quarter(full_date) AS quarter",
        "year(full_date) AS year",
        "date_format(full_date, 'EEEE') AS weekday_name",
        "weekday(full_date) >= 5 AS is_weekend",
    )
