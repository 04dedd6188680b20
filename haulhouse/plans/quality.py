"""Data quality reports on Bronze rows: rule violations, dropped and flagged rows, conflicts and cast failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    to_date,
)

from haulhouse.functions.numbers import is_number
from haulhouse.functions.text import quoted, standardize
from haulhouse.functions.times import (
    date_key,
    iso_date,
    read_timestamp,
    read_us_timestamp,
)
from haulhouse.model.feeds import DISPATCH, FEEDS, SHIPMENT, Feed
from haulhouse.model.vocabulary import TEMPERATURE
from haulhouse.operators import rules
from haulhouse.operators.constraints import (
    count_parent_mismatches,
    find_parent_mismatches,
    find_duplicate_keys,
)
from haulhouse.operators.joins import replicate_rows
from haulhouse.operators.mapping import (
    DECIMAL,
    ID,
    INTEGER,
    MappingEntry,
    TransformKind,
    get_target_expressions,
)
from haulhouse.operators.rules import RuleAction
from haulhouse.operators.summaries import add_label_columns, summarize
from haulhouse.sources.tables import LOAD_DATE, Layer, union_all

RULE_REPORT_SCHEMA = "table_name string, column_name string, rule string, action string, violations bigint"


def build_rule_report(bronze: Layer, silver: Layer) -> DataFrame:
    """Return the violation count for every rule of every feed, including rules with no violations."""
    report_dfs = []
    for name, feed in FEEDS.items():
        report_dfs.append(
            add_label_columns(
                rules.count_violations(bronze[name], feed.rules), table_name=name
            )
        )
        report_dfs += count_duplicate_keys(feed, bronze) + count_feed_mismatches(
            feed, bronze, silver
        )
    return union_all(report_dfs)


def count_duplicate_keys(feed: Feed, bronze: Layer) -> list[DataFrame]:
    """Return the rule report row that counts duplicate keys, or an empty list if the feed does not report them."""
    if not feed.report_duplicates:
        return []
    duplicate_count_df = find_duplicate_keys(bronze[feed.name], feed.key).selectExpr(
        "count(1) AS violations"
    )
    return [_build_flag_report_row(duplicate_count_df, feed, feed.key[0], "duplicate")]


def count_feed_mismatches(feed: Feed, bronze: Layer, silver: Layer) -> list[DataFrame]:
    """Return the rule report rows that count raw values differing from the parent table's Silver value."""
    report_dfs = []
    for column, foreign_key in feed.same_as_parent.items():
        mismatch_count_df = count_parent_mismatches(
            _get_valid_rows_with_parsed_ids(feed, bronze),
            silver[feed.parents[foreign_key]],
            foreign_key,
            column,
        )
        report_dfs.append(
            _build_flag_report_row(
                mismatch_count_df.toDF("violations"), feed, column, "mismatch"
            )
        )
    return report_dfs


def _build_flag_report_row(
    count_df: DataFrame, feed: Feed, column: str, rule: str
) -> DataFrame:
    return add_label_columns(
        count_df,
        table_name=feed.name,
        column_name=column,
        rule=rule,
        action=RuleAction.FLAG.value,
    )


def _get_valid_rows_with_parsed_ids(feed: Feed, bronze: Layer) -> DataFrame:
    """Return the Bronze rows that pass the drop rules, with IDs parsed as numbers and other columns left raw."""
    valid_df = bronze[feed.name].where(rules.passes_drop_rules(feed.rules))
    return valid_df.withColumns(
        get_target_expressions(
            valid_df, [entry for entry in feed.mapping if entry.transform is ID]
        )
    )


def find_temperature_conflicts(bronze: Layer, silver: Layer) -> DataFrame:
    """Return each pair of a shipment row and a matching tender row whose temperatures differ.

    The shipment's raw value is compared. ``real_conflict`` is false if the values match after standardization.
    """
    shipments_df = _get_valid_rows_with_parsed_ids(SHIPMENT, bronze)
    mismatches_df = find_parent_mismatches(
        shipments_df,
        silver["tender"],
        "tender_id",
        "temp_requirements",
        ["shipment_id"],
    ).select(
        "shipment_id",
        "tender_id",
        col("child_value").alias("shipment_temp"),
        col("parent_value").alias("tender_temp"),
        (standardize(col("child_value"), TEMPERATURE) != col("parent_value")).alias(
            "real_conflict"
        ),
        "pairs",
    )
    return replicate_rows(mismatches_df, col("pairs")).drop("pairs")


def repeated_shipments(bronze: Layer) -> DataFrame:
    """Return duplicate shipment IDs. ``max_rows_per_batch`` is 1 for ordinary updates across batches."""
    daily_counts_df = bronze[SHIPMENT.name].groupBy(*SHIPMENT.key, LOAD_DATE).count()
    totals_df = daily_counts_df.groupBy(*SHIPMENT.key).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("batch_count"),
        F.max("count").alias("max_rows_per_batch"),
    )
    return totals_df.where("row_count > 1")


def repeated_dispatches(bronze: Layer) -> DataFrame:
    """Return duplicate raw dispatch keys. A ``trailer_count`` above 1 indicates conflicting rows."""
    trailer_count = count_distinct("trailer_id").alias("trailer_count")
    return find_duplicate_keys(bronze[DISPATCH.name], DISPATCH.key, trailer_count)


def dropped_rows(bronze: Layer) -> DataFrame:
    """Return every row dropped from Silver, with its first failed rule and the full row as JSON in ``record``."""
    feed_dfs = []
    for name, feed in FEEDS.items():
        quoted_columns = [
            quoted(column) for column in bronze[name].columns if column != LOAD_DATE
        ]
        dropped_df = rules.get_dropped_rows(bronze[name], feed.rules).selectExpr(
            f"CAST({feed.mapping[0].source} AS string) AS record_key",
            LOAD_DATE,
            "column_name",
            "rule",
            "bad_value",
            f"to_json(struct({', '.join(quoted_columns)}), map('ignoreNullFields', 'false')) AS record",
        )
        feed_dfs.append(add_label_columns(dropped_df, table_name=name))
    return union_all(feed_dfs)


def flagged_rows(bronze: Layer) -> DataFrame:
    """Return every row that reaches Silver with a value that was flagged or set to null."""
    feed_dfs = []
    for name, feed in FEEDS.items():
        if any(rule.action is not RuleAction.DROP for rule in feed.rules):
            flagged_df = rules.get_flagged_rows(bronze[name], feed.rules)
            (key_expr,) = get_target_expressions(flagged_df, feed.mapping[:1]).values()
            record_key = key_expr.cast("string").alias("record_key")
            report_df = flagged_df.select(
                "column_name", "action", record_key, "bad_value", LOAD_DATE
            )
            feed_dfs.append(add_label_columns(report_df, table_name=name))
    return union_all(feed_dfs)


def cast_failures(bronze: Layer) -> DataFrame:
    """Count the values in each cast string column that become null, split into ``unreadable`` and ``too_large``."""
    feed_dfs = []
    for name, feed in FEEDS.items():
        conversions = [
            entry
            for entry in feed.mapping
            if entry.transform.kind is TransformKind.CONVERSION
        ]
        column_metrics = [
            _build_cast_metrics(entry)
            for entry in conversions
            if entry.transform is not ID
        ]
        if column_metrics:
            feed_dfs.append(
                add_label_columns(
                    summarize(bronze[name], column_metrics), table_name=name
                )
            )
    return union_all(feed_dfs).selectExpr(
        "table_name",
        "column_name",
        "target_type",
        "filled_cells",
        "filled_cells - readable AS unreadable",
        "readable - converted AS too_large",
        "converted",
    )


def _build_cast_metrics(entry: MappingEntry) -> dict[str, object]:
    source_col = col(entry.source)
    converted_count = count(entry.transform.build(source_col))
    return {
        "column_name": entry.source,
        "target_type": entry.transform.data_type,
        "filled_cells": count(source_col),
        "readable": (
            count_if(is_number(source_col))
            if entry.transform in (INTEGER, DECIMAL)
            else converted_count
        ),
        "converted": converted_count,
    }


def delivery_times(bronze: Layer) -> DataFrame:
    """Parse each shipment row's delivery date as an ISO or US timestamp, and report the format in ``notation``."""
    raw_text = col("raw_text")
    raw_df = bronze[SHIPMENT.name].selectExpr(
        "shipment_id", "delivery_date AS raw_text"
    )
    parsed_df = raw_df.withColumn("iso", read_timestamp(raw_text))
    parsed_df = parsed_df.withColumn(
        "delivery_time", coalesce("iso", read_us_timestamp(raw_text))
    )
    notation_sql = """CASE WHEN raw_text IS NULL THEN 'missing'
                       WHEN iso IS NOT NULL THEN 'iso'
                       WHEN delivery_time IS NOT NULL THEN 'us'
                       ELSE 'unreadable' END AS notation"""
    delivery_date = to_date("delivery_time")
    return parsed_df.select(
        "shipment_id",
        "raw_text",
        expr(notation_sql),
        "delivery_time",
        iso_date(delivery_date).alias("iso_date"),
        date_key(delivery_date).alias("date_key"),
    )
