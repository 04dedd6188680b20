"""Audits of Silver against the model's key, foreign key and domain constraints and the Gold schema."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from haulhouse.functions.text import Vocabulary
from haulhouse.model.feeds import FEEDS, Feed
from haulhouse.model.star import GOLD_TABLES, Field
from haulhouse.operators import constraints
from haulhouse.operators.joins import merge_subtypes
from haulhouse.operators.summaries import add_label_columns
from haulhouse.plans.silver import get_current_records
from haulhouse.sources.tables import LOAD_DATE, Layer, union_all

# Columns whose stored values must be strictly positive, and columns that also allow zero.
_POSITIVE_COLUMNS = ("capacity_lbs", "weight_lbs", "distance_miles", "rate_usd")
_NON_NEGATIVE_COLUMNS = ("profit_margin_usd",)


def unique_keys(silver: Layer) -> DataFrame:
    """Report the uniqueness of each primary key, and of registration numbers among current vehicles."""
    checks = [
        (name, "primary_key", silver[name], feed.key) for name, feed in FEEDS.items()
    ]
    registration_column = "registration_number"
    checks.append(
        (
            "vehicle",
            registration_column,
            get_current_records(silver, "vehicle", registration_column),
            [registration_column],
        )
    )
    return union_all(
        add_label_columns(
            constraints.summarize_key_uniqueness(df, key),
            table_name=table,
            constraint_name=constraint,
        )
        for table, constraint, df, key in checks
    )


def foreign_keys(silver: Layer) -> DataFrame:
    """Report foreign key values that have no parent row on any load date, with their row counts."""
    return union_all(
        add_label_columns(
            constraints.find_orphan_keys(
                silver[name], column, silver[parent], FEEDS[parent].key[0]
            ),
            child_table=name,
            child_column=column,
            parent_table=parent,
        ).withColumn("orphan_value", F.col("orphan_value").cast("string"))
        for name, feed in FEEDS.items()
        for column, parent in feed.parents.items()
    )


def late_parents(silver: Layer) -> DataFrame:
    """Report, per foreign key, how many values were referenced before their parent arrived, and the delay in days.

    The delays indicate how long a rejected row should be retried before it needs investigation.
    """
    key_date_dfs = []
    for name, feed in FEEDS.items():
        for column, parent in feed.parents.items():
            child_df = silver[name].selectExpr(
                f"string({column}) AS key", f"{LOAD_DATE} AS used"
            )
            parent_df = silver[parent].selectExpr(
                f"string({FEEDS[parent].key[0]}) AS key", f"{LOAD_DATE} AS known"
            )
            key_date_dfs.append(
                add_label_columns(
                    union_all([child_df, parent_df]),
                    child_table=name,
                    child_column=column,
                )
            )
    group_columns = ["child_table", "child_column"]
    return (
        union_all(key_date_dfs)
        .groupBy(*group_columns, "key")
        .agg(expr("min(used) AS used"), expr("datediff(min(known), min(used)) AS wait"))
        .where("key IS NOT NULL AND used IS NOT NULL")
        .groupBy(*group_columns)
        .agg(
            expr("count(1) AS used_keys"),
            expr("count_if(wait > 0) AS late_keys"),
            expr("count_if(wait IS NULL) AS missing_keys"),
            expr("avg(if(wait > 0, wait, NULL)) AS avg_wait_days"),
            expr("max(if(wait > 0, wait, NULL)) AS max_wait_days"),
        )
    )


def required_columns(silver: Layer) -> DataFrame:
    """Count null and empty values in Silver columns that map to a required Gold column."""
    fields_by_table = _map_silver_to_gold_fields(lambda field, _: field.required)
    return union_all(
        add_label_columns(
            constraints.count_missing_values(silver[name], list(fields)),
            table_name=name,
        )
        for name, fields in fields_by_table.items()
    )


def text_lengths(silver: Layer) -> DataFrame:
    """Count Silver strings that exceed the declared maximum length of their Gold column."""
    fields_by_table = _map_silver_to_gold_fields(
        lambda field, silver_type: field.max_length is not None
        and silver_type == "string"
    )
    return union_all(
        add_label_columns(
            constraints.count_length_violations(
                silver[name],
                {column: field.max_length for column, field in fields.items()},
            ),
            table_name=name,
        )
        for name, fields in fields_by_table.items()
    )


def _map_silver_to_gold_fields(
    predicate: Callable[[Field, str], bool],
) -> dict[str, dict[str, Field]]:
    """Map each Silver table and column to its Gold field, filtered by ``predicate(field, silver_type)``."""
    fields_by_table = defaultdict(dict)
    for gold_table in GOLD_TABLES.values():
        for field in gold_table.fields:
            for table, column in field.sources:
                if predicate(field, FEEDS[table].columns[column]):
                    fields_by_table[table][column] = field
    return fields_by_table


def domains(silver: Layer) -> DataFrame:
    """Report values outside their column's accepted values or range, with their row counts."""
    return union_all(
        add_label_columns(
            constraints.find_domain_violations(
                silver[name], _build_domain_checks(feed)
            ),
            table_name=name,
        )
        for name, feed in FEEDS.items()
        if _build_domain_checks(feed)
    )


def _build_domain_checks(
    feed: Feed,
) -> dict[str, tuple[str, Callable[[Column], Column]]]:
    checks = {}
    for entry in feed.mapping:
        if entry.transform.vocabulary:
            checks[entry.target] = (
                "word_list",
                _build_vocabulary_check(entry.transform.vocabulary),
            )
        elif entry.target in _POSITIVE_COLUMNS:
            checks[entry.target] = ("range", lambda col: col > 0)
        elif entry.target in _NON_NEGATIVE_COLUMNS:
            checks[entry.target] = ("range", lambda col: col >= 0)
    return checks


def _build_vocabulary_check(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    return lambda col: col.isin(*vocabulary.words)


def subtypes(silver: Layer) -> DataFrame:
    """Report vehicles and shipments that appear in both, neither or the wrong one of their subtype tables."""

    def get_distinct_ids(name: str) -> DataFrame:
        return (
            silver[name]
            .selectExpr(f"{FEEDS[name].key[0]} AS id")
            .where("id IS NOT NULL")
            .distinct()
        )

    def find_violations(
        entity: str,
        supertype_df: DataFrame,
        tables: dict[str, str],
        declared_type: Column,
    ) -> DataFrame:
        actual_type = F.col("subtypes")
        violation = (
            when(actual_type == "", "no_subtype")
            .when(~actual_type.isin(*tables), "both_subtypes")
            .when(
                declared_type.isin(*tables) & (declared_type != actual_type),
                "wrong_subtype",
            )
        )
        merged_df = merge_subtypes(
            supertype_df,
            {subtype: get_distinct_ids(table) for subtype, table in tables.items()},
            "id",
        )
        checked_df = merged_df.select(
            F.col("id").cast("string").alias("entity_id"), violation.alias("problem")
        )
        return add_label_columns(checked_df.where("problem IS NOT NULL"), entity=entity)

    vehicles_df = get_current_records(
        silver, "vehicle", "vehicle_type"
    ).withColumnRenamed("vehicle_id", "id")
    vehicle_subtypes = {"Truck": "trucks", "Trailer": "trailers"}
    shipment_subtypes = {
        "Internal": "internal_shipment",
        "Brokered": "brokered_shipment",
    }
    return find_violations(
        "vehicle", vehicles_df, vehicle_subtypes, declared_type=F.col("vehicle_type")
    ).union(
        find_violations(
            "shipment",
            get_distinct_ids("shipment"),
            shipment_subtypes,
            declared_type=lit(None),
        )
    )
