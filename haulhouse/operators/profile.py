"""Column profiling: exact statistics in a single shuffle, and sketch-based estimates that shuffle no raw values."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    percentile_approx,
    row_number,
)

from haulhouse.functions.text import quoted
from haulhouse.operators.summaries import summarize
from haulhouse.sources.tables import create_literal_df, union_all

# 2**14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# The error in frequent value counts is at most 3.5 / _MAX_TRACKED_VALUES of the total count.
_MAX_TRACKED_VALUES = 4096


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of schema metadata per column. ``column_id`` is sequential across all tables."""
    column_ids = count()
    records = [
        {
            "column_id": next(column_ids),
            "table_name": table_name,
            "column_name": field.name,
            "ordinal": ordinal,
            "data_type": field.dataType.simpleString(),
            "nullable": "Yes" if field.nullable else "No",
        }
        for table_name, df in tables.items()
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    schema = "column_id int, table_name string, column_name string, ordinal int, data_type string, nullable string"
    return create_literal_df(next(iter(tables.values())).sparkSession, records, schema)


def profile_columns(tables: Mapping[str, DataFrame], num_samples: int = 3) -> DataFrame:
    """Return each column's schema metadata, null count, exact distinct count and most frequent values.

    Null counts as a distinct value. Each table is scanned once, and the counts and samples share
    a single shuffle by value.
    """
    column_id_offsets = accumulate(
        (len(df.columns) for df in tables.values()), initial=0
    )
    frequencies_df = (
        union_all(map(_unpivot_cells, tables.values(), column_id_offsets))
        .groupBy("column_id", "value")
        .count()
    )
    counts_df = frequencies_df.groupBy("column_id").agg(
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        expr("count(1) AS distinct_count"),
    )
    # Filtering on the rank lets each task keep only its local top values before the window shuffle.
    frequency_window = Window.partitionBy("column_id").orderBy(
        isnull("value"), desc("count"), "value"
    )
    samples_df = (
        frequencies_df.withColumn("place", row_number().over(frequency_window))
        .where(col("place") <= num_samples)
        .groupBy("column_id")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(place, value))).value, ', ') AS sample_values"
            )
        )
    )
    profile_df = (
        describe_columns(tables)
        .join(counts_df, "column_id", "left")
        .join(samples_df, "column_id", "left")
    )
    return profile_df.selectExpr(
        "table_name",
        "column_name",
        "ordinal",
        "data_type",
        "nullable",
        "coalesce(null_count, 0) AS null_count",
        "coalesce(null_count, 0) > 0 AS has_nulls",
        "coalesce(distinct_count, 0) AS distinct_count",
        "coalesce(sample_values, '') AS sample_values",
    )


def _unpivot_cells(rows: DataFrame, column_id_offset: int) -> DataFrame:
    values_sql = ", ".join(f"string({quoted(name)})" for name in rows.columns)
    unpivoted_df = rows.selectExpr(
        f"posexplode(array({values_sql})) AS (position, value)"
    )
    return unpivoted_df.selectExpr(
        f"position + {column_id_offset} AS column_id", "value"
    )


def profile_table(rows: DataFrame) -> DataFrame:
    """Return one row with the table's row and column counts, and how many columns are nullable or contain nulls."""
    fields = rows.schema.fields
    nullable_count = sum(field.nullable for field in fields)
    has_nulls_exprs = [
        f"int(count({quoted(field.name)}) < count(1))" for field in fields
    ]
    return rows.selectExpr(
        "count(1) AS row_count",
        f"{len(fields)} AS column_count",
        f"{nullable_count} AS nullable_columns",
        f"{len(fields) - nullable_count} AS non_nullable_columns",
        f"{' + '.join(has_nulls_exprs)} AS columns_with_nulls",
    )


def count_nulls(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one row per column with its ``null_count``."""
    row_specs = [
        {"column_name": name, "null_count": count_if(isnull(quoted(name)))}
        for name in columns
    ]
    return summarize(rows, row_specs)


def estimate_distinct(rows: DataFrame) -> DataFrame:
    """Return exact row and null counts and a HyperLogLog distinct count estimate for each column."""
    row_specs = []
    for name in rows.columns:
        column = quoted(name)
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        sketch_sql = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
        row_specs.append(
            {
                "column_name": name,
                "row_count": F.count("*"),
                "filled": F.count(column),
                "estimate": expr(f"hll_sketch_estimate({sketch_sql})"),
            }
        )
    return summarize(rows, row_specs).selectExpr(
        "column_name",
        "row_count",
        "row_count - filled AS null_count",
        "least(estimate, filled) + int(filled < row_count) AS distinct_estimate",
    )


def estimate_quantiles(
    rows: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return the exact count, min and max, and approximate percentiles, per group and measure with non-null values."""
    fractions = [percentile / 100 for percentile in percentiles]
    row_specs = [
        {
            "measure": name,
            "value_count": F.count(name),
            "min_value": F.min(name),
            "quantiles": percentile_approx(name, fractions, _QUANTILE_ACCURACY),
            "max_value": F.max(name),
        }
        for name in measures
    ]
    quantile_exprs = [
        f"quantiles[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)
    ]
    non_empty_df = summarize(rows, row_specs, by).where("value_count > 0")
    return non_empty_df.selectExpr(
        *by, "measure", "value_count", "min_value", *quantile_exprs, "max_value"
    )


def estimate_frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return every value making up at least ``share`` of a column's non-null values, and none below ``share / 2``."""
    threshold = 0.75 * share
    if share / 4 < 3.5 / _MAX_TRACKED_VALUES:
        raise ValueError(f"a share of {share} is below what the sketch can tell apart")
    top_k = int(1 / threshold) + 1
    row_specs = []
    for name in columns:
        top_k_sql = f"approx_top_k({quoted(name)}, {top_k}, {_MAX_TRACKED_VALUES}) FILTER (WHERE {quoted(name)} IS NOT NULL)"
        frequent_values = expr(top_k_sql).cast(
            "array<struct<key_value string, estimated_rows bigint>>"
        )
        row_specs.append(
            {
                "column_name": name,
                "filled_rows": F.count(quoted(name)),
                "frequent": frequent_values,
            }
        )
    return (
        summarize(rows, row_specs)
        .select("column_name", "filled_rows", inline("frequent"))
        .where(col("estimated_rows") >= col("filled_rows") * threshold)
        .select("column_name", "key_value", "filled_rows", "estimated_rows")
    )
