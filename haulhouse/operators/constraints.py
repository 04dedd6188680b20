"""Audits for constraints that Parquet cannot enforce.

Each audit returns its findings without modifying the data. All of them pre-aggregate by value
before shuffling or joining, so a skewed value that fills a third of a table adds no extra cost.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    shiftright,
    struct,
    when,
)

from haulhouse.operators.joins import lookup_join
from haulhouse.operators.summaries import summarize


def _count_by(
    df: DataFrame, key: Sequence[Column | str], count_alias: str, *aggregates: Column
) -> DataFrame:
    return df.groupBy(*key).agg(expr(f"count(1) AS {count_alias}"), *aggregates)


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Nulls are treated as equal."""
    return _count_by(df, key, "row_count", *aggregates).where("row_count > 1")


def summarize_key_uniqueness(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary that counts each row as a null key, a first occurrence or a duplicate."""
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key)
    return _count_by(df, key, "_rows").selectExpr(
        "coalesce(sum(_rows), 0) AS checked_rows",
        f"coalesce(sum(if({key_not_null}, 0, _rows)), 0) AS null_rows",
        f"count_if({key_not_null}) AS distinct_keys",
        f"count_if({key_not_null} AND _rows > 1) AS duplicate_keys",
        f"coalesce(sum(if({key_not_null}, _rows - 1, 0)), 0) AS surplus_rows",
    )


def count_distinct(df: DataFrame, key: Sequence[str]) -> int:
    """Return the exact number of distinct keys with no null part. Each part of ``key`` is a SQL expression.

    If the first part is an integer, each range of 64 values is packed into one bitmap row to reduce the shuffle.
    """
    first_col, *other_cols = key_cols = [f"part_{index}" for index in range(len(key))]
    keys_df = (
        df.selectExpr(*key)
        .toDF(*key_cols)
        .where(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))
    )
    if dict(keys_df.dtypes)[first_col] not in ("int", "bigint"):
        return keys_df.distinct().count()
    bitmaps_df = keys_df.groupBy(shiftright(first_col, 6), *other_cols).agg(
        expr(f"bit_or(shiftleft(1L, int({first_col} & 63))) bits")
    )
    return bitmaps_df.selectExpr("coalesce(sum(bit_count(bits)), 0)").first()[0]


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null foreign key values that have no matching parent, with their ``row_count``."""
    child_keys_df = child_df.selectExpr(
        f"{foreign_key} AS orphan_value", "true AS is_child"
    )
    parent_keys_df = parent_df.selectExpr(
        f"{parent_key} AS orphan_value", "false AS is_child"
    )
    combined_df = child_keys_df.union(parent_keys_df).where("orphan_value IS NOT NULL")
    counts_df = _count_by(
        combined_df, ["orphan_value"], "row_count", expr("every(is_child) AS is_orphan")
    )
    return counts_df.where("is_orphan").drop("is_orphan")


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls and empty strings in each required column. Only nulls fail the check."""
    string_columns = {name for name, data_type in df.dtypes if data_type == "string"}
    column_metrics = [
        {
            "column_name": name,
            "checked_rows": count("*"),
            "null_rows": count_if(isnull(name)),
            "empty_rows": count_if(
                col(name) == "" if name in string_columns else lit(False)
            ),
        }
        for name in columns
    ]
    return summarize(df, column_metrics).selectExpr(
        "*", "if(null_rows = 0, 'PASS', 'FAIL') AS status"
    )


def count_length_violations(
    df: DataFrame, length_limits: Mapping[str, int]
) -> DataFrame:
    """Return each string column's maximum length in code points and the number of rows over its limit."""
    column_metrics = [
        {
            "column_name": name,
            "max_allowed": limit,
            "max_length": F.max(length(name)),
            "too_long": count_if(length(name) > limit),
        }
        for name, limit in length_limits.items()
    ]
    return summarize(df, column_metrics)


def find_domain_violations(
    df: DataFrame, domains: Mapping[str, tuple[str, Callable[[Column], Column]]]
) -> DataFrame:
    """Return the distinct invalid values, given a rule name and a validity predicate for each column."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            when(~is_valid(col(name)), col(name).cast("string")).alias("bad_value"),
            lit(rule_name).alias("rule"),
        )
        for name, (rule_name, is_valid) in domains.items()
    ]
    violations_df = df.select(inline(array(*checks))).where("bad_value IS NOT NULL")
    return _count_by(violations_df, violations_df.columns, "row_count")


def count_parent_mismatches(
    child_df: DataFrame, parent_df: DataFrame, key: str, column: str
) -> DataFrame:
    """Return one row with the total of the ``pairs`` that ``find_parent_mismatches`` would report.

    The count for each key is all child-parent pairs minus the matching pairs. A key that is skewed
    on both sides can overflow a ``bigint``, in which case the total is null.
    """
    combined_df = child_df.selectExpr(key, column, "true AS is_child").union(
        parent_df.selectExpr(key, column, "false")
    )
    return (
        combined_df.dropna()
        .groupBy(key, column)
        .agg(
            expr("CAST(count_if(is_child) AS decimal(15,0)) AS children"),
            expr("count_if(NOT is_child) AS parents"),
        )
        .groupBy(key)
        .agg(expr("sum(children) * sum(parents) - sum(children * parents) AS pairs"))
        .selectExpr("try_cast(coalesce(sum(pairs), 0) AS bigint) AS pairs")
    )


def find_parent_mismatches(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    column: str,
    detail_columns: Sequence[str] = (),
) -> DataFrame:
    """Find child values that differ from those of a parent row with the same key, ignoring nulls.

    Returns one row per key, ``child_value``, ``parent_value`` and the child's ``detail_columns``.
    Both sides are aggregated before the join, so ``pairs`` gives the number of mismatched row pairs
    without materializing them.
    """
    not_null = f"{key} IS NOT NULL AND {column} IS NOT NULL"
    child_counts_df = _count_by(
        child_df.where(not_null),
        [key, *detail_columns, col(column).alias("child_value")],
        "children",
    )
    parent_counts_df = _count_by(
        parent_df.where(not_null), [key, col(column).alias("parent_value")], "parents"
    )
    mismatches_df = lookup_join(child_counts_df, parent_counts_df, key, "inner").where(
        "child_value != parent_value"
    )
    return mismatches_df.selectExpr(
        *detail_columns,
        key,
        "child_value",
        "parent_value",
        "children * parents AS pairs",
    )
