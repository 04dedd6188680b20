"""Joins co-partitioned by ID range, so the result can be written without repartitioning."""

from collections.abc import Iterable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    when,
)

from haulhouse.functions.text import quoted

_RANGE_ID = "_range"

# Keep each range large enough to avoid small files, and small enough to sort in memory.
MIN_RANGE_ROWS = 50_000
MAX_RANGE_ROWS = 500_000


def join_range_partitioned(
    rows: DataFrame, join_key: str, right_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Left-join DataFrames to materialized ``rows`` on a unique integer key, with one output partition per key range.

    Plain joins followed by ``repartitionByRange`` would be recomputed for sampling and need an extra shuffle.
    """
    boundaries = _compute_range_boundaries(rows, join_key)
    range_index = _find_range_index(col(quoted(join_key)), boundaries)

    def partition_by_range(df: DataFrame) -> DataFrame:
        return df.withColumn(_RANGE_ID, range_index).repartitionById(
            len(boundaries) + 1, _RANGE_ID
        )

    joined_df = partition_by_range(rows)
    for right_df in right_dfs:
        joined_df = joined_df.join(
            partition_by_range(right_df).hint("merge"), [_RANGE_ID, join_key], "left"
        )
    return joined_df.drop(_RANGE_ID)


def _compute_range_boundaries(rows: DataFrame, key: str) -> list[int]:
    """Split the keys into ranges of similar row count and return the lower bound of each except the first."""
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        ceil(row_count / MAX_RANGE_ROWS), min(row_count // MIN_RANGE_ROWS, parallelism)
    )
    if num_ranges <= 1:
        return []
    fractions = [i / num_ranges for i in range(1, num_ranges)]
    return rows.select(
        percentile_approx(quoted(key), fractions, 100 * num_ranges)
    ).first()[0]


def _find_range_index(value: Column, boundaries: list[int]) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``value``, using binary search."""
    boundary_array = expr(
        f"CAST(array({', '.join(map(str, boundaries))}) AS array<bigint>)"
    )
    steps = lit(
        [2**power for power in reversed(range(max(len(boundaries).bit_length(), 1)))]
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    # Make the column non-nullable so the join doesn't add a null filter that would repeat the search.
    return coalesce(aggregate(steps, lit(0), advance), lit(0))
