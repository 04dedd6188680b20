"""Deterministic, size-bounded sampling of training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    lit,
    shiftrightunsigned,
)

# A classifier has one output per class, so a column with higher cardinality is rejected as a label.
MAX_CLASSES = 1024


def count_class_sizes(df: DataFrame, label_col: str) -> dict:
    """Count the distinct ``draw`` values for each non-null label, sorted by label."""
    grouped = df.where(col(label_col).isNotNull()).groupBy(label_col)
    class_sizes = grouped.agg(count_distinct("draw")).limit(MAX_CLASSES + 1).collect()
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    return dict(sorted(map(tuple, class_sizes)))


def balanced_sample(
    df: DataFrame, label_col: str, class_sizes: dict, limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct rows, roughly balanced by class, redistributing rare classes' unused quota.

    The ``draw`` column is a 64-bit hash of the row, so the sample is independent of partitioning and
    task retries. Rows are filtered before the shuffle, so shuffle volume is bounded like the sample size.
    """
    if not class_sizes:
        return df.limit(0)
    class_quota, remaining_rows = 0.0, limit
    for remaining_classes, size in zip(
        range(len(class_sizes), 0, -1), sorted(class_sizes.values())
    ):
        class_quota = remaining_rows / remaining_classes
        remaining_rows -= min(size, class_quota)
    class_size_map = create_map(
        *(lit(value) for entry in class_sizes.items() for value in entry)
    )
    approx_rank = (
        shiftrightunsigned("draw", 11) / 2.0**53 * class_size_map[col(label_col)]
    )
    return (
        df.where(approx_rank < class_quota)
        .distinct()
        .orderBy(approx_rank, label_col)
        .limit(limit)
    )
