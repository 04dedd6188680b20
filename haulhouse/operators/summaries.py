"""Multi-row summary reports computed in a single pass over a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, named_struct


def summarize(
    df: DataFrame,
    row_specs: Sequence[Mapping[str, object]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate once and return one row per spec, and per group if ``group_by`` is given.

    Each spec maps output column names to aggregate expressions or constant labels.
    Without ``group_by``, an empty input still produces one row per spec.
    """
    structs = [
        named_struct(*(lit(item) for pair in spec.items() for item in pair))
        for spec in row_specs
    ]
    return (
        df.groupBy(*group_by)
        .agg(array(*structs).alias("_lines"))
        .select(*group_by, inline("_lines"))
    )


def add_label_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend constant columns that identify the source of each row in a unioned report."""
    return df.select(*map(lit, labels.values()), "*").toDF(*labels, *df.columns)
