"""Row numbers and running totals that avoid shuffling a whole table or a skewed group to a single task.

Rows are range-partitioned by the sort order. Each partition is processed independently and then
offset by the totals of the preceding partitions. The partitions are materialized first, because
their boundaries come from sampling and must not change between the two passes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from haulhouse.sources.scratch import ScratchSpace

_SLICE, _POSITION = "_slice", "_position"


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    scratch: ScratchSpace,
    after: int = 0,
) -> DataFrame:
    """Add ``output_column`` with consecutive row numbers from ``after + 1``. The ordering must have no ties."""
    partitioned_df = _range_partition(df, order_by, scratch)
    sizes_df = partitioned_df.groupBy(_SLICE).agg(
        count("*").alias("size"), F.min(_POSITION).alias("start")
    )
    preceding_count = F.sum("size").over(Window.orderBy(_SLICE)) - col("size")
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets_df = broadcast(
        sizes_df.select(_SLICE, (preceding_count - col("start")).alias("_offset"))
    )
    row_number = col(_POSITION) + col("_offset") + (after + 1)
    return partitioned_df.join(offsets_df, _SLICE).select(
        *df.columns, row_number.alias(output_column)
    )


def add_running_values(
    df: DataFrame,
    group_key: str,
    order_by: Sequence[Column | str],
    scratch: ScratchSpace,
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Add running ``totals`` and lagged values from the ``previous`` row within each non-null group.

    The ordering must have no ties within a group. Totals include the current row and treat null as 0.
    """
    partitioned_df = _range_partition(df, [group_key, *order_by], scratch)
    totals = {name: coalesce(value, lit(0)) for name, value in totals.items()}

    group_window = Window.partitionBy(group_key).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = (
        partitioned_df.groupBy(group_key, _SLICE)
        .agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(max_by(value, _POSITION).alias(name) for name, value in previous.items()),
        )
        .select(
            group_key,
            _SLICE,
            lag(_SLICE).over(group_window).alias("_continues"),
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in totals
            ),
            *(
                lag(name).over(group_window).alias(f"_carried_{name}")
                for name in previous
            ),
        )
        .where("_continues IS NOT NULL")
    )

    partition_window = Window.partitionBy(group_key, _SLICE).orderBy(_POSITION)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Only one group can span each partition boundary, so at most one row per partition is broadcast.
    return partitioned_df.join(
        broadcast(carryover_df), [group_key, _SLICE], "left"
    ).select(
        *df.columns,
        *(
            (
                F.sum(value).over(running_window) + coalesce(f"_carried_{name}", lit(0))
            ).alias(name)
            for name, value in totals.items()
        ),
        *(
            when(F.row_number().over(partition_window) == 1, col(f"_carried_{name}"))
            .otherwise(lag(value).over(partition_window))
            .alias(name)
            for name, value in previous.items()
        ),
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], scratch: ScratchSpace
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        _SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    return scratch.keep(sorted_df.withColumns(position_columns))
