"""Star schema joins: lookups, subtypes, bridge tables and point-in-time (as-of) joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    trunc,
    when,
)

from haulhouse.functions.text import quoted
from haulhouse.operators.ranges import join_range_partitioned

_LOOKUP_KEY = "_lookup_key"
_MAX_COPIES_PER_ROW = 1024
_TILE_SIZE = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    the hot key across tasks. Skew join optimization applies only when both sides come directly from
    a shuffle, and a table that was just grouped by the key would skip its shuffle. Recomputing the
    join key hides that partitioning from the planner.
    """
    join_condition = expr(f"{quoted(key)} = greatest({_LOOKUP_KEY}, {_LOOKUP_KEY})")
    return df.join(
        lookup_df.withColumnRenamed(key, _LOOKUP_KEY), join_condition, how
    ).drop(_LOOKUP_KEY)


def multi_lookup_join(
    df: DataFrame,
    row_id: str,
    lookups_by_key: Mapping[str, DataFrame],
    extra_dfs: Sequence[DataFrame] = (),
    range_partitioned: bool = False,
) -> DataFrame:
    """Apply ``lookup_join`` to several tables. ``df`` must be materialized and have a unique, non-null ``row_id``.

    Chained lookups shuffle the full rows for every table that is too large to broadcast. Here each
    lookup shuffles only the row ID and one join key, and the full rows are shuffled once to join the results.
    ``extra_dfs`` have one row per ID and are left-joined in the same step. With ``range_partitioned``,
    each output partition holds one range of IDs, which must then be integers.
    """
    match_dfs = [
        lookup_join(df.select(row_id, key), lookup_df, key, "inner").drop(key)
        for key, lookup_df in lookups_by_key.items()
    ]
    if range_partitioned:
        joined_df = join_range_partitioned(df, row_id, [*match_dfs, *extra_dfs])
    else:
        joined_df = df
        for other_df in (*match_dfs, *extra_dfs):
            joined_df = joined_df.join(other_df, row_id, "left")
    return joined_df.select(
        *map(quoted, dict.fromkeys([*df.columns, *joined_df.columns]))
    )


def filter_by_keys(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``, a single-column DataFrame of distinct keys."""
    return lookup_join(df, keys_df.toDF(key), key, "left_semi")


def salted_join(
    left_df: DataFrame, right_df: DataFrame, key: str, salt_column: str
) -> DataFrame:
    """Inner join two DataFrames on a key that may be heavily skewed on both sides.

    AQE detects skew from a join's input size, but such a key only becomes large in the output.
    Each key's cross product is therefore split into a grid of tiles using ``salt_column``, a column of
    random numbers on both sides, and the tiles are assigned to shuffle partitions round-robin.
    """
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_salt_buckets(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(count("*") / _TILE_SIZE).alias(alias))

    # Cap the grid at a few tiles per partition; more would replicate rows without improving load balancing.
    scale_factor = greatest(
        sqrt(col("_down") / (8 * num_partitions) * col("_across")), lit(1)
    )
    grid_sizes_df = count_salt_buckets(left_df, "_down").join(
        count_salt_buckets(right_df, "_across"), key
    )
    grid_sizes_df = grid_sizes_df.withColumns(
        {name: ceil(col(name) / scale_factor) for name in ("_down", "_across")}
    )

    def partition_by_tile(
        df: DataFrame, own_size_col: str, other_size_col: str, tile_expr: str
    ) -> DataFrame:
        salted_df = lookup_join(df, grid_sizes_df, key, "inner").withColumn(
            "_own", pmod(salt_column, own_size_col)
        )
        replicated_df = salted_df.withColumn(
            "_other", expr(f"explode(sequence(0, {other_size_col} - 1))")
        )
        partition_id = pmod(F.hash(key) + col("_tile"), lit(num_partitions)).cast("int")
        tiled_df = replicated_df.withColumn("_tile", expr(tile_expr)).withColumn(
            "_task", partition_id
        )
        return tiled_df.drop(
            salt_column, own_size_col, other_size_col, "_own", "_other"
        ).repartitionById(num_partitions, "_task")

    left_tiled_df = partition_by_tile(
        left_df, "_down", "_across", "_own * _across + _other"
    )
    right_tiled_df = partition_by_tile(
        right_df, "_across", "_down", "_other * _across + _own"
    )
    return left_tiled_df.join(
        right_tiled_df.hint("merge"), ["_task", "_tile", key]
    ).drop("_task", "_tile")


def translate_key(
    df: DataFrame, dimension_df: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    """Replace one dimension key with another, such as a natural key with a surrogate key; null if unmatched."""
    return lookup_join(
        df, dimension_df.select(source_key, target_key), source_key
    ).drop(source_key)


def merge_subtypes(
    supertype_df: DataFrame, subtypes: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Left-join subtype tables to their supertype. Every input must have one row per key.

    The ``subtypes`` output column lists the names of the subtypes that contain the key. All joins
    use the same key and share one shuffle.
    """
    marker_columns = [f"_in_{index}" for index in range(len(subtypes))]
    for marker_column, (name, subtype_df) in zip(marker_columns, subtypes.items()):
        supertype_df = supertype_df.join(
            subtype_df.withColumn(marker_column, lit(name)), key, "left"
        )
    return supertype_df.withColumn("subtypes", concat_ws(",", *marker_columns)).drop(
        *marker_columns
    )


def deduplicate_bridge(bridge_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Keep the first bridge row per key, ordered by ``columns``, so that joining the table preserves the grain."""
    return (
        bridge_df.groupBy(key)
        .agg(F.min(struct(*columns)).alias("_link"))
        .select(key, "_link.*")
    )


def join_version_as_of(
    df: DataFrame, versions_df: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Add the version valid on ``date_column`` as the struct ``as_of``, and the current version as ``current``.

    ``as_of`` is null before the member's first version, and rows with no matching member are dropped.
    Expired versions are bucketed by month, so each row is compared with at most 31 of them
    regardless of history length.
    """
    version_struct = struct(*(name for name in versions_df.columns if name != key))
    current_df = versions_df.where("is_current").select(
        key, version_struct.alias("current")
    )
    valid_months = expr(
        "sequence(trunc(effective_date, 'month'), expiry_date - 1, INTERVAL 1 MONTH)"
    )
    expired_df = versions_df.where("NOT is_current").select(
        col(key).alias("_key"),
        explode(valid_months).alias("_month"),
        version_struct.alias("_closed"),
    )
    as_of_date = col(date_column)
    join_conditions = [
        col(key) == col("_key"),
        trunc(as_of_date, "month") == col("_month"),
        as_of_date >= col("_closed.effective_date"),
        as_of_date < col("_closed.expiry_date"),
    ]
    as_of_version = when(
        as_of_date >= col("current.effective_date"), col("current")
    ).otherwise(col("_closed"))
    joined_df = lookup_join(df, current_df, key, "inner").join(
        expired_df, join_conditions, "left"
    )
    return joined_df.select(*df.columns, as_of_version.alias("as_of"), "current")


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times (at least once) to expand a join of pre-aggregated rows.

    Large counts are split into chunks in two passes and repartitioned before the final explode, so no
    task builds a large array or produces every copy of a row.
    """
    chunks_df = df.withColumn("_copies", num_copies.cast("bigint"))
    for level, chunk_size in enumerate((_MAX_COPIES_PER_ROW**3, _MAX_COPIES_PER_ROW)):
        chunks_df = chunks_df.withColumn(
            f"_start_{level}", expr(f"explode(sequence(0, _copies - 1, {chunk_size}))")
        )
        chunks_df = chunks_df.withColumn(
            "_copies", expr(f"least(_copies - _start_{level}, {chunk_size})")
        )
    repartitioned_df = chunks_df.repartition(*map(quoted, chunks_df.columns))
    return repartitioned_df.withColumn(
        "_copy", expr("explode(sequence(1, _copies))")
    ).selectExpr(*map(quoted, df.columns))
