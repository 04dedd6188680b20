"""Deduplicate a history of daily records to one row per key.

Rows are ranked by load date first. Ties are broken by taking the smallest row, compared column by
column with nulls last, so the result never depends on row order. Values from different rows are never mixed.

Deduplication uses an aggregate instead of a window: partial aggregation keeps one candidate per key
in each task before the shuffle, so even a heavily skewed key costs no more than its scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from haulhouse.functions.text import quoted
from haulhouse.operators.key_set import BitmapFilter
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import LOAD_DATE


def get_latest_records(
    history_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return the latest record by ``load_date`` per non-null key, with optional aggregates over the key's rows."""
    return _select_row_per_key(
        history_df, [key], f"-unix_date({LOAD_DATE})", aggregates
    )


def get_earliest_records(history_df: DataFrame, key: str) -> DataFrame:
    """Return the earliest record by ``load_date`` per non-null key."""
    return _select_row_per_key(history_df, [key], f"unix_date({LOAD_DATE})")


def deduplicate_daily(history_df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key and ``load_date``."""
    return _select_row_per_key(history_df, [key, LOAD_DATE], "0")


def blank_unless_tied(
    history_df: DataFrame, key: str, columns: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Null out tie-breaker columns for integer keys that have no same-day duplicates.

    Deduplication still selects the same rows, but avoids shuffling long strings.
    """
    duplicate_filter = BitmapFilter(
        history_df.groupBy(key, LOAD_DATE).count().where("count > 1").select(key),
        scratch,
    )
    nullified_columns = {
        name: when(col("_tied"), col(quoted(name))) for name in columns
    }
    return (
        duplicate_filter.mark(history_df, key, "_tied")
        .withColumns(nullified_columns)
        .drop("_tied")
    )


def _select_row_per_key(
    history_df: DataFrame,
    keys: Sequence[str],
    rank_sql: str,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    columns = history_df.columns
    value_columns = [quoted(name) for name in columns if name not in keys]
    # Structs sort nulls first, so prefix each value with an IS NULL flag to sort nulls last.
    ordering = ", ".join(
        [rank_sql, *(f"{column} IS NULL, {column}" for column in value_columns)]
    )
    deduplicated_df = (
        history_df.where(f"{quoted(keys[0])} IS NOT NULL")
        .groupBy(*map(quoted, keys))
        .agg(expr(f"min(struct({ordering})) AS _row"), *aggregates)
    )
    select_exprs = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in columns
    ]
    return deduplicated_df.selectExpr(
        *select_exprs, *map(quoted, deduplicated_df.columns[len(keys) + 1 :])
    )
