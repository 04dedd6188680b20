"""Upserts that merge source rows into a target table, writing only the rows that changed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit

from haulhouse.functions.text import quoted
from haulhouse.operators.keys import fresh_key
from haulhouse.sources.versioned import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    UPDATE,
    Version,
    VersionedTable,
)

_NEW_KEY = "_new_key"


def diff_by_key(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    ignore: Sequence[str] = (),
    how: str = "full",
) -> DataFrame:
    """Join two snapshots of a table by key, aliased as ``before`` and ``after``, and classify each change.

    ``_change`` is insert, update or delete, or null for an unchanged row. The columns of ``after_df``
    are compared with null-safe equality, except those in ``ignore``.
    """
    compare_columns = [
        quoted(name) for name in after_df.columns if name not in (*key, *ignore)
    ]
    unchanged_sql = (
        " AND ".join(f"before.{name} <=> after.{name}" for name in compare_columns)
        or "true"
    )
    change_type_sql = f"""CASE WHEN before._exists IS NULL THEN '{INSERT}'
                      WHEN after._exists IS NULL THEN '{DELETE}'
                      WHEN NOT ({unchanged_sql}) THEN '{UPDATE}' END AS {CHANGE_TYPE}"""
    before_df, after_df = before_df.selectExpr(
        "*", "true AS _exists"
    ), after_df.selectExpr("*", "true AS _exists")
    return (
        after_df.alias("after")
        .join(before_df.alias("before"), list(key), how)
        .selectExpr("*", change_type_sql)
    )


def last_known_value_sql(column: str) -> str:
    """Return SQL over a ``diff_by_key`` result for a column's new value, or its old value if the row was deleted."""
    return f"if(after._exists, after.{quoted(column)}, before.{quoted(column)})"


def allocate_surrogate_keys(
    table: VersionedTable, source_keys_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return the natural keys missing from ``target_df``, each with a newly allocated surrogate key.

    Joining the result to the source before ``merge`` avoids shuffling full rows to generate keys.
    """
    key = source_keys_df.columns
    new_keys_df = source_keys_df.join(
        _exclude_special_members(table, target_df), key, "left_anti"
    )
    return new_keys_df.withColumn(
        _NEW_KEY, fresh_key(*key, after=table.version().last_key)
    )


def merge(
    table: VersionedTable,
    source_df: DataFrame,
    key: Sequence[str],
    load_id: int,
    replacing: DataFrame | None = None,
    defaults: Mapping[str, str] | None = None,
    is_range_partitioned: bool = False,
) -> Version:
    """Upsert ``source_df``, which must have one row per non-null ``key``, into the table.

    ``replacing`` is the subset of the target that ``source_df`` fully replaces; any of its rows
    missing from the source are deleted. Existing rows keep their surrogate key and new rows get a
    new one. In written rows, columns missing from the source are set to their SQL ``defaults`` or null.
    Set ``is_range_partitioned`` if the source is already range-partitioned by the table's sort order,
    to skip a shuffle when loading an empty table.
    """
    version = table.version()
    if version.is_empty:
        return insert_new_rows(
            table, source_df, key, load_id, defaults, is_range_partitioned
        )
    target_df = _exclude_special_members(
        table, table.read(version) if replacing is None else replacing
    )
    diff_df = diff_by_key(
        target_df,
        source_df,
        key,
        [_NEW_KEY],
        how="left" if replacing is None else "full",
    )

    column_exprs = {
        name: quoted(name) if name in (*key, _NEW_KEY) else last_known_value_sql(name)
        for name in source_df.columns
    }
    if table.surrogate:
        column_exprs[table.surrogate] = f"before.{table.surrogate}"
    return _write_changes(
        table,
        diff_df.where(f"{CHANGE_TYPE} IS NOT NULL"),
        {**(defaults or {}), **column_exprs},
        key,
        load_id,
    )


def insert_new_rows(
    table: VersionedTable,
    source_df: DataFrame,
    key: Sequence[str],
    load_id: int,
    defaults: Mapping[str, str] | None = None,
    is_range_partitioned: bool = False,
) -> Version:
    """Insert only the rows whose ``key`` is not yet in the table. Like ``merge``, but for append-only tables."""
    new_rows_df = source_df.join(
        _exclude_special_members(table, table.read()), list(key), "left_anti"
    )
    column_exprs = {
        **(defaults or {}),
        **{name: quoted(name) for name in source_df.columns},
    }
    return _write_changes(
        table,
        new_rows_df.withColumn(CHANGE_TYPE, lit(INSERT)),
        column_exprs,
        key,
        load_id,
        is_range_partitioned,
    )


def _exclude_special_members(table: VersionedTable, target_df: DataFrame) -> DataFrame:
    """Exclude special members (surrogate key below 1), whose placeholder natural keys may collide with real ones."""
    return target_df.where(f"{table.surrogate} > 0") if table.surrogate else target_df


def _write_changes(
    table: VersionedTable,
    changes_df: DataFrame,
    column_exprs: Mapping[str, str],
    key: Sequence[str],
    load_id: int,
    is_range_partitioned: bool = False,
) -> Version:
    """Project changes onto the table schema using ``column_exprs``, assign missing surrogate keys and write them."""
    has_allocated_keys = _NEW_KEY in column_exprs
    if has_allocated_keys:
        column_exprs = {
            **column_exprs,
            table.surrogate: f"coalesce({column_exprs.get(table.surrogate, 'NULL')}, {column_exprs[_NEW_KEY]})",
        }
    select_exprs = [
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {quoted(name)}"
        for name, dtype in table.columns.items()
    ]
    changes_df = changes_df.selectExpr(*select_exprs, CHANGE_TYPE)
    if table.surrogate and not has_allocated_keys:
        new_key = fresh_key(
            *key, after=table.version().last_key, among=isnull(table.surrogate)
        )
        changes_df = changes_df.withColumn(
            table.surrogate, coalesce(table.surrogate, new_key)
        )
        is_range_partitioned = False
    return table.apply(changes_df, load_id, is_range_partitioned)
