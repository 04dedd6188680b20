"""Helpers for unpartitioned and date-partitioned Parquet tables, and for small literal DataFrames."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    collect_set,
    expr,
    from_json,
    inline,
    lit,
    spark_partition_id,
)

from haulhouse.functions.text import quoted
from haulhouse.sources.files import StoragePath, to_json

LOAD_DATE = "load_date"

# Write options for sorted files: small Parquet pages let filters on the sort key skip data at page level.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

# Below this average row count per file, it is worth shuffling by date before writing.
MIN_ROWS_PER_FILE = 2000


class Layer:
    """The tables of one warehouse layer, accessed by name and loaded lazily."""

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def map(self, transform: Callable[[str, DataFrame], DataFrame]) -> "Layer":
        """Return a new layer with ``transform(name, rows)`` applied to each table."""
        return Layer(self.spark, lambda name: transform(name, self[name]))

    def where(self, condition: Column) -> "Layer":
        """Return a new layer with the same filter, usually on ``load_date``, applied to each table."""
        return self.map(lambda _, rows: rows.where(condition))


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as definitions or run counts, without using a Python worker."""
    records = list(records)
    parsed = from_json(
        lit(to_json(records)), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    df = spark.range(1, numPartitions=1).select(inline(parsed))
    # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins against it.
    return df if records else df.limit(0)


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    return create_literal_df(spark, [], to_schema_ddl(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_with_load_date(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of a Parquet table plus ``load_date``, which may be a data or partition column."""
    return spark.read.schema(to_schema_ddl({**columns, LOAD_DATE: "date"})).parquet(
        path
    )


def read_date_partitions(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    load_dates: Iterable[date],
) -> DataFrame:
    """Read the given ``load_date`` partitions. Unlike a filter, this avoids listing the files of other partitions."""
    column_types = {**columns, LOAD_DATE: "date"}
    partition_paths = [
        _get_partition_path(path, load_date)
        for load_date in _list_existing_partitions(spark, path, load_dates)
    ]
    if not partition_paths:
        return empty_table(spark, column_types)
    return (
        spark.read.schema(to_schema_ddl(column_types))
        .option("basePath", path)
        .parquet(*partition_paths)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a new directory and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_row_count(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count as ``rows``, plus any other metrics, during the next write."""
    observation = Observation()
    return rows.observe(observation, expr("count(1) AS rows"), *metrics), observation


def overwrite_date_partitions(
    rows: DataFrame, path: str, load_dates: Collection[date], sort_by: str | None = None
) -> None:
    """Overwrite the given ``load_date`` partitions with ``rows``.

    Every row must belong to one of ``load_dates``. A listed partition with no new rows is truncated, and
    all other partitions are left untouched. With ``sort_by``, files are sorted for lookups on that column.
    """
    if sort_by:
        rows = rows.sortWithinPartitions(LOAD_DATE, sort_by)
    existing_dates = _list_existing_partitions(rows.sparkSession, path, load_dates)
    observation = Observation()
    observed_df = (
        rows.observe(observation, collect_set(LOAD_DATE).alias("days"))
        if existing_dates
        else rows
    )
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.options(**SMALL_PAGE_OPTIONS if sort_by else {}).partitionBy(
        LOAD_DATE
    ).parquet(path)
    if existing_dates:
        for load_date in set(existing_dates) - set(observation.get["days"]):
            rows.drop(LOAD_DATE).limit(0).write.mode("overwrite").parquet(
                _get_partition_path(path, load_date)
            )


def would_write_small_files(rows: DataFrame) -> bool:
    """Return whether a write partitioned by ``load_date`` would produce many small files without a shuffle."""
    rows_per_file_df = (
        rows.select(spark_partition_id().alias("task"), LOAD_DATE)
        .groupBy("task", LOAD_DATE)
        .count()
    )
    small_files_sql = f"count(1) > size(collect_set({LOAD_DATE})) AND avg(count) < {MIN_ROWS_PER_FILE}"
    return rows_per_file_df.selectExpr(small_files_sql).first()[0]


def _list_existing_partitions(
    spark: SparkSession, path: str, load_dates: Iterable[date]
) -> list[date]:
    table_dir = StoragePath(spark, path)
    return (
        [
            load_date
            for load_date in load_dates
            if table_dir.has(f"{LOAD_DATE}={load_date.isoformat()}")
        ]
        if table_dir.exists()
        else []
    )


def _get_partition_path(path: str, load_date: date) -> str:
    return f"{path}/{LOAD_DATE}={load_date.isoformat()}"


def load_date_filter(load_dates: Collection[date]) -> Column:
    """Build a ``load_date`` filter that allows partition pruning."""
    date_literals = ", ".join(
        f"DATE'{load_date.isoformat()}'" for load_date in load_dates
    )
    return expr(f"{LOAD_DATE} IN ({date_literals})") if load_dates else lit(False)


def count_rows_by_load_date(rows: DataFrame) -> Counter[date]:
    """Count rows per ``load_date``. The result has one entry per date, so it is safe to collect."""
    return Counter(dict(rows.groupBy(LOAD_DATE).count().collect()))


def days_of(rows: DataFrame) -> list[date]:
    """Return the distinct load dates in ascending order."""
    return sorted(count_rows_by_load_date(rows))
