"""Test helpers for building small DataFrames, running reference SQL and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from haulhouse.model.feeds import FEEDS
from haulhouse.queries.sql import build_statement
from haulhouse.sources.tables import LOAD_DATE, Layer, create_literal_df, to_schema_ddl


def day(day_of_month: int) -> date:
    """Return the given day of January 2026."""
    return date(2026, 1, day_of_month)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def make_raw_feeds(spark: SparkSession, **feeds: Iterable[tuple[date, dict]]) -> Layer:
    """Build raw feeds from ``(load_date, values)`` pairs. Omitted columns are null and omitted feeds are empty."""

    def make_feed_df(name: str) -> DataFrame:
        records = [
            {**values, LOAD_DATE: load_date}
            for load_date, values in feeds.get(name, ())
        ]
        return create_literal_df(
            spark,
            records,
            to_schema_ddl({**FEEDS[name].raw_columns, LOAD_DATE: "date"}),
        )

    return Layer(spark, make_feed_df)


def run_sql(archive: str, sql: str, where: str = "true") -> list[Row]:
    """Run DuckDB SQL on an archive. Feeds are first filtered by ``where``, which may reference a ``feed`` column."""
    with duckdb.connect() as connection:
        for file in Path(archive).glob("*.parquet"):
            condition = where if file.stem.startswith("raw_") else "true"
            from_clause = (
                f"'{file}' AS sent, (SELECT '{file.stem.removeprefix('raw_')}' AS feed)"
            )
            connection.execute(
                f"CREATE VIEW {file.stem} AS SELECT sent.* FROM {from_clause} WHERE {condition}"
            )
        result = connection.execute(sql)
        row_factory = Row(*(column[0] for column in result.description))
        return [row_factory(*values) for values in result.fetchall()]


def run_reference_query(archive: str, name: str, where: str = "true") -> list[Row]:
    """Run the named reference SQL statement and return its rows."""
    return run_sql(archive, build_statement(name), where)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows, types and duplicate counts match, ignoring order and comparing floats approximately."""
    actual = list(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual)
    )
    expected = list(map(tuple, expected))
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)

    def sort_rows(row_counts: Counter) -> list[tuple]:
        return sorted(
            row_counts.elements(),
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def to_approx_row(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    extra = sort_rows(extra)
    missing = sort_rows(missing)
    rows_match = extra == list(map(to_approx_row, missing))
    assert (
        rows_match
    ), f"{len(extra)} unexpected rows, as {extra[:3]}; {len(missing)} missing rows, as {missing[:3]}"
    assert {tuple(map(type, row)) for row in actual} == {
        tuple(map(type, row)) for row in expected
    }


def assert_columns_match(actual: DataFrame, expected: list[Row]) -> None:
    """Assert that the rows match, comparing only the columns present in ``expected``."""
    assert_rows_equal(
        actual.select(*expected[0].__fields__) if expected else actual, expected
    )


def assert_valid_surrogate_key(df: DataFrame, column: str) -> None:
    """Assert that the column's values are unique and positive."""
    keys = [key for (key,) in df.select(column).collect()]
    assert len(set(keys)) == len(keys)
    assert all(key > 0 for key in keys)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def spark_settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
