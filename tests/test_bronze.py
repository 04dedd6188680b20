"""Tests for CSV file discovery, validation and ingestion. All malformed files are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from haulhouse.plans.silver import refresh_silver
from haulhouse.sources import landing
from haulhouse.sources.landing import LandingZone, UnreadableFileError, write_csv
from tests.helpers import assert_rows_equal, day, spark_settings, table

RUN_TIME = datetime(2026, 1, 9, 6, tzinfo=UTC)
CELLS = st.none() | st.text('",\\\r\n\t #a\0\xa0\u2028🚚', max_size=6)


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "landing [a b]"


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content.encode())
    return str(landing_dir)


def test_discovers_only_csv_files_in_supported_locations(spark, folder):
    paths = [
        "Vehicle.csv",
        "a/x.csv",
        "a/load_date=2026-01-02/y.csv",
        "a/x.txt",
        "b.CSV",
        "c.csv.gz",
        "a/old/z.csv",
    ]
    landing_zone = LandingZone(
        spark, write_landing_files(folder, dict.fromkeys(paths, "")), run_date=day(9)
    )
    assert {dataset: landing_zone.days(dataset) for dataset in landing_zone.files} == {
        "vehicle": [day(9)],
        "a": [day(2), day(9)],
    }


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.tuples(CELLS, CELLS), min_size=50, max_size=99))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    landing_dir = tmp_path_factory.mktemp("landing")
    write_csv(table(spark, "a string, b string", rows), str(landing_dir / "texts"))
    assert_rows_equal(
        LandingZone(spark, str(landing_dir)).read("texts").select("a", "b"), rows
    )


def test_detects_headers_in_files_spanning_multiple_splits(spark, folder):
    headers = {"1.csv": "a,b", "2.csv": "b,a", "3.csv": "a,b"}
    write_landing_files(
        folder,
        {f"d/{name}": header + "\n1,2" * 2000 for name, header in headers.items()},
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        layouts = LandingZone(spark, str(folder)).layouts("d")
    actual = [
        (Path(file.path).name, ",".join(header))
        for header, files in layouts.items()
        for file in files
    ]
    assert_rows_equal(actual, headers.items())


def test_splits_large_file_across_partitions_alongside_multiline_file(spark, folder):
    values = {"plain": "x, y", "broken": 'x\n""y""'}
    files = {
        f"{name}.csv": "a,b\n" + "".join(f'{i},"{value}"\n' for i in range(2000))
        for name, value in values.items()
    }
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        landing_zone = LandingZone(spark, write_landing_files(folder, files))
        assert (
            landing_zone.read("plain")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 4
        )
        for name, value in values.items():
            expected = [(i, value.replace('""', '"')) for i in range(2000)]
            assert_rows_equal(
                landing_zone.read(name, {"a": "int"}).select("a", "b"), expected
            )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_splits_file_with_unclosed_quote_across_partitions(spark, folder, end):
    values = [f"x{end}{end}y\rz" if i % 7 == 0 else "x, y" for i in range(2000)]
    values[900] = f"longer than a split{end}" * 400
    lines = [
        "",
        "a,b",
        '-1,"open',
        *(f'{i},"{value}"' for i, value in enumerate(values)),
    ]
    small_partitions_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, small_partitions_conf):
        records_df = LandingZone(
            spark, write_landing_files(folder, {"d.csv": end.join(lines)})
        ).read("d", {"a": "int"})
        rows = records_df.selectExpr(
            "a", "b", "malformed_record", "spark_partition_id() AS task"
        ).collect()
    assert_rows_equal(
        [row[:2] for row in rows if not row.malformed_record], enumerate(values)
    )
    assert [row.malformed_record for row in rows if row.malformed_record] == [
        '-1,"open'
    ]
    assert len({row.task for row in rows}) > 4


def test_logs_misplaced_files(spark, folder, caplog):
    misplaced_paths = [
        "d/load_date=2026-02-30/a.csv",
        "d/load_date=2026-1-5/a.csv",
        "d/old/a.csv",
    ]
    landing_zone = LandingZone(
        spark,
        write_landing_files(
            folder, dict.fromkeys([*misplaced_paths, "d/a.csv"], "a\n1\n")
        ),
        day(9),
    )
    assert (landing_zone.days("d"), len(landing_zone.misplaced)) == ([day(9)], 3)
    assert all(path in caplog.text for path in misplaced_paths)
