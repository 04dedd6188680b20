"""Tests for gzip-compressed landing files. The malformed file is synthetic."""

import gzip

import pytest

from haulhouse.sources import landing
from tests.helpers import assert_rows_equal, day, table


def test_gzip_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (1, "two\nlines", day(1)),
        (2, "", day(1)),
        (3, None, day(2)),
        (4, ' "a", b ', day(2)),
    ]
    landing.write_daily_csv(
        table(spark, "id int, note string, load_date date", rows),
        f"{tmp_path}/notes",
        gzip=True,
    )
    assert len(list(tmp_path.glob("notes/*/*.csv.gz"))) == 2
    landing_zone = landing.LandingZone(
        spark, str(tmp_path), dialect=landing.CsvDialect(gzip=True)
    )
    assert_rows_equal(
        landing_zone.read("notes").selectExpr("int(id)", "note", "load_date"), rows
    )


def test_malformed_file_repair_limit_uses_uncompressed_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "MAX_REPAIRED_BYTES", 1000)
    (tmp_path / "notes.csv.gz").write_bytes(
        gzip.compress(b'id,note\n1,"open\n' + b"2,fine\n" * 1000)
    )
    with pytest.raises(landing.UnreadableFileError):
        landing.LandingZone(
            spark, str(tmp_path), dialect=landing.CsvDialect(gzip=True)
        ).read("notes")
