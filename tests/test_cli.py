"""End-to-end CLI tests, from synthetic CSV files to a report."""

from pathlib import Path

import pytest

from haulhouse.cli import main
from haulhouse.model.feeds import FEEDS
from tests.helpers import assert_rows_equal, day, make_raw_feeds

SHIPMENT_ROW_TEMPLATE = "1,Depot 1,Depot 2,{status},2026-01-02,ambient,,10,1"
FIRST_DAY_RECORDS = {
    "client": "1,Ash Ltd,,,,,",
    "tender": "1,,,,,,500,,1,",
    "shipment": SHIPMENT_ROW_TEMPLATE.format(status="pending"),
    "internal_shipment": "1,4.5",
}


def write_landing_files(
    landing_dir: Path, day_number: int, records: dict[str, str]
) -> None:
    for feed_name, record in records.items():
        partition_dir = landing_dir / feed_name / f"load_date={day(day_number)}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "export.csv").write_text(
            ",".join(FEEDS[feed_name].raw_columns) + "\n" + record
        )


@pytest.fixture
def run(spark, tmp_path):
    """Write the first day's landing files and return a CLI runner that expands ``@`` to ``tmp_path``."""
    write_landing_files(
        tmp_path / "landing", 1, dict.fromkeys(FEEDS, "") | FIRST_DAY_RECORDS
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_runs_pipeline_layer_by_layer(spark, tmp_path, run):
    run("ingest --landing @/landing --bronze @/bronze")
    run("silver --bronze @/bronze --silver @/silver --logs @/logs")
    run("gold --silver @/silver --gold @/gold")
    run("dictionary --silver @/silver --output @/docs")
    run("quality cast-failures --bronze @/bronze --output @/casts")
    run("audit subtypes --silver @/silver --output @/subtypes")
    run("report client-ranking --silver @/silver --gold @/gold --output @/ranking")

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    assert [
        read_output(name).count()
        for name in ("docs/data_dictionary", "casts", "subtypes")
    ] == [77, 17, 0]
    assert_rows_equal(
        read_output("ranking").select("company_name", "shipments", "volume_rank"),
        [("Ash Ltd", 1, 1)],
    )


def test_stream_command_writes_output(spark, tmp_path, run):
    make_raw_feeds(spark, client=[(day(1), {"client_id": 1})])["client"].write.parquet(
        str(tmp_path / "inbox/client")
    )
    run("stream silver-client --inbox @/inbox --output @/stream")
    assert spark.read.parquet(str(tmp_path / "stream/client")).count() == 1


def test_missing_feed_exits_with_clear_error(run):
    with pytest.raises(
        SystemExit, match="no CSV file in .*nowhere for: vehicle, trucks"
    ):
        run("rebuild --landing @/nowhere --warehouse @/warehouse")
