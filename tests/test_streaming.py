"""Test streaming jobs with retried micro-batches and late or out-of-order data."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from haulhouse.model.feeds import INTERNAL_SHIPMENT, SHIPMENT, TENDER
from haulhouse.plans.archive import open_archive
from haulhouse.plans.silver import refresh_silver
from haulhouse.sources.landing import CsvDialect
from haulhouse.sources.versioned import VersionedTable
from haulhouse.streaming.dimensions import DriverDimensionStream
from haulhouse.streaming.landing import BronzeStream, SilverStream
from haulhouse.streaming.replay import replay, scattered
from haulhouse.streaming.shipments import DailyDeliveriesStream, DispatchMatchStream
from tests.helpers import assert_rows_equal, day, make_raw_feeds, run_reference_query


def run_available_now(job, input_dir, csv: CsvDialect | None = None) -> None:
    job.writer(str(input_dir), max_files=1, csv=csv).trigger(
        availableNow=True
    ).start().awaitTermination()


def fail(*_):
    raise OSError("lost the cluster")


def test_bronze_ingests_each_file_once_with_audit_columns(spark, tmp_path):
    job = BronzeStream(spark, str(tmp_path / "job"), SHIPMENT)
    for day_number in (9, 2):
        batch_df = make_raw_feeds(
            spark, shipment=[(day(day_number), {"distance": " x "})]
        )["shipment"]
        batch_df.write.parquet(str(tmp_path / f"inbox/shipment/{day_number}"))
        run_available_now(job, tmp_path / "inbox")
    audited_df = job.read().where(
        "source_filename LIKE '%.parquet' AND ingestion_timestamp IS NOT NULL"
    )
    assert_rows_equal(
        audited_df.select("distance", "load_date"), [(" x ", day(9)), (" x ", day(2))]
    )


def test_csv_is_ingested_verbatim_by_header_and_readable_by_silver(spark, tmp_path):
    feed_name = INTERNAL_SHIPMENT.name
    partition_dir = tmp_path / f"inbox/{feed_name}/load_date=2026-01-04"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a b.csv").write_text(
        'Internal_Shipment_ID,Fuel_Costs\n12.0,"1,250"\n 13,1,extra\n'
    )
    (partition_dir / "b.csv").write_text("fuel_costs,internal_shipment_id\n7,A7\n")
    (partition_dir / "notes.txt").write_text("not a feed")
    job = BronzeStream(spark, str(tmp_path / "bronze"), INTERNAL_SHIPMENT)
    run_available_now(job, tmp_path / "inbox", CsvDialect())

    expected_records = [
        ("12.0", "1,250", "a b.csv", None),
        (" 13", "1", "a b.csv", " 13,1,extra"),
        ("A7", "7", "b.csv", None),
    ]
    assert_rows_equal(
        job.read().drop("ingestion_timestamp"),
        [(*record, day(4)) for record in expected_records],
    )
    silver_tables = refresh_silver(
        job.bronze.tables(),
        str(tmp_path / "silver"),
        str(tmp_path / "logs"),
        [feed_name],
    )
    assert_rows_equal(
        silver_tables[feed_name].select("internal_shipment_id"), [(12,), (13,), (None,)]
    )


def test_bronze_retry_after_moving_files_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    job = BronzeStream(spark, str(tmp_path), SHIPMENT)
    raw_df = make_raw_feeds(
        spark, shipment=[(day(1), {"shipment_id": 1}), (day(2), {"shipment_id": 2})]
    )["shipment"]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(job.bronze, "_acknowledge", fail)
        job.process(raw_df, 1)
    for _ in range(2):
        job.process(raw_df, 1)
    assert_rows_equal(
        job.read().select("shipment_id", "load_date"), [("1", day(1)), ("2", day(2))]
    )


def test_matches_for_skewed_shipment_are_distributed_across_tasks(spark, tmp_path):
    def make_batch(rows_per_feed: int):
        df = spark.range(2 * rows_per_feed).selectExpr(
            "if(id % 2 = 0, 'shipment', 'dispatch') AS feed",
            "7L AS shipment_id",
            "DATE'2026-01-01' AS load_date",
            "id",
        )
        return df.selectExpr(
            "*", "id AS assigned_driver_id", "id AS driver_id", "'T' AS truck_id"
        )

    def get_file_row_counts(batch_id: int) -> list[int]:
        return [
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob(f"matches/increment={batch_id}/*.parquet")
        ]

    job = DispatchMatchStream(spark, str(tmp_path))
    job.process(make_batch(2000), 1)
    assert sum(get_file_row_counts(1)) == 2000**2
    assert max(get_file_row_counts(1)) < 1.5 * 2000**2 / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    job.process(make_batch(1), 2)
    assert sum(get_file_row_counts(2)) == 2001**2 - 2000**2


def test_silver_retry_after_writes_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    raw_feeds = make_raw_feeds(
        spark,
        tender=[(day(1), {"tender_id": 1}), (day(1), {"tender_id": 2, "weight": "0"})],
    )
    raw_feeds["tender"].write.parquet(str(tmp_path / "inbox/tender"))
    job = SilverStream(spark, str(tmp_path / "job"), TENDER)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.reconciliation, "append", fail)
        run_available_now(job, tmp_path / "inbox")
    run_available_now(job, tmp_path / "inbox")

    assert_rows_equal(job.read().select("tender_id"), [(1,)])
    assert_rows_equal(
        job.quarantine.read().select("tender_id", "weight", "rule"),
        [("2", "0", "non_positive")],
    )
    (log_file,) = (tmp_path / "job/reconciliation").glob("0*.json")
    expected_counts = {"bronze_count": 2, "silver_count": 1, "quarantined": 1}
    assert json.loads(log_file.read_text()) == {
        "increment": 1,
        **expected_counts,
        "status": "FAIL",
    }


def test_late_driver_row_updates_only_effective_date(spark, tmp_path):
    job = DriverDimensionStream(spark, str(tmp_path))
    job.process(
        make_raw_feeds(spark, driver=[(day(9), {"driver_id": 1, "state": "new"})])[
            "driver"
        ],
        1,
    )
    driver_key = job.read().first().driver_key
    job.process(
        make_raw_feeds(spark, driver=[(day(2), {"driver_id": 1, "state": "old"})])[
            "driver"
        ],
        2,
    )
    assert_rows_equal(
        job.read().select("driver_key", "state", "effective_date"),
        [(driver_key, "new", day(2))],
    )


def test_deliveries_are_counted_once_when_batch_fails_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def make_delivery_batch(load_day: int):
        record = {
            "shipment_id": 1,
            "delivery_status": "Delivered",
            "delivery_date": "2026-01-01",
        }
        return make_raw_feeds(spark, shipment=[(day(load_day), record)])["shipment"]

    job = DailyDeliveriesStream(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(VersionedTable, "upsert", fail)
        job.process(make_delivery_batch(5), 1)
    job.process(make_delivery_batch(5), 1)
    assert_rows_equal(job.read(), [(day(1), 1, 1)])
    job.process(make_delivery_batch(4), 2)
    assert_rows_equal(job.read(), [(day(1), 1, 0)])


def test_matches_are_unchanged_by_early_dispatches_and_out_of_order_shipments(
    spark, archive, tmp_path
):
    def schedule_dispatches_first(df, num_batches):
        return (
            lit(0) if "truck_id" in df.columns else scattered(df, num_batches - 1) + 1
        )

    job = DispatchMatchStream(spark, str(tmp_path / "job"))
    matches_df = replay(
        job,
        open_archive(spark, archive),
        str(tmp_path / "replay"),
        schedule_dispatches_first,
    )
    assert_rows_equal(matches_df, run_reference_query(archive, "stream_dispatch_match"))
