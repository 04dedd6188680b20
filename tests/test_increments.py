"""Tests that the bytes read by a small incremental batch stay roughly constant when the history grows tenfold."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from haulhouse.operators.key_set import KeySet
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.streaming.dimensions import DriverDimensionStream, VehicleStatusStream
from haulhouse.streaming.shipments import DailyDeliveriesStream, ShipmentStatusStream
from tests.helpers import assert_rows_equal, day, make_raw_feeds, spark_settings, table

TABLE_SIZES = (5_000, 50_000)

# Hadoop doesn't count the bytes of vectored reads, and its default buffer is larger than the small test files.
READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "io.file.buffer.size": "512",
    "fs.file.impl.disable.cache": "true",
}

# SQL expressions that generate each feed's columns from a numeric ``id``.
FEED_COLUMN_EXPRS = {
    "shipment": [
        "id AS shipment_id",
        "id AS tender_id",
        "'A' AS pickup_point",
        "'B' AS delivery_point",
        "'Delivered' AS delivery_status",
        "'2026-01-01' AS delivery_date",
    ],
    "internal_shipment": ["id AS internal_shipment_id"],
    "tender": ["id AS tender_id", "0L AS client_id"],
    "client": ["0L AS client_id"],
    "driver": ["id AS driver_id", "md5(string(id)) AS license_number"],
    "vehicle": ["string(id) AS vehicle_id"],
}


def make_raw_batch(spark, feed_name: str, num_rows: int, load_day: int) -> DataFrame:
    df = (
        spark.range(num_rows, numPartitions=1)
        .selectExpr(
            *FEED_COLUMN_EXPRS[feed_name], f"DATE'{day(load_day)}' AS load_date"
        )
        .distinct()
    )
    return make_raw_feeds(spark)[feed_name].unionByName(df, allowMissingColumns=True)


def measure_bytes_read(spark, job: Callable[[], object]) -> int:
    def get_total_bytes_read() -> int:
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    with spark_settings(spark, READ_METRICS_CONF):
        bytes_before = get_total_bytes_read()
        job()
        return get_total_bytes_read() - bytes_before


def test_key_set_selects_only_matching_rows(spark):
    keys = [None, -(2**63), 2**63 - 1, *(7 * i**5 for i in range(100))]
    df = table(spark, "id bigint", zip([*keys, *keys, 1, 8, 2**62]))
    with ScratchSpace(spark) as scratch:
        key_set = KeySet(table(spark, "id bigint", zip(keys * 2)), scratch)
        assert_rows_equal(key_set.select(df, "id"), zip(keys[1:] * 2))
        assert KeySet(df.limit(0), scratch).select(df, "id").isEmpty()


@pytest.mark.parametrize(
    "stream",
    [
        DriverDimensionStream,
        VehicleStatusStream,
        ShipmentStatusStream,
        DailyDeliveriesStream,
    ],
)
def test_stream_prunes_state_reads_by_batch_keys(spark, tmp_path, stream):
    def measure_incremental_read(table_size: int) -> int:
        job = stream(spark, str(tmp_path / str(table_size)))
        feed_name = stream.feeds[0].name
        job.process(make_raw_batch(spark, feed_name, table_size, 1), 1)
        return measure_bytes_read(
            spark, lambda: job.process(make_raw_batch(spark, feed_name, 1, 2), 2)
        )

    small_table_bytes, large_table_bytes = map(measure_incremental_read, TABLE_SIZES)
    assert large_table_bytes < 1.5 * small_table_bytes
