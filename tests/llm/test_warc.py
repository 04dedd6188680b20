"""Tests for WARC round trips, third-party records and corruption handling. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
from functools import partial
from random import Random
from threading import Event

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from haulhouse.llm import queries, warc
from haulhouse.llm.warc_format import encode_record, read_records
from tests.helpers import assert_rows_equal, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df

VALID_RECORD = encode_record(
    {"WARC-Type": "resource"}, b"WARC/1.1\r\n\r\nlooks like a record"
)


def corrupt_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new, 1))


def read_record_faults(
    content: bytes, max_record_bytes: int = 1000
) -> list[str | None]:
    return [
        record.fault for record in read_records(io.BytesIO(content), max_record_bytes)
    ]


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (corrupt_record(b"looks", b"LOOKS"), "warc-block-digest does not match"),
        (corrupt_record(b"Length: 31", b"Length: 30"), "does not end where"),
        (corrupt_record(b"Length: 31", b"Length: 99"), "does not end where"),
        (corrupt_record(b"Length: 31", b"Length: -1"), "no readable Content-Length"),
        (corrupt_record(b"Length: 31", b"Length: 1001"), "max_record_bytes"),
        (corrupt_record(b"WARC/", b"HTTP/"), "no WARC version"),
        (
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b""),
            "warc-payload-digest does not match",
        ),
        (gzip.compress(gzip.decompress(VALID_RECORD) * 2), "does not end where"),
        (VALID_RECORD[:-6] + b"\xff" + VALID_RECORD[-5:], "broken gzip member"),
        (VALID_RECORD[:40], "broken gzip member"),
        (b"junk \x1f\x8b\x08 junk" * 2000, "broken gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_once_without_affecting_adjacent_records(
    damaged, fault
):
    previous_fault, actual_fault, next_fault = read_record_faults(
        VALID_RECORD + damaged + VALID_RECORD
    )
    assert (previous_fault, next_fault) == (None, None)
    assert fault in actual_fault


def test_handles_empty_and_truncated_files():
    assert read_record_faults(b"") == []
    assert read_record_faults(VALID_RECORD + VALID_RECORD[:-3]) == [
        None,
        "broken gzip member: the file ends inside it",
    ]


def test_reads_third_party_records():
    http_response = b"HTTP/1.0 200 OK\nServer: x\n\nbody\r\n\r\nmore"
    digest = hashlib.sha256(b"body\r\n\r\nmore").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:response\r\nNote: one\r\n two\r\nNote: three\r\nWARC-Payload-Digest: sha256:{digest}"
    header += f"\r\nContent-Type: application/http\r\nContent-Length: {len(http_response)}\r\n\r\n"
    _, record = read_records(
        io.BytesIO(
            VALID_RECORD + gzip.compress(header.encode() + http_response + b"\r\n\r\n")
        ),
        1000,
    )
    assert (record.offset, record.headers["note"], record.payload) == (
        len(VALID_RECORD),
        "one two, three",
        b"body\r\n\r\nmore",
    )


def test_reader_does_not_advance_past_current_record():
    stream = io.BytesIO(VALID_RECORD * 10_000)
    next(read_records(stream, 1000))
    assert stream.tell() == len(VALID_RECORD)


def test_round_trips_edge_case_pages(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "<p>same"),
        (40, "<p>same"),
        (None, "<p>same"),
        (60, "x"),
        *[(70, "twice")] * 2,
    ]
    pages_df = make_documents_df(spark, rows).selectExpr(
        "*", "if(doc_id = 40, 'http://a.invalid/é\\r\\nX: y', NULL) AS url"
    )
    output_dir = str(tmp_path / "crawl 100%")
    warc.write_warc(
        pages_df,
        output_dir,
        min_revisit_bytes=2,
        records_per_file=4,
        id_col="doc_id",
        html_col="text",
    )
    decompressed_files = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    ]
    assert len(decompressed_files) > 4
    assert sum(content.count(b"WARC/1.1\r\n") for content in decompressed_files) == len(
        rows
    )

    id_cols = [
        warc.page_id(header, "long") for header in ("page-id", "refers-to-page-id")
    ]
    for streamed in (True, False):
        records_df = warc.read_warc(spark, output_dir, streamed=streamed)
        resolved_df = warc.resolve_revisits(records_df).select(id_cols[0], "payload")
        assert_rows_equal(
            resolved_df, [(doc_id, (html or "").encode()) for doc_id, html in rows]
        )
    revisits_df = records_df.where("record_type = 'revisit'").select(
        *id_cols, "payload_bytes", "payload"
    )
    assert_rows_equal(revisits_df, [(50, 40, 7, None), (None, 40, 7, None)])
    assert_rows_equal(
        records_df.select("target_uri").distinct(),
        [("about:blank",), ("http://a.invalid/%C3%A9%0D%0AX:%20y",)],
    )


def test_round_trips_large_binary_payload_and_empty_table(spark, tmp_path):
    payloads = [Random(0).randbytes(1 << 10) * (17 << 10), b"after"]
    pages_df = spark.createDataFrame(
        pa.table({"page_id": [1, 2], "url": ["a:", "b:"], "html": payloads})
    ).coalesce(1)
    warc.write_warc(pages_df, str(tmp_path / "large"))
    digests_df = warc.read_warc(spark, str(tmp_path / "large")).selectExpr(
        "sha1(payload)"
    )
    assert_rows_equal(
        digests_df, [(hashlib.sha1(payload).hexdigest(),) for payload in payloads]
    )

    warc.write_warc(pages_df.limit(0), str(tmp_path / "empty"))
    assert warc.read_warc(spark, str(tmp_path / "empty")).isEmpty()


def test_strict_read_raises_with_file_and_offset_of_corrupt_record(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        VALID_RECORD + corrupt_record(b"looks", b"LOOKS") + VALID_RECORD
    )
    lenient_df = warc.read_warc(spark, str(tmp_path), strict=False).select(
        "record_type", "fault"
    )
    assert_rows_equal(
        lenient_df,
        [
            ("resource", None),
            (None, "warc-block-digest does not match"),
            ("resource", None),
        ],
    )
    with pytest.raises(PythonException, match=f"a.warc.gz at byte {len(VALID_RECORD)}"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_round_trip_query_matches_reference_sql(spark, sample, tmp_path):
    duplicates_sql = "SELECT -page_id - 1, url, if(page_id % 3 = 0, NULL, html) FROM pages WHERE page_id < 50"
    run_sql(
        sample,
        f"COPY (FROM pages UNION ALL {duplicates_sql}) TO '{tmp_path}/pages.parquet'",
    )
    expected = run_sql(str(tmp_path), queries.WARC_ROUND_TRIP_SQL)
    assert any(row.record_type == "revisit" for row in expected)
    assert_rows_equal(queries.warc_round_trip(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("writing", [True, False])
def test_prefetches_input_while_output_is_pending(writing):
    page = {
        "page": {"unnamed": False, "id": 1, "url": b"a:"},
        "payload": b"x",
        "content": b"x",
        "original": None,
    }
    next_batch_requested = Event()

    def generate_batches():
        batch = pa.RecordBatch.from_pylist(
            [page if writing else {"path": "a.warc.gz", "content": large_record}]
        )
        yield batch
        next_batch_requested.set()
        yield batch

    large_record = encode_record({"WARC-Type": "resource"}, bytes(8 << 20))
    map_batches = (
        partial(warc._encode, "2026-01-01T00:00:00Z")
        if writing
        else partial(warc._decode_archives, True, True, 1 << 30)
    )
    results = map_batches(generate_batches())
    assert next(results).num_rows == 1
    assert next_batch_requested.wait(10)
    assert sum(batch.num_rows for batch in results) == 1
