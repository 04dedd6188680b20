"""Spark writer and sequential reader for WARC archives of web pages.

Each record is one gzip member. A task reads its file in a single pass, decompresses each member
incrementally, frames the record by its ``Content-Length`` and verifies its digests.
"""

import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    sha2,
    struct,
    unhex,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from haulhouse.llm.runtime import (
    column,
    materialize_for_join,
    prepare_session,
    prefetch_batches,
    to_utf8_bytes,
)
from haulhouse.llm.warc_format import (
    EMPTY_GZIP_MEMBER,
    CorruptRecordError,
    WarcRecord,
    encode_record,
    read_records,
    sha1_digest,
)
from haulhouse.operators.joins import lookup_join
from haulhouse.sources.files import StoragePath
from haulhouse.sources.scratch import ScratchSpace

RECORDS_PER_FILE = 100_000
MAX_RECORD_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps Spark URI schemes to Arrow's, for the file systems that Arrow can stream from.
_STREAMED_SCHEMES = {"file": "file", "s3": "s3", "s3a": "s3", "gs": "gs"}

_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    capture_time: datetime | None = None,
    records_per_file: int = RECORDS_PER_FILE,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id is written as a ``response``, and the others as ``revisit`` records without a payload. Page
    ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort last.
    Ties on id go to the smaller URL; rows with the same id, URL and html produce identical
    records. Other columns are ignored, and empty input produces an empty archive.
    """
    spark = prepare_session(pages.sparkSession)
    date = f"{(capture_time or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    url = coalesce(column(url_col).cast("string"), lit("about:blank"))
    page = struct(
        column(id_col).isNull().alias("unnamed"),
        column(id_col).alias("id"),
        to_utf8_bytes(url).alias("url"),
    )
    payloads = pages.select(
        page.alias("page"), to_utf8_bytes(html_col).alias("payload")
    )
    # Deduplicate on SHA-256, since SHA-1 has known collisions.
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))

    with ScratchSpace(spark) as scratch:
        content_groups = payloads.where(length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        originals = content_groups.agg(
            F.min("page").alias("original"), count("*").alias("pages")
        ).where("pages > 1")
        originals = materialize_for_join(
            originals.drop("pages"), scratch, length("original.url") + 96
        )
        members = lookup_join(payloads, originals, "content").mapInArrow(
            partial(_encode, date), "member binary"
        )
        # The text writer passes arbitrary bytes through and commits each file exactly once, even if executors fail.
        writer = members.select(col("member").cast("string")).write.option(
            "maxRecordsPerFile", records_per_file
        )
        writer.text(output_dir, compression="none", lineSep="\0")
    for name in StoragePath(spark, output_dir).matches("part-*.txt"):
        StoragePath(spark, f"{output_dir}/{name}").move_to(
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    with_payload: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    streamed: bool | None = None,
) -> DataFrame:
    """Read the ``.gz`` files at or under ``path`` into a DataFrame with one row per record.

    The columns are ``path``, ``offset`` (of the gzip member), ``record_type``, ``record_id``,
    ``target_uri``, ``refers_to``, ``payload_digest``, ``payload_bytes``, ``headers`` (lowercase
    names), ``payload`` (without HTTP headers) and ``fault``. A revisit has the size and digest of
    the original payload, and a null payload. Digests are verified regardless of ``with_payload``.

    Corrupt data raises an error if ``strict``. Otherwise it produces a row with only ``path``,
    ``offset`` and ``fault``, and subsequent records are still read. An empty file produces no rows.

    By default, local, S3 and GCS files are ``streamed`` with one record in memory at a time. For
    other file systems, Spark loads each compressed file in full, which limits its size to 2 GB.
    """
    files = prepare_session(spark).read.load(
        path, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    if streamed is None:
        streamed = (
            StoragePath(spark, path).qualified_path().partition(":")[0]
            in _STREAMED_SCHEMES
        )
    content = lit(None).cast("binary") if streamed else col("content")
    decode = partial(_decode_archives, strict, with_payload, max_record_bytes)
    return files.select("path", content.alias("content")).mapInArrow(
        decode, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it refers to, if that record exists and has the same digest."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit)
        .groupBy(_revisit_join_key("record_id"))
        .agg(first("payload").alias("payload"))
    )
    revisits = (
        records.where(is_revisit)
        .drop("payload")
        .select("*", _revisit_join_key("refers_to"))
    )
    return records.where(~is_revisit).unionByName(
        lookup_join(revisits, originals, "source").drop("source")
    )


def page_id(header: str, id_type: str) -> Column:
    """The id that ``write_warc`` put in the header ``page-id`` or ``refers-to-page-id``."""
    return url_decode(col("headers")[header]).cast(id_type)


def _revisit_join_key(record_id_col: str) -> Column:
    return struct(col(record_id_col).alias("record_id"), "payload_digest").alias(
        "source"
    )


def _encode(date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in prefetch_batches(batches):
        members = (_encode_page_record(date, **row) for row in batch.to_pylist())
        # Strip the trailing NUL byte, which the writer adds back as the line separator. Every member under
        # 16 MiB uncompressed ends in NUL; larger ones are padded with an empty member if needed.
        trimmed_members = [
            (member if member.endswith(b"\0") else member + EMPTY_GZIP_MEMBER)[:-1]
            for member in members
        ]
        yield pa.record_batch({"member": pa.array(trimmed_members, pa.binary())})


def _encode_page_record(
    date: str, page: dict, payload: bytes, content: bytes, original: dict | None
) -> bytes:
    page_id, uri, record_id = _names(page, date, content)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original in (None, page):
        return encode_record(headers, http_headers.encode() + payload)

    page_id, uri, record_id = _names(original, date, content)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page_id,
    }
    return encode_record(headers, http_headers.encode())


def _names(page: dict, date: str, content: bytes) -> tuple[str | None, str, str]:
    """Return the page id and URL, percent-encoded to prevent header injection, and a deterministic record id."""
    page_id = None if page["unnamed"] else quote(str(page["id"]))
    uri = quote(page["url"], safe=string.punctuation)
    return (
        page_id,
        uri,
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {uri} {date} {content.hex()}').urn}>",
    )


def _decode_archives(
    strict: bool,
    with_payload: bool,
    max_record_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in prefetch_batches(batches):
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open(path, content) as stream:
                for record in read_records(stream, max_record_bytes):
                    if strict and record.fault:
                        raise CorruptRecordError(
                            f"{path} at byte {record.offset}: {record.fault}"
                        )
                    rows.append(_record_to_row(path, record, with_payload))
                    buffered_bytes += (
                        len(rows[-1]["payload"] or b"")
                        + sum(map(len, record.headers.values()))
                        + len(path)
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open(path: str, content: pa.Scalar) -> BinaryIO:
    if content.is_valid:
        return io.BufferedReader(pa.BufferReader(content.as_buffer()))
    scheme, authority, uri_path = re.fullmatch("([^:]+):(//[^/]*)?(.*)", path).groups(
        ""
    )
    file_system, file_path = FileSystem.from_uri(
        f"{_STREAMED_SCHEMES.get(scheme, scheme)}:{authority}{quote(uri_path)}"
    )
    return io.BufferedReader(file_system.open_input_file(file_path), _BATCH_BYTES)


def _record_to_row(path: str, record: WarcRecord, with_payload: bool) -> dict:
    get_header = record.headers.get
    payload = None if get_header("warc-type") == "revisit" else record.payload
    length_match = re.fullmatch(
        "[0-9]{1,18}", record.http_headers.get("content-length", "")
    )
    return {
        "path": path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "target_uri": get_header("warc-target-uri"),
        "refers_to": get_header("warc-refers-to"),
        "payload_digest": get_header("warc-payload-digest"),
        "payload_bytes": (
            length_match and int(length_match[0]) if payload is None else len(payload)
        ),
        "headers": record.headers,
        "payload": payload if with_payload else None,
        "fault": record.fault,
    }
