"""Encoding and sequential parsing of WARC 1.1 records (ISO 28500), stored one per gzip member."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_END_OF_RECORD = b"\r\n\r\n"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")

_READ_CHUNK_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 26

EMPTY_GZIP_MEMBER = zlib.compress(b"", wbits=_GZIP_WBITS)


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid record."""


@dataclass(frozen=True)
class WarcRecord:
    """A verified record, or a corrupt byte range with its error message in ``fault``. Header names are lowercase."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    fault: str | None = None


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding its length and block digest and omitting null headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _END_OF_RECORD,
        wbits=_GZIP_WBITS,
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[WarcRecord]:
    """Yield records from a seekable stream, holding only one in memory at a time.

    A corrupt byte range is reported once, and reading resumes at the next member that decompresses.
    """
    resyncing = False
    while _has_next_member(stream):
        offset = stream.tell()
        member = io.BufferedReader(_GzipMemberReader(stream))
        try:
            try:
                record = _parse_record(member, offset, max_record_bytes)
            except CorruptRecordError as error:
                record = WarcRecord(offset, fault=str(error))
                while member.read(_READ_CHUNK_BYTES):
                    pass
        except (zlib.error, EOFError) as error:
            if not resyncing:
                yield WarcRecord(offset, fault=f"broken gzip member: {error}")
            resyncing = True
            _seek_next_member(stream, offset + 1)
        else:
            resyncing = False
            yield record


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the stream's position, leaving the stream just past it once fully read."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _READ_CHUNK_BYTES
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._stream.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise EOFError("the file ends inside it")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _parse_record(
    member: io.BufferedReader, offset: int, max_record_bytes: int
) -> WarcRecord:
    if not member.readline(_MAX_HEADER_BYTES).startswith(b"WARC/"):
        raise CorruptRecordError("no WARC version line")
    raw_headers = bytearray()
    while (line := member.readline(_MAX_HEADER_BYTES)).rstrip(b"\r\n"):
        raw_headers += line
        if len(raw_headers) >= _MAX_HEADER_BYTES:
            raise CorruptRecordError("the headers do not end")
    headers = _parse_headers(raw_headers)

    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise CorruptRecordError("no readable Content-Length")
    if int(length) > max_record_bytes:
        raise CorruptRecordError(
            f"the block has {length} bytes, more than max_record_bytes"
        )
    block = member.read(int(length))
    if member.read(len(_END_OF_RECORD) + 1) != _END_OF_RECORD:
        raise CorruptRecordError("the member does not end where Content-Length says")
    _verify_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, payload, *_ = *_END_OF_HEADERS.split(block, maxsplit=1), b""
        http_headers = _parse_headers(raw_http_headers.partition(b"\n")[2])
    # Skip revisit and segmented records: their payload digest covers bytes stored in other records.
    if headers.get("warc-type") != "revisit" and "warc-segment-number" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return WarcRecord(offset, headers, http_headers, payload)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    headers = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    ):
        name, colon, value = (part.strip(" \t\r") for part in line.partition(":"))
        if colon:
            name = name.lower()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    if header_name not in headers:
        return
    algorithm, _, expected_digest = headers[header_name].partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(f"{header_name} has an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    if expected_digest.upper().rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    ):
        raise CorruptRecordError(f"{header_name} does not match")


def _has_next_member(stream: BinaryIO) -> bool:
    """Return whether another member follows, skipping the empty members that writers use as padding."""
    while (lookahead := stream.read(len(EMPTY_GZIP_MEMBER))) == EMPTY_GZIP_MEMBER:
        pass
    stream.seek(-len(lookahead), io.SEEK_CUR)
    return bool(lookahead)


def _seek_next_member(stream: BinaryIO, position: int) -> None:
    """Seek to the next gzip magic number at or after ``position``, or to EOF if there is none."""
    while True:
        stream.seek(position)
        chunk = stream.read(_READ_CHUNK_BYTES)
        if _GZIP_MAGIC in chunk:
            stream.seek(position + chunk.index(_GZIP_MAGIC))
            return
        if len(chunk) < _READ_CHUNK_BYTES:
            return
        position += len(chunk) - len(_GZIP_MAGIC) + 1
