"""Discover CSV files in the landing zone and read each one using its own header.

A dataset can use any of three directory layouts::

    <folder>/<dataset>/load_date=YYYY-MM-DD/<any name>.csv
    <folder>/<dataset>/<any name>.csv
    <folder>/<dataset>.csv

Files outside a date partition are assigned the run date. Dataset and column names are case-insensitive.
With ``CsvDialect(gzip=True)``, compressed ``.csv.gz`` files are also discovered.
"""

import csv
import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, from_csv, unix_millis, when

from haulhouse.sources.csv_files import (
    QuotingMode,
    has_unclosed_quote,
    inspect_files,
    split_records,
)
from haulhouse.sources.files import StoragePath, escape_glob, strip_scheme
from haulhouse.sources.tables import (
    LOAD_DATE,
    empty_table,
    would_write_small_files,
    to_schema_ddl,
    union_all,
)

log = logging.getLogger(__name__)

SOURCE_FILENAME = "source_filename"
INGESTION_TIMESTAMP = "ingestion_timestamp"
MALFORMED_RECORD = "malformed_record"
HEADER_FIELDS = "header_fields"
METADATA_COLUMNS = (
    LOAD_DATE,
    SOURCE_FILENAME,
    INGESTION_TIMESTAMP,
    MALFORMED_RECORD,
    HEADER_FIELDS,
)

# SQL expression that decodes a row's source file name, which Spark reports URL-encoded.
FILE_NAME_SQL = """if(contains(_metadata.file_name, '%'),
                  url_decode(replace(_metadata.file_name, '+', '%2B')),
                  _metadata.file_name)"""

# A Unicode noncharacter reserved for internal use, so it should never appear in a feed.
_SENTINEL_CHAR = "\uffff"

# Quotes inside a field are doubled, nothing else is escaped, and whitespace is preserved.
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_LANDING_PATH_PATTERN = re.compile(
    rf"(?P<dataset>[^/]+?)(?:(?P<dated>/{LOAD_DATE}=[^/]*)?/[^/]+)?\.csv(?:\.gz)?"
)
_DATE_PARTITION_PATTERN = re.compile(rf"/{LOAD_DATE}=(\d{{4}}-\d\d-\d\d)/[^/]+\Z")

# An unclosed quote may pair with a much later one, and all lines between them must fit in one task's memory.
MAX_REPAIRED_BYTES = 256 << 20

Header = tuple[str, ...]


class MissingFeedError(FileNotFoundError):
    """Raised when a required dataset has no files in the landing zone."""


class UnreadableFileError(ValueError):
    """Raised when a landed file is too corrupt to ingest."""


@dataclass(frozen=True)
class CsvDialect:
    """A source's CSV format settings. With ``empty_as_null``, a quoted empty field is null rather than an empty string."""

    empty_as_null: bool = False
    gzip: bool = False

    def reader_options(self) -> dict[str, str | bool]:
        """Return the options for Spark's CSV reader."""
        return {
            **_RFC_4180_OPTIONS,
            # Spark reads a quoted empty field as null unless nullValue is set to something else.
            "nullValue": "" if self.empty_as_null else f"{_SENTINEL_CHAR}null",
            "columnNameOfCorruptRecord": MALFORMED_RECORD,
            # With column pruning, the parser doesn't detect records with too few or too many fields.
            "columnPruning": False,
        }


@dataclass(frozen=True)
class LandedFile:
    """A landed CSV file and its load date."""

    path: str
    load_date: date
    in_day_folder: bool

    @classmethod
    def at(cls, path: str, run_date: date) -> Self:
        """Create an instance using the path's partition date, or ``run_date`` if that is missing or invalid."""
        partition_match = _DATE_PARTITION_PATTERN.search(path)
        try:
            return cls(
                path,
                date.fromisoformat(partition_match[1] if partition_match else ""),
                True,
            )
        except ValueError:
            return cls(path, run_date, False)


class LandingZone:
    """A point-in-time listing of a landing directory. Files in ``misplaced`` are logged and skipped."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_date: date | None = None,
        dialect: CsvDialect = CsvDialect(),
    ):
        self.spark = spark
        self.folder = folder
        self.dialect = dialect
        self.files: dict[str, list[LandedFile]] = {}
        self.misplaced: list[str] = []
        root = StoragePath(spark, folder)
        prefix = strip_scheme(root.qualified_path()).rstrip("/") + "/"
        for path in (
            sorted(map(unquote, self._listing.inputFiles())) if root.exists() else ()
        ):
            path_match = _LANDING_PATH_PATTERN.fullmatch(
                strip_scheme(path).removeprefix(prefix)
            )
            file = LandedFile.at(path, run_date or datetime.now(UTC).date())
            if path_match and bool(path_match["dated"]) == file.in_day_folder:
                self.files.setdefault(path_match["dataset"].lower(), []).append(file)
            else:
                self.misplaced.append(path)
                log.warning(
                    "%s is not read: it lies in no dataset's folder, or in that of no real day",
                    path,
                )

    def require(self, datasets: Iterable[str]) -> None:
        """Raise ``MissingFeedError`` if any of the datasets has no files."""
        missing = [dataset for dataset in datasets if dataset not in self.files]
        if missing:
            raise MissingFeedError(
                f"no CSV file in {self.folder} for: {', '.join(missing)}"
            )

    def days(self, dataset: str) -> list[date]:
        """Return the sorted load dates for which the dataset has a file, even an empty one."""
        return sorted({file.load_date for file in self.files.get(dataset, ())})

    def fingerprints(self) -> dict[str, str]:
        """Return a hash of each file's path, size and modification time, keyed by path, for change detection."""
        if not self.files:
            return {}
        listing_df = self._listing.select(
            "path", "length", unix_millis("modificationTime")
        )
        stats_by_path = {
            strip_scheme(path): stats for path, *stats in listing_df.collect()
        }
        paths = (file.path for files in self.files.values() for file in files)
        return {
            path: fingerprint([path, stats_by_path.get(strip_scheme(path))])
            for path in paths
        }

    def layouts(self, dataset: str) -> dict[Header, list[LandedFile]]:
        """Group the dataset's files by header, skipping empty files."""
        files_by_header = defaultdict(list)
        for (header, _), files in _group_by_header_and_quoting(
            self.spark, self.files.get(dataset, ())
        ).items():
            files_by_header[header] += files
        return dict(files_by_header)

    def read(self, dataset: str, columns: Mapping[str, str] | None = None) -> DataFrame:
        """Read all of the dataset's files. See ``read_files`` for the output schema."""
        return read_files(
            self.spark, self.files.get(dataset, ()), self.dialect, columns
        )

    @cached_property
    def _listing(self) -> DataFrame:
        glob_filter = "*.{csv,csv.gz}" if self.dialect.gzip else "*.csv"
        reader = self.spark.read.format("binaryFile").options(
            pathGlobFilter=glob_filter, recursiveFileLookup=True
        )
        return reader.load(escape_glob(self.folder))


def fingerprint(values: list) -> str:
    """Return a truncated SHA-256 hash of a list of strings and numbers."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]


def read_files(
    spark: SparkSession,
    files: Sequence[LandedFile],
    dialect: CsvDialect,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files, adding ``load_date``, ``source_filename`` and ``header_fields`` metadata columns.

    Each file is parsed with its own header, so columns can be reordered, added or dropped. Values are
    strings unless ``columns`` specifies a type; a column listed there is present even if no file has it.
    ``malformed_record`` holds the raw text of a record that doesn't match its header or those types, or
    has an unclosed quote, and is null otherwise. Files without multiline fields are split across tasks.
    """
    columns = columns or {}
    metadata_schema = {
        MALFORMED_RECORD: "string",
        LOAD_DATE: "date",
        SOURCE_FILENAME: "string",
        HEADER_FIELDS: "int",
    }
    dfs = [empty_table(spark, {**columns, **metadata_schema})]
    for (header, quoting), header_files in _group_by_header_and_quoting(
        spark, files
    ).items():
        file_groups = defaultdict(list)
        for file in header_files:
            file_groups[
                file.path.rsplit("/", 2)[0] if file.in_day_folder else file.load_date
            ].append(file)
        column_types = {name: columns.get(name, "string") for name in header}
        dfs += [
            _read_file_group(
                spark, group, base_path_or_date, column_types, dialect, quoting
            )
            for base_path_or_date, group in file_groups.items()
        ]
    return union_all(dfs)


def write_csv(rows: DataFrame, output_dir: str, gzip: bool = False) -> None:
    """Write rows to a new directory as CSV with a header, using options that round-trip losslessly."""
    _csv_writer(rows, gzip).csv(output_dir)


def write_daily_csv(rows: DataFrame, output_dir: str, gzip: bool = False) -> None:
    """Write rows to a new directory as CSV with a header, partitioned by ``load_date``.

    Multiline and gzipped files are not splittable, so a large partition is written as multiple files.
    An empty feed produces a header-only file, which shows that it was delivered.
    """
    output_df = (
        rows.hint("rebalance", LOAD_DATE) if would_write_small_files(rows) else rows
    )
    _csv_writer(output_df, gzip).partitionBy(LOAD_DATE).csv(output_dir)
    if not StoragePath(rows.sparkSession, output_dir).last_match(f"{LOAD_DATE}=*"):
        _csv_writer(rows.drop(LOAD_DATE).limit(0), gzip).mode("append").csv(output_dir)


def _csv_writer(rows: DataFrame, gzip: bool) -> DataFrameWriter:
    return rows.write.options(
        **_RFC_4180_OPTIONS, compression="gzip" if gzip else "none"
    )


def _group_by_header_and_quoting(
    spark: SparkSession, files: Sequence[LandedFile]
) -> dict[tuple[Header, QuotingMode], list[LandedFile]]:
    info_by_path = inspect_files(spark, [file.path for file in files])
    groups = defaultdict(list)
    for file in files:
        if file_info := info_by_path.get(file.path):
            if file_info.quoting is QuotingMode.UNCLOSED:
                if file_info.size > MAX_REPAIRED_BYTES:
                    raise UnreadableFileError(
                        f"{file.path} has an unclosed quote; correct it or send it in parts"
                    )
                log.warning(
                    "%s has an unclosed quote; that line is marked as malformed",
                    file.path,
                )
            groups[_parse_header(file_info.first_line), file_info.quoting].append(file)
    return groups


def _read_file_group(
    spark: SparkSession,
    files: Sequence[LandedFile],
    place: str | date,
    column_types: Mapping[str, str],
    dialect: CsvDialect,
    quoting: QuotingMode,
) -> DataFrame:
    """Read files that share a header and quoting mode. ``place`` is their base path if partitioned, else their load date."""
    paths = [escape_glob(file.path) for file in files]
    options = dialect.reader_options()
    csv_schema = to_schema_ddl({**column_types, MALFORMED_RECORD: "string"})
    read_schema = "value string" if quoting is QuotingMode.UNCLOSED else csv_schema
    metadata_exprs = [
        f"{FILE_NAME_SQL} AS {SOURCE_FILENAME}",
        f"{len(column_types)} AS {HEADER_FIELDS}",
    ]
    if isinstance(place, date):
        reader = spark.read.schema(read_schema)
        metadata_exprs.append(f"DATE'{place}' AS {LOAD_DATE}")
    else:
        reader = spark.read.schema(f"{read_schema}, {LOAD_DATE} date").option(
            "basePath", place
        )
    if quoting is not QuotingMode.UNCLOSED:
        return (
            reader.options(**options, multiLine=quoting is QuotingMode.MULTI_LINE)
            .csv(paths)
            .selectExpr("*", *metadata_exprs)
        )

    metadata_cols = (LOAD_DATE, SOURCE_FILENAME, HEADER_FIELDS)
    records_df = split_records(
        reader.text(paths, lineSep="\n").selectExpr("*", "_metadata", *metadata_exprs),
        *metadata_cols,
    )
    parsed = from_csv(
        "record", csv_schema, {name: str(value) for name, value in options.items()}
    )
    malformed_record = when(has_unclosed_quote(col("record")), col("record")).otherwise(
        parsed[MALFORMED_RECORD]
    )
    return records_df.withColumn(
        "cells", parsed.withField(MALFORMED_RECORD, malformed_record)
    ).select("cells.*", *metadata_cols)


def _parse_header(line: str) -> Header:
    """Parse a header into lowercase column names, suffixing blank, duplicate or reserved names with their position."""
    names: list[str] = []
    for position, field in enumerate(next(csv.reader([line])), start=1):
        name = field.strip().lower()
        while not name or name in names or name in METADATA_COLUMNS:
            name = f"{name or 'column'}_{position}"
        names.append(name)
    return tuple(names)
