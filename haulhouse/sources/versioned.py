"""Versioned Parquet tables with atomic upserts, for clusters without a transactional table format.

A job cannot overwrite the files it reads, and rewriting a large table for a small batch is
wasteful. Each load therefore writes only its changed rows to a new directory, then appends a commit
log entry listing the table's directories. Readers use the latest commit and never see a partial load.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import islice, takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by

from haulhouse.functions.text import quoted
from haulhouse.sources.files import StoragePath
from haulhouse.sources.ledger import CommitLog
from haulhouse.sources.tables import (
    SMALL_PAGE_OPTIONS,
    observe_row_count,
    empty_table,
    to_schema_ddl,
)

log = logging.getLogger(__name__)

CHANGE_TYPE = "_change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
_VERSION = "_version"

# Every extra directory slows down reads, so a load that exceeds these limits triggers compaction.
MAX_CHANGE_FOLDERS = 8
MAX_BASE_FOLDERS = 64
# Merging changes into the base rewrites the whole table, so wait until they reach this fraction of its rows.
REWRITE_THRESHOLD = 0.2


@dataclass(frozen=True)
class Version:
    """A table snapshot: the rows in ``base``, overridden by rows in ``changes`` with the same key."""

    number: int = 0
    load: int = 0
    base: Sequence[str] = ()
    changes: Sequence[str] = ()
    base_rows: int = 0
    change_rows: int = 0
    last_key: int = 0
    inserted: int = 0
    updated: int = 0
    deleted: int = 0

    @property
    def is_empty(self) -> bool:
        """Whether no rows have been written yet."""
        return not self.base and not self.changes

    @property
    def folders(self) -> list[str]:
        """All data directories referenced by this version."""
        return [*self.base, *self.changes]

    def successor(self, **fields) -> "Version":
        """Return the next version, with the same directories and zero change counts unless overridden by ``fields``."""
        return replace(
            self,
            **{
                "number": self.number + 1,
                "inserted": 0,
                "updated": 0,
                "deleted": 0,
                **fields,
            },
        )


class VersionedTable:
    """A merge-on-read table with one row per ``key``, modified by numbered loads.

    ``surrogate`` names the surrogate key column, if any. Its high-water mark is tracked so that
    the keys of deleted rows are never reused. Files are sorted by ``sort_by``, and the initial load
    and compactions are also range-partitioned by it. With ``null_is_key``, keys are compared
    null-safely, so a row with a null key can be updated or deleted like any other.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        surrogate: str | None = None,
        sort_by: Sequence[str] = (),
        null_is_key: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)
        self.key = list(key)
        self.surrogate = surrogate
        self.sort_by = list(sort_by)
        self.null_is_key = null_is_key
        self._ledger = CommitLog(spark, f"{path}/versions")

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self._ledger.last_number():
            self._publish(Version().successor())

    def history(self) -> Iterator[Version]:
        """Yield all versions of the table, newest first."""
        for version_number in range(self._ledger.last_number(), 0, -1):
            yield Version(**self._ledger.read(version_number)["version"])

    def version(self) -> Version:
        """Return the latest version."""
        return next(self.history(), Version())

    def has_load(self, load: int) -> bool:
        """Return whether this load is already committed, so that a restarted job can skip it."""
        return self.version().load >= load

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, or the latest by default. Later loads don't affect the returned DataFrame."""
        version = version or self.version()
        base_df = self._scan(version.base, self.columns)
        if not version.changes:
            return base_df
        unchanged_df = self._without(base_df, self._scan_changes(version.changes))
        changed_df = (
            self._latest_changes(version)
            .where(f"{CHANGE_TYPE} != '{DELETE}'")
            .drop(CHANGE_TYPE, _VERSION)
        )
        return changed_df.unionByName(unchanged_df)

    def deleted_since(self, load: int) -> DataFrame | None:
        """Return the rows deleted after the given load, or None if there are none."""
        newer_versions = takewhile(lambda version: version.load > load, self.history())
        change_dirs = [
            version.changes[-1] for version in newer_versions if version.deleted
        ]
        if not change_dirs:
            return None
        return (
            self._scan_changes(change_dirs)
            .where(f"{CHANGE_TYPE} = '{DELETE}'")
            .drop(CHANGE_TYPE, _VERSION)
        )

    def apply(self, changes: DataFrame, load: int, in_ranges: bool = False) -> Version:
        """Commit rows marked in ``_change`` as inserts, updates or deletes. Expects at most one row per key.

        Set ``in_ranges`` if ``changes`` is already range-partitioned by ``sort_by``.
        """
        current = self.version()
        if current.is_empty and not in_ranges:
            changes = self._in_ranges(changes)
        metrics = [
            expr(f"count_if({CHANGE_TYPE} = '{op}') AS `{op}`")
            for op in (INSERT, UPDATE, DELETE)
        ]
        metrics.append(expr(f"max({self.surrogate or 0}) AS last_key"))
        data_dir, stats = self._write(
            changes.withColumn(_VERSION, lit(current.number + 1)), *metrics
        )
        new = current.successor(
            load=load,
            last_key=max(current.last_key, stats["last_key"] or 0),
            inserted=stats[INSERT],
            updated=stats[UPDATE],
            deleted=stats[DELETE],
        )
        if new.updated or new.deleted or (new.inserted and current.changes):
            new = replace(
                new,
                changes=[*current.changes, data_dir],
                change_rows=current.change_rows + stats["rows"],
            )
        elif new.inserted:
            new = replace(
                new,
                base=[*current.base, data_dir],
                base_rows=current.base_rows + stats["rows"],
            )
        self._publish(new)
        log.info(
            "%s: %d inserted, %d updated, %d deleted",
            self.path,
            new.inserted,
            new.updated,
            new.deleted,
        )
        self._tidy(new)
        return new

    def insert(self, rows: DataFrame, load: int) -> Version:
        """Insert rows. Their keys must not already exist in the table."""
        return self.apply(rows.withColumn(CHANGE_TYPE, lit(INSERT)), load)

    def upsert(self, rows: DataFrame, load: int) -> Version:
        """Upsert rows by key, without checking which keys already exist."""
        return self.apply(
            rows.withColumn(
                CHANGE_TYPE, lit(INSERT if self.version().is_empty else UPDATE)
            ),
            load,
        )

    def restate(self, existing_df: DataFrame, rows: DataFrame, load: int) -> Version:
        """Replace the subset ``existing_df`` of the table with ``rows``, writing only the differences."""
        changed_df = (
            rows.select(existing_df.columns)
            .subtract(existing_df)
            .withColumn(CHANGE_TYPE, lit(UPDATE))
        )
        return self.apply(
            changed_df.unionByName(
                self._without(existing_df, rows).withColumn(CHANGE_TYPE, lit(DELETE))
            ),
            load,
        )

    def overwrite(self, rows: DataFrame, load: int) -> Version:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        data_dir, stats = self._write(self._in_ranges(rows))
        version_fields = {
            "base": [data_dir],
            "base_rows": stats["rows"],
            "changes": [],
            "change_rows": 0,
        }
        return self._publish(self.version().successor(load=load, **version_fields))

    def compact(self) -> str:
        """Compact the table into one directory of plain Parquet, readable by any tool, and return its path."""
        version = self.version()
        if version.changes or len(version.base) != 1:
            version = self.overwrite(self.read(version), version.load)
        return f"{self.path}/{version.base[0]}"

    def superseded(self, kept_versions: int = 8) -> list[str]:
        """List directories used only by versions before the last ``kept_versions``, which the owner may delete."""
        history = self.history()
        retained_dirs = {
            data_dir
            for version in islice(history, max(kept_versions, 1))
            for data_dir in version.folders
        }
        expired_dirs = {
            data_dir for version in history for data_dir in version.folders
        } - retained_dirs
        existing_dirs = (
            f"data/{name}"
            for name in StoragePath(self.spark, f"{self.path}/data").matches("*")
        )
        return [
            f"{self.path}/{data_dir}"
            for data_dir in existing_dirs
            if data_dir in expired_dirs
        ]

    def _tidy(self, version: Version) -> None:
        too_many_change_dirs = len(version.changes) > MAX_CHANGE_FOLDERS
        if (
            too_many_change_dirs
            and version.change_rows < REWRITE_THRESHOLD * version.base_rows
        ):
            data_dir, stats = self._write(self._latest_changes(version))
            self._publish(
                version.successor(changes=[data_dir], change_rows=stats["rows"])
            )
        elif too_many_change_dirs or len(version.base) > MAX_BASE_FOLDERS:
            self.compact()

    def _without(self, rows: DataFrame, exclude_df: DataFrame) -> DataFrame:
        equality_op = "<=>" if self.null_is_key else "="
        join_condition = [
            expr(f"own.{name} {equality_op} other.{name}")
            for name in map(quoted, self.key)
        ]
        return rows.alias("own").join(
            exclude_df.alias("other"), join_condition, "left_anti"
        )

    def _latest_changes(self, version: Version) -> DataFrame:
        changes = self._scan_changes(version.changes)
        if len(version.changes) == 1:
            return changes
        # Keys are unique within a version. Aggregating per column lets Spark prune unused columns before the shuffle.
        agg_exprs = [
            max_by(quoted(name), _VERSION).alias(name)
            for name in changes.columns
            if name not in self.key
        ]
        return (
            changes.groupBy(*self.key)
            .agg(*agg_exprs)
            .select(*map(quoted, changes.columns))
        )

    def _scan(self, data_dirs: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        if not data_dirs:
            return empty_table(self.spark, columns)
        return self.spark.read.schema(to_schema_ddl(columns)).parquet(
            *(f"{self.path}/{data_dir}" for data_dir in data_dirs)
        )

    def _scan_changes(self, change_dirs: Sequence[str]) -> DataFrame:
        return self._scan(
            change_dirs, {**self.columns, CHANGE_TYPE: "string", _VERSION: "int"}
        )

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition by ``sort_by``, if set, using the key as a tiebreaker to spread hot values across files."""
        return (
            rows.repartitionByRange(*dict.fromkeys([*self.sort_by, *self.key]))
            if self.sort_by
            else rows
        )

    def _write(self, rows: DataFrame, *metrics: Column) -> tuple[str, dict]:
        data_dir = f"data/{uuid4().hex}"
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.sort_by)
        rows, observation = observe_row_count(rows, *metrics)
        rows.write.options(**SMALL_PAGE_OPTIONS if self.sort_by else {}).parquet(
            f"{self.path}/{data_dir}"
        )
        return data_dir, observation.get

    def _publish(self, version: Version) -> Version:
        self._ledger.append(
            {"columns": self.columns, "version": asdict(version)}, version.number
        )
        return version
