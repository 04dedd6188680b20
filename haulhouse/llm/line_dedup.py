"""Line-level deduplication: remove lines shared by many documents, using an incremental index of line hashes.

The index is an LSM-style set of sorted runs: Parquet tables of line hashes and document counts with
the same bucketing and sort order. Each new batch is aggregated and sort-merge anti-joined against
every run's common hashes, which shuffles only the batch. The remainder is written as a level-0 run.
When a level is full, its runs are compacted into one run at the next level, so each hash is rewritten
a logarithmic number of times.
"""

import hashlib
from collections import defaultdict
from dataclasses import asdict, dataclass
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from haulhouse.llm.ragged import Ragged
from haulhouse.llm.runtime import (
    column,
    materialize_for_join,
    apply_text_udf,
    prepare_session,
    replace_column,
    get_shuffle_partitions,
)
from haulhouse.operators.joins import lookup_join
from haulhouse.sources.files import StoragePath
from haulhouse.sources.ledger import CommitLog
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import empty_table, to_schema_ddl

MIN_DOCUMENTS = 10

_HASH_BYTES = 16
_RUN_COLUMNS = {"hash": "binary", "documents": "bigint"}
_LINES_TYPE = pa.list_(
    pa.struct({"hash": pa.binary(), "numbers": pa.list_(pa.int32())})
)


@dataclass(frozen=True)
class SortedRun:
    """One bucketed, sorted table in the index."""

    name: str
    level: int


class LineIndex:
    """An index of each line's document frequency, persisted in ``folder`` across jobs.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. Blank lines are ignored,
    and the rest are keyed by a 128-bit hash. A line is *common* once it appears in ``min_documents``
    rows, after which it is no longer counted.

    ``min_documents`` and ``buckets`` are fixed by the first batch. The run list is committed atomically
    after the runs are written, so a failed job leaves the index unchanged. Only one writer is supported
    at a time, and compacted runs remain on disk for readers that started earlier.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        buckets: int | None = None,
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        self._spark = prepare_session(spark)
        self._folder = StoragePath(spark, folder).qualified_path()
        self._runs_per_level = runs_per_level
        self._ledger = CommitLog(spark, f"{self._folder}/versions")
        state = self._ledger.last()
        if state.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"this index counts up to {state['min_documents']} documents"
            )
        self._min_documents = min_documents
        self._buckets = state.get("buckets") or buckets or get_shuffle_partitions(spark)
        self.batches: list[str] = state.get("batches", [])
        self.runs = [SortedRun(**run) for run in state.get("runs", [])]

    def add(self, docs: DataFrame, batch_id: str, text_col: str = "text") -> None:
        """Index the lines of new documents. Idempotent: a ``batch_id`` already in the index is skipped."""
        self.add_hashes(docs.select(inline(_distinct_line_hashes(text_col))), batch_id)

    def add_hashes(self, lines: DataFrame, batch_id: str) -> None:
        """Like ``add``, but for a DataFrame with one ``hash`` row per document and distinct line."""
        if batch_id in self.batches:
            return
        counts = lines.groupBy("hash").agg(count("*").alias("documents"))
        for run in self.runs:
            counts = counts.join(
                self._common_in(self._read(run)).hint("merge"), "hash", "left_anti"
            )
        runs = [*self.runs, self._write(counts, level=0)]
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self._runs_per_level
        ):
            runs[-len(level_runs) :] = [
                self._write(self._merged(level_runs), level_runs[0].level + 1)
            ]

        settings = {"min_documents": self._min_documents, "buckets": self._buckets}
        self._ledger.append(
            {
                **settings,
                "batches": [*self.batches, batch_id],
                "runs": list(map(asdict, runs)),
            }
        )
        self.batches, self.runs = [*self.batches, batch_id], runs

    def common(self) -> DataFrame:
        """Return the ``hash`` of each common line."""
        return self._common_in(self._merged(self.runs))

    def strip(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Remove the lines that are currently common from ``docs``. See ``strip_common_lines`` for the output schema."""
        return _without(
            docs,
            _explode_lines(docs, id_col, text_col),
            self.common(),
            id_col,
            text_col,
        ).drop("row")

    def _common_in(self, counts: DataFrame) -> DataFrame:
        return counts.where(col("documents") >= self._min_documents).select("hash")

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        """Sum counts across runs with sort-merge joins, starting from the newest, smallest runs."""

        def merge_counts(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = newer.toDF("hash", "newer").join(
                older.toDF("hash", "older").hint("merge"), "hash", "full"
            )
            return joined.selectExpr(
                "hash", "coalesce(newer, 0) + coalesce(older, 0) AS documents"
            )

        return (
            reduce(merge_counts, map(self._read, reversed(runs)))
            if runs
            else empty_table(self._spark, _RUN_COLUMNS)
        )

    def _write(self, counts: DataFrame, level: int) -> SortedRun:
        run = SortedRun(f"run_{uuid4().hex}", level)
        writer = (
            counts.repartition(self._buckets, "hash")
            .write.bucketBy(self._buckets, "hash")
            .sortBy("hash")
        )
        writer.saveAsTable(run.name, format="parquet", path=self._path(run))
        self._spark.sql(f"DROP TABLE {run.name}")
        return run

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run through a short-lived external table, since Spark gets bucketing metadata only from the catalog."""
        table_name = f"run_{uuid4().hex}"
        location = self._path(run).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({to_schema_ddl(_RUN_COLUMNS)}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _path(self, run: SortedRun) -> str:
        return f"{self._folder}/level-{run.level}/{run.name}"


def strip_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line whose normalized form appears in at least ``min_documents`` documents.

    The corpus is loaded into a new ``LineIndex`` in ``batches`` parts before any line is removed, so the
    result is independent of that number. Returns one row per input row with ``doc_id``, ``n_lines`` (before
    removal), ``n_dropped`` and ``text``, the remaining lines joined by newlines. Other columns are dropped.

    A null or empty text counts as one empty line, and blank lines are always kept. A line counts once per
    row, however often it repeats. Every row is treated as a document, even if its id is null or duplicated.
    """
    return _deduplicate_lines(docs, min_documents, batches, id_col, text_col).drop(
        "row"
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove common lines as ``strip_common_lines`` does, preserving all input columns.

    Documents reduced to only whitespace are dropped. Documents with no lines removed are unchanged.
    """
    stripped = _deduplicate_lines(docs, min_documents, batches, id_col, text_col)
    is_unchanged = col("n_dropped") == 0
    text = when(is_unchanged, col("row")[text_col]).otherwise(col("text"))
    retained = stripped.where(is_unchanged | col("text").rlike(r"[^\x20\x09-\x0D]"))
    return retained.select(replace_column("row", docs.columns, text_col, text))


def _deduplicate_lines(
    docs: DataFrame, min_documents: int, batches: int, id_col: str, text_col: str
) -> DataFrame:
    spark = prepare_session(docs.sparkSession)
    with ScratchSpace(spark) as scratch:
        lines = scratch.keep(_explode_lines(docs, id_col, text_col))
        index = LineIndex(spark, f"{scratch.path}/index", min_documents)
        for batch_id in range(batches):
            index.add_hashes(
                lines.where(pmod(xxhash64("key"), lit(batches)) == batch_id),
                str(batch_id),
            )
        return _without(docs, lines, index.common(), id_col, text_col)


def _document_key(id_col: str, text_col: str) -> Column:
    """Build an (id, text hash) join key, which separates texts that share an id and avoids skew from duplicate texts."""
    return struct(
        column(id_col).alias("id"), xxhash64(column(text_col)).alias("text_hash")
    ).alias("key")


def _explode_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        _document_key(id_col, text_col), inline(_distinct_line_hashes(text_col))
    )


def _distinct_line_hashes(text_col: str) -> Column:
    """Return the hash of each distinct normalized line in a text, with the line numbers where it occurs."""
    return apply_text_udf(
        _hash_lines, text_col, "array<struct<hash binary, numbers array<int>>>"
    )


def _hash_lines(texts: Ragged) -> pa.Array:
    hashes_per_doc = []
    for text in texts:
        numbers_by_line = defaultdict(list)
        for line_number, line in enumerate(text.tobytes().lower().split(b"\n")):
            numbers_by_line[line.strip()].append(line_number)
        numbers_by_line.pop(b"", None)
        hashes_per_doc.append(
            [
                (hashlib.sha256(key).digest()[:_HASH_BYTES], line_numbers)
                for key, line_numbers in numbers_by_line.items()
            ]
        )
    return pa.array(hashes_per_doc, _LINES_TYPE)


def _without(
    docs: DataFrame,
    lines: DataFrame,
    common_hashes: DataFrame,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Remove the lines in ``common_hashes``. Only line numbers are joined back, so exploded line text is never shuffled."""
    lines_to_drop = lookup_join(lines, common_hashes, "hash", "left_semi").groupBy(
        "key"
    )
    lines_to_drop = lines_to_drop.agg(flatten(collect_set("numbers")).alias("doomed"))
    lines_to_drop = materialize_for_join(
        lines_to_drop, ScratchSpace(docs.sparkSession), size("doomed") * 4 + 64
    )

    rows = lookup_join(
        docs.select(_document_key(id_col, text_col), struct("*").alias("row")),
        lines_to_drop,
        "key",
    )
    lines = split(coalesce(col("row")[text_col], lit("")), "\n")
    dropped_indices = coalesce("doomed", array())

    def join_remaining_lines(doc_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(doc_lines) - 1), dropped_indices
        )
        return array_join(transform(remaining_indices, lambda i: doc_lines[i]), "\n")

    return rows.select(
        col("key.id").alias("doc_id"),
        "row",
        size(lines).cast("long").alias("n_lines"),
        size(dropped_indices).cast("long").alias("n_dropped"),
        # Bind the array to a lambda argument so the text is split once rather than once per line.
        transform(array(lines), join_remaining_lines)[0].alias("text"),
    )
