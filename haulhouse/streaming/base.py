"""Shared streaming components: a base job with file sources and an idempotent append-only table."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from haulhouse.model.feeds import Feed
from haulhouse.operators.summaries import add_label_columns
from haulhouse.session import configure_session
from haulhouse.sources.files import StoragePath
from haulhouse.sources.landing import (
    FILE_NAME_SQL,
    SOURCE_FILENAME,
    CsvDialect,
    LandedFile,
    read_files,
)
from haulhouse.sources.tables import (
    LOAD_DATE,
    observe_row_count,
    empty_table,
    to_schema_ddl,
    union_all,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class StreamJob(ABC):
    """A streaming job that keeps its state in its table, so it needs no watermark and never drops late data.

    The checkpoint is stored in the job's directory because the table tracks micro-batches by
    number and must never be used with a different checkpoint.
    """

    feeds: tuple[Feed, ...]

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = configure_session(spark)
        self.folder = job_dir
        self.checkpoint = f"{job_dir}/checkpoint"

    def writer(
        self,
        input_dir: str,
        max_files: int | None = None,
        csv: CsvDialect | None = None,
    ) -> DataStreamWriter:
        """Build a stream writer over ``<input_dir>/<feed>``. The caller sets a trigger and starts or restarts it.

        Parquet files must contain the feed's columns and ``load_date``. CSV files are read as strings, like
        landed files, and take their load date from a ``load_date=`` directory or else the current UTC date.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            feed_dfs = [
                batch_df.where(col("feed") == feed.name).drop("feed")
                for feed in self.feeds
            ]
            if csv:
                feed_dfs = [
                    self._records(feed, paths_df, csv)
                    for feed, paths_df in zip(self.feeds, feed_dfs)
                ]
            self.process(self._combine(*feed_dfs), batch_id + 1)

        streams = (
            self._inbox(feed, f"{input_dir}/{feed.name}", max_files, bool(csv))
            for feed in self.feeds
        )
        return (
            union_all(streams)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint)
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def process(self, raw_df: DataFrame, load: int) -> None:
        """Process one micro-batch. A failed batch is retried with the same ``load`` number."""

    def _combine(self, *raw_dfs: DataFrame) -> DataFrame:
        """Combine the raw DataFrames of ``feeds`` into the input for ``process``."""
        return union_all(raw_dfs)

    def _inbox(
        self, feed: Feed, feed_dir: str, max_files: int | None, csv: bool
    ) -> DataFrame:
        """Return a streaming DataFrame of rows for Parquet input, or of file paths for CSV input."""
        # By default, Spark ignores files more than a week older than the newest one.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if csv:
            stream_df = reader.load(
                feed_dir, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.csv"
            ).select("path")
        else:
            stream_df = reader.schema(
                to_schema_ddl({**feed.raw_columns, LOAD_DATE: "date"})
            ).parquet(feed_dir)
            stream_df = stream_df.selectExpr(
                "*", f"{FILE_NAME_SQL} AS {SOURCE_FILENAME}"
            )
        return add_label_columns(stream_df, feed=feed.name)

    def _records(
        self, feed: Feed, paths_df: DataFrame, dialect: CsvDialect
    ) -> DataFrame:
        files = [
            LandedFile.at(path, datetime.now(UTC).date())
            for (path,) in paths_df.collect()
        ]
        return read_files(
            self.spark, files, dialect, dict.fromkeys(feed.raw_columns, "string")
        )


class MicroBatchTable:
    """An append-only table with one partition per micro-batch. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)

    def append(self, df: DataFrame, load: int) -> int:
        """Write a micro-batch and return its row count."""
        df, observation = observe_row_count(
            df.select(*(col(name).cast(dtype) for name, dtype in self.columns.items()))
        )
        df.write.mode("overwrite").parquet(f"{self.path}/increment={load}")
        return observation.get["rows"]

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        if not StoragePath(self.spark, self.path).exists():
            return empty_table(self.spark, self.columns)
        return (
            self.spark.read.schema(to_schema_ddl(self.columns))
            .parquet(self.path)
            .drop("increment")
        )
