"""Spark utilities for the text operators: shipping code to executors, Arrow batching and size-aware broadcast joins."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from queue import SimpleQueue
from threading import Semaphore, Thread
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit

from haulhouse.functions.text import quoted
from haulhouse.llm.ragged import Ragged
from haulhouse.session import configure_session
from haulhouse.sources.files import StoragePath
from haulhouse.sources.scratch import ScratchSpace, new_folder
from haulhouse.sources.tables import observe_row_count

# Applied unless already set by the cluster or the caller. Texts are long, so batches are limited by size.
DEFAULT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# Bytes of text a task processes at once, small enough for its temporary arrays to stay in the CPU cache.
BLOCK_BYTES = 1 << 19

MAX_BROADCAST_BYTES = 16 << 20

T = TypeVar("T")

_PACKAGE_NAME = __name__.partition(".")[0]
_prepared_contexts: WeakSet = WeakSet()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure the session and ship this package to the executors once per SparkContext."""
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if spark.sparkContext not in _prepared_contexts:
        archive = StoragePath(spark, f"{new_folder(spark, _PACKAGE_NAME)}.zip")
        archive.write_bytes(_zip_sources())
        spark.sparkContext.addPyFile(archive.qualified_path())
        _prepared_contexts.add(spark.sparkContext)
    return configure_session(spark)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files(_PACKAGE_NAME), _PACKAGE_NAME):
            archive.writestr(name, source)
    return buffer.getvalue()


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return col(quoted(name))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (column(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def apply_text_udf(
    func: Callable[[Ragged], pa.Array],
    text: Column | str,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to one block of texts at a time, producing one value per text."""
    prepare_session(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for _, block in Ragged.of_binary(texts).blocks(block_bytes)]
        )

    def process_with_prefetch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(process_batch, prefetch_batches(batches))

    # Binary results are about as large as the input texts, so prefetch to avoid a deadlock (see prefetch_batches).
    return arrow_udf(
        process_with_prefetch if return_type == "binary" else process_batch, return_type
    )(to_utf8_bytes(text))


def prefetch_batches(batches: Iterator[T], patience: float = 3.0) -> Iterator[T]:
    """Yield a task's input batches, prefetching another in the background whenever the consumer stalls.

    A worker that writes a large result while its input socket buffer is overfull can deadlock: Linux
    drops the JVM's ACKs until the worker reads again. The timeout starts at ``patience`` seconds and
    doubles with each queued batch, so few batches are ever buffered.
    """
    batch_queue = SimpleQueue()
    fetch_signal = Semaphore(0)

    def fetch_batches() -> None:
        try:
            for batch in batches:
                batch_queue.put(batch)
                fetch_signal.acquire(timeout=patience * 2 ** (batch_queue.qsize() - 1))
            batch_queue.put(None)
        except Exception as error:
            batch_queue.put(error)

    Thread(target=fetch_batches, daemon=True).start()
    while (batch := batch_queue.get()) is not None:
        if isinstance(batch, Exception):
            raise batch
        yield batch
        if batch_queue.empty():
            fetch_signal.release()


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user is expected to tune to the data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_for_join(
    rows: DataFrame, scratch: ScratchSpace, row_bytes: Column | int
) -> DataFrame:
    """Materialize a table that will be joined to the documents, measuring its size in the same pass.

    A table of up to ``MAX_BROADCAST_BYTES`` is broadcast to avoid shuffling the texts. A larger one
    falls back to a shuffle join, with the same result.
    """
    observed_df, observation = observe_row_count(
        rows, coalesce(F.sum(lit(row_bytes)), lit(0)).alias("bytes")
    )
    materialized_df = scratch.keep(observed_df)
    return (
        broadcast(materialized_df)
        if observation.get["bytes"] <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def replace_column(
    row: str, field_names: list[str], name: str, value: Column
) -> list[Column]:
    """Expand ``field_names`` of the struct ``row`` into columns, replacing the field ``name`` with ``value``.

    Operators wrap the caller's row in a struct so that its column names cannot collide with internal ones.
    """
    return [
        (value if field == name else col(row)[field]).alias(field)
        for field in field_names
    ]
