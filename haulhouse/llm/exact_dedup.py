"""Exact deduplication using counting quotient filters.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space, and
each shard's filters are merged losslessly. A fingerprint with a count of one guarantees that its
text is unique. Only the remaining texts are shuffled and compared byte by byte, so a hash collision
costs time but never merges distinct texts. Duplicates are pre-aggregated before both shuffles (to one
counter, then to one row per task), so a heavily duplicated text does not cause skew.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from haulhouse.llm.quotient_filter import CountingQuotientFilter
from haulhouse.llm.ragged import Ragged, find_run_starts
from haulhouse.llm.runtime import (
    column,
    materialize_for_join,
    apply_text_udf,
    prepare_session,
    get_shuffle_partitions,
    to_struct_array,
)
from haulhouse.llm.words import ascii_lower
from haulhouse.operators.joins import lookup_join
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import observe_row_count

FINGERPRINT_BITS = 48

# Number of fingerprints a task buffers before flushing its filters; also the expected maximum for a merged filter.
_MAX_FILTER_ENTRIES = 1 << 21


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint_bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing and mark the row with the largest id as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the lowercased text. Other columns are dropped.

    A null text is treated as empty, and a null id sorts before all other ids. Duplicate rows are all
    counted, and exactly one row per group is ``kept`` even if several share the largest id.
    """
    scratch = ScratchSpace(prepare_session(docs.sparkSession))
    texts = _select_texts(docs, id_col, text_col)
    digests, candidate_ids = _find_duplicate_candidates(
        texts, fingerprint_bits, scratch
    )
    unique = lookup_join(digests, candidate_ids, "id", "left_anti").select(
        "id", col("id").alias("keep"), lit(1).cast("long").alias("group_size"), "digest"
    )

    candidates = lookup_join(texts, candidate_ids, "id", "left_semi").select(
        "id", _lowercase_text("text")
    )
    # The serial breaks ties between duplicate rows. Materialize it before use so it is stable across task retries.
    numbered = scratch.keep(
        candidates.withColumn("serial", monotonically_increasing_id())
    )
    survivor = F.max(struct("id", "serial")).alias("winner")
    groups = numbered.groupBy("lowered").agg(survivor, count("*").alias("group_size"))
    verified = lookup_join(numbered, groups, "lowered", "inner").selectExpr(
        "id",
        "winner.id AS keep",
        "group_size",
        "sha2(lowered, 256) AS digest",
        "serial = winner.serial AS kept",
    )

    return verified.unionByName(unique.withColumn("kept", lit(True))).selectExpr(
        "id.value AS doc_id",
        "keep.value AS keep_id",
        "group_size",
        "kept",
        "digest AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint_bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    texts = _select_texts(docs, id_col, text_col)
    _, candidate_ids = _find_duplicate_candidates(
        texts, fingerprint_bits, ScratchSpace(prepare_session(docs.sparkSession))
    )
    survivor = max_by("row", struct("id", xxhash64(to_json("row")))).alias("row")
    deduped = (
        lookup_join(texts, candidate_ids, "id", "left_semi")
        .groupBy(_lowercase_text("text"))
        .agg(survivor)
    )
    return (
        lookup_join(texts, candidate_ids, "id", "left_anti")
        .select("row")
        .union(deduped.select("row"))
        .select("row.*")
    )


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int, num_shards: int
) -> DataFrame:
    """Return the ``fingerprint`` values that occur more than once. All inputs must be below ``2 ** bits``."""

    def merge_filters(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            batch_filters = map(
                CountingQuotientFilter.from_bytes, batch["filter"].to_pylist()
            )
            merged = [CountingQuotientFilter.merge([*merged, *batch_filters])]
        values, counts = merged[0].items()
        yield pa.record_batch(
            {
                "fingerprint": (values[counts > 1] * num_shards + key[0].as_py()).view(
                    np.int64
                )
            }
        )

    filters = fingerprints.select("fingerprint").mapInArrow(
        partial(_build_partition_filters, bits, num_shards), "shard int, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(merge_filters, "fingerprint long")


def _select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id, text and full row. The id is wrapped in a struct to make joins on it null-safe."""
    return docs.select(
        struct(column(id_col).alias("value")).alias("id"),
        column(text_col).alias("text"),
        struct("*").alias("row"),
    )


def _lowercase_text(text_col: str) -> Column:
    return apply_text_udf(
        lambda texts: ascii_lower(texts).to_binary(), text_col, "binary"
    ).alias("lowered")


def _find_duplicate_candidates(
    texts: DataFrame, bits: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest and the distinct ids of rows whose fingerprint is not unique."""
    if not 1 <= bits <= 64:
        raise ValueError("fingerprint_bits must be from 1 to 64")
    hashed = apply_text_udf(
        partial(_compute_digests, bits), "text", "digest string, fingerprint long"
    )
    observed, observation = observe_row_count(
        texts.select("id", hashed.alias("hashed")).select("id", "hashed.*")
    )
    digests = scratch.keep(observed)
    num_shards = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(observation.get["rows"] / _MAX_FILTER_ENTRIES),
    )
    candidates = lookup_join(
        digests,
        find_duplicate_fingerprints(digests, bits, num_shards),
        "fingerprint",
        "left_semi",
    )
    return digests, materialize_for_join(
        candidates.select("id").distinct(), scratch, length(to_json("id")) + 32
    )


def _compute_digests(bits: int, texts: Ragged) -> pa.Array:
    digests = [hashlib.sha256(text).hexdigest() for text in ascii_lower(texts)]
    fingerprints = np.array(
        [int(digest[:16], 16) >> 64 - bits for digest in digests], np.uint64
    )
    return to_struct_array(
        digest=pa.array(digests, pa.string()), fingerprint=fingerprints.view(np.int64)
    )


def _build_partition_filters(
    bits: int, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        buffered_rows += batch.num_rows
        if buffered_rows >= _MAX_FILTER_ENTRIES:
            yield _build_shard_filters(np.concatenate(buffer), bits, num_shards)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _build_shard_filters(np.concatenate(buffer), bits, num_shards)


def _build_shard_filters(
    fingerprints: np.ndarray, bits: int, num_shards: int
) -> pa.RecordBatch:
    """Build one filter per shard. The shard is ``fingerprint % num_shards``, so filters store only the quotient."""
    quotients, shard_ids = np.divmod(fingerprints, np.uint64(num_shards))
    order = np.argsort(shard_ids)
    starts = find_run_starts(shard_ids[order])
    value_bits = max((((1 << bits) - 1) // num_shards).bit_length(), 1)
    filters = [
        CountingQuotientFilter.of(values, value_bits).to_bytes()
        for values in np.split(quotients[order], starts[1:])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]].astype(np.int32),
            "filter": pa.array(filters, pa.binary()),
        }
    )
