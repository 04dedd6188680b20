"""Pack tokenized documents into training sequences with the minimum bin slack heuristic.

Sequences are filled one at a time. A subset-sum table over the remaining piece lengths, stored as
a bitset, finds the fullest combination that fits, and those pieces are removed. As in Fleszar and
Hindi's variant (2002), each sequence is seeded with the longest remaining piece, so that short
pieces stay available to fill the gaps left by long ones.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from haulhouse.llm.ragged import Ragged, concat_ranges, find_run_starts
from haulhouse.llm.runtime import (
    column,
    prepare_session,
    prefetch_batches,
    get_shuffle_partitions,
    to_utf8_bytes,
)
from haulhouse.llm.tokens import (
    ENCODING_BLOCK_BYTES,
    TOKEN_ID_DTYPE,
    WordCache,
    read_vocabulary,
)
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import observe_row_count

SEQUENCE_TOKENS = 2048

# Target number of pieces packed together. Each shard produces at most one sequence that is less than half full.
PIECES_PER_SHARD = 20_000

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    separator_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Only a document's first piece can be shorter than
    ``capacity``. Special tokens that appear literally in a text are encoded as ordinary text.

    A null or empty text produces one piece containing only the separator. Rows with null or duplicate
    ids are processed like any other. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    # Safe to broadcast: the vocabulary does not grow with the corpus.
    tokenizer_bc = prepare_session(docs.sparkSession).sparkContext.broadcast(
        read_vocabulary(tokenizer_file)
    )
    texts_df = docs.select(
        column(id_col).alias("doc_id"), to_utf8_bytes(text_col).alias("text")
    )
    schema = f"doc_id {texts_df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(
        partial(_chunk_batches, tokenizer_bc, separator_id, capacity), schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and an ``offset`` within it.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, which are packed independently.
    Each shard therefore has the corpus's length distribution, and no source or long document causes skew.
    Pieces of equal length are ordered by hash, so the result is deterministic.

    Other columns are preserved, and the two new columns replace any of the same name. Duplicate rows
    are all placed. A piece whose ``length`` is null or not between 1 and ``capacity`` gets nulls.
    """
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    hashable_cols = [
        column(name)
        for name, dtype in pieces.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed_df = pieces.select(
        struct("*").alias("row"), "length", xxhash64(*hashable_cols).alias("draw")
    )
    observed_df, observation = observe_row_count(hashed_df)
    materialized_df = ScratchSpace(prepare_session(pieces.sparkSession)).keep(
        observed_df
    )
    num_shards = max(math.ceil(observation.get["rows"] / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        sequence_ids, offsets = bin_pack_sequences(shard["length"].to_numpy(), capacity)
        shard_id = shard["shard"][0].as_py()
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": sequence_ids * num_shards + shard_id,
                "offset": offsets,
            }
        )

    has_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    schema = (
        StructType([materialized_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded_df = materialized_df.where(has_valid_length).withColumn(
        "shard", pmod("draw", lit(num_shards))
    )
    num_partitions = min(num_shards, get_shuffle_partitions(pieces.sparkSession))
    packed_df = (
        sharded_df.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return packed_df.unionByName(
        materialized_df.where(~has_valid_length).select("row"), allowMissingColumns=True
    ).select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the ordered ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def bin_pack_sequences(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the given lengths and return each piece's sequence index and offset."""
    plan = Ragged.of_lists(
        _iter_sequence_lengths(Counter(lengths.tolist()), capacity), "int64"
    )
    starts = np.cumsum(plan.values) - plan.values
    sequence_ids = plan.owners()
    offsets = starts - starts[find_run_starts(sequence_ids)][sequence_ids]
    plan_indices = np.empty(len(lengths), np.int64)
    plan_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        plan.values, kind="stable"
    )
    return sequence_ids[plan_indices], offsets[plan_indices]


def _iter_sequence_lengths(
    length_counts: Counter, capacity: int
) -> Iterator[list[int]]:
    available_lengths = sorted(length_counts)

    def consume_length(length: int) -> int:
        length_counts[length] -= 1
        if not length_counts[length]:
            del available_lengths[bisect_right(available_lengths, length) - 1]
        return length

    while available_lengths:
        longest = consume_length(available_lengths[-1])
        yield [
            longest,
            *map(
                consume_length,
                solve_subset_sum(available_lengths, length_counts, capacity - longest),
            ),
        ]


def solve_subset_sum(
    available_lengths: list[int], length_counts: Counter, target: int
) -> list[int]:
    """Return the available lengths whose sum is closest to ``target`` without exceeding it.

    Bit s of the bitset is set if a subset of the pieces tried so far sums to s. Pieces are tried in
    descending length, so ties go to the subset whose shortest piece is longest.
    """
    mask = (2 << target) - 1
    reachable_sums, steps = 1, []
    for index in range(bisect_right(available_lengths, target) - 1, -1, -1):
        length = available_lengths[index]
        for _ in range(min(length_counts[length], target // length)):
            steps.append((length, reachable_sums))
            reachable_sums = (reachable_sums | reachable_sums << length) & mask
        if reachable_sums >> target:
            break

    total = reachable_sums.bit_length() - 1
    selected = []
    for length, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _chunk_batches(
    tokenizer_bc: Broadcast,
    separator_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = _load_encoder(tokenizer_bc.value)
    for batch in prefetch_batches(batches):
        for row_slice, texts in Ragged.of_binary(batch["text"]).blocks(
            ENCODING_BLOCK_BYTES
        ):
            ids = encode(texts)
            token_counts = ids.lengths + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
            piece_indices = concat_ranges(piece_counts)
            ends = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            piece_tokens = Ragged.of_lengths(
                np.insert(ids.values, ids.offsets[1:], separator_id), ends - starts
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": piece_tokens.to_binary().cast(pa.binary()),
                }
            )


@lru_cache(maxsize=2)
def _load_encoder(tokenizer_json: bytes):
    """Build the encoder once per worker process. Per-word caching is only valid for a plain byte-level tokenizer."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode_texts(texts: list[bytes]) -> Ragged:
        encodings = (
            tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
            for text in texts
        )
        return Ragged.of_lists((encoding.ids for encoding in encodings), TOKEN_ID_DTYPE)

    pre_tokenizer = tokenizer.pre_tokenizer
    splits_at_words = (
        tokenizer.normalizer is None
        and getattr(pre_tokenizer, "use_regex", False)
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if splits_at_words:
        return WordCache(encode_texts).encode
    return lambda texts: encode_texts(texts.to_binary().to_pylist())
