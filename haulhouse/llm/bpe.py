"""Byte-level BPE encoding and decoding using merge ranks.

Each piece is merged with a segment tree over its byte positions. Every active position stores the
rank of the pair starting there. Rank and position are packed into one integer, so the root is the
leftmost lowest-ranked pair. A merge updates three leaves: the merged position, its removed right
neighbour and its active left neighbour. A piece of n bytes therefore takes O(n log n) in the worst case.
"""

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from haulhouse.llm.ragged import Ragged
from haulhouse.llm.runtime import apply_text_udf
from haulhouse.llm.tokens import (
    ENCODING_BLOCK_BYTES,
    TOKEN_ID_DTYPE,
    SPLIT_PATTERN,
    WordCache,
    read_vocabulary,
)

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR_SENTINEL = 1 << 62

# Vectorization pays off with at least this many trees of equal depth; smaller batches are merged one at a time.
_MIN_TREES = 32
_MAX_LEAVES = 1 << 17


class BytePairCodec:
    """Column expressions that encode text to token ids and decode token ids to bytes.

    ``ranks_file`` has one line per token: its base64-encoded bytes and its rank, which is also its id.
    There are no special tokens. Ids are packed into a binary value as little-endian unsigned 32-bit integers.

    Each row is encoded in full and independently, without a shuffle. Null is treated as empty and
    produces no ids, duplicate rows produce duplicate results, and other columns are ignored.
    """

    def __init__(self, spark: SparkSession, ranks_file: str):
        # Safe to broadcast: the vocabulary size does not depend on the corpus size.
        self._ranks = spark.sparkContext.broadcast(read_vocabulary(ranks_file))

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids. Invalid UTF-8 bytes are treated like punctuation, so they round-trip."""
        ranks = self._ranks
        return apply_text_udf(
            lambda texts: _load_vocabulary(ranks.value).encode(texts).to_binary(),
            text,
            "binary",
            ENCODING_BLOCK_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id raises an error."""
        ranks = self._ranks
        return apply_text_udf(
            lambda packed: _load_vocabulary(ranks.value)
            .decode(packed.to_binary())
            .to_binary(),
            ids,
            "binary",
        )


class Vocabulary:
    """The tokens and merge rules parsed from a ranks file."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = {
            ranks[token[:split]] << _POSITION_BITS
            | ranks[token[split:]]: rank << _POSITION_BITS
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._pair_ranks = np.array([*self._merges.values(), _NO_PAIR_SENTINEL])
        self._split = regex.compile(SPLIT_PATTERN).findall
        self.encode = WordCache(self._encode_words).encode

    def decode(self, packed_ids: pa.Array) -> Ragged:
        """Decode each binary value of packed token ids to bytes."""
        ids = Ragged.of_binary(packed_ids, TOKEN_ID_DTYPE)
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        token_bytes = Ragged.of_binary(tokens)
        return Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])

    def _encode_words(self, words: list[bytes]) -> Ragged:
        matches = [self._split(word.decode(errors="surrogateescape")) for word in words]
        pieces = [
            piece.encode(errors="surrogateescape")
            for word_pieces in matches
            for piece in word_pieces
        ]
        ids = self._encode_pieces(pa.array(pieces, pa.large_binary()))
        return Ragged(ids.values, ids.offsets[np.cumsum([0, *map(len, matches)])])

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Look up pieces that are already tokens, even if no merges produce them, and apply BPE to the rest."""
        token_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        matched_rows = np.flatnonzero(token_ids >= 0)
        parts = [
            (
                matched_rows,
                Ragged(token_ids[matched_rows], np.arange(len(matched_rows) + 1)),
            )
        ]
        parts += self._merge_by_width(
            Ragged.of_binary(pieces), np.flatnonzero(token_ids < 0)
        )
        merged = Ragged.of_lengths(
            np.concatenate([ids.values.astype(TOKEN_ID_DTYPE) for _, ids in parts]),
            np.concatenate([ids.lengths for _, ids in parts]),
        )
        return merged.take(np.argsort(np.concatenate([rows for rows, _ in parts])))

    def _merge_by_width(
        self, pieces: Ragged, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Ragged]]:
        depths = np.ceil(np.log2(pieces.lengths[indices])).astype(int)
        for depth in np.unique(depths).tolist():
            bucket = indices[depths == depth]
            batch_size = max(_MAX_LEAVES >> depth, 1)
            for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                if len(rows) >= _MIN_TREES:
                    yield rows, self.merge_many(pieces.take(rows), depth)
                else:
                    yield rows, Ragged.of_lists(
                        map(self.merge_one, pieces.take(rows)), TOKEN_ID_DTYPE
                    )

    def merge_one(self, piece: np.ndarray) -> list[int]:
        """Apply BPE merges to a single piece until no mergeable pair remains."""
        size = len(piece)
        # The trailing sentinel never forms a pair. As index -1, it also precedes the first entry.
        ids = [*self._byte_ids[piece].tolist(), -1]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def compute_leaf(pos: int) -> int:
            return (
                self._merges.get(
                    ids[pos] << _POSITION_BITS | ids[next_pos[pos]], _NO_PAIR_SENTINEL
                )
                | pos
            )

        tree = [_NO_PAIR_SENTINEL] * size + list(map(compute_leaf, range(size)))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while size and tree[1] < _NO_PAIR_SENTINEL:
            pos = tree[1] & _POSITION_MASK
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = tree[1] >> _POSITION_BITS, -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (right_pos, pos, max(prev_pos[pos], 0)):
                node = size + changed_pos
                min_value = compute_leaf(changed_pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    min_value = min(min_value, tree[node ^ 1])
                    node >>= 1
        return [token for token in ids if token >= 0]

    def merge_many(self, pieces: Ragged, depth: int) -> Ragged:
        """Vectorized ``merge_one`` for pieces of at most ``2 ** depth`` bytes, with one merge per tree per step."""
        size = 1 << depth
        positions = np.arange(size + 1)
        ids = np.full((len(pieces), size + 1), -1)
        ids[positions < pieces.lengths[:, None]] = self._byte_ids[pieces.values]
        prev_pos = np.tile(positions - 1, (len(pieces), 1))
        next_pos = np.tile(positions + 1, (len(pieces), 1))

        def compute_leaves(rows: np.ndarray, pos: np.ndarray) -> np.ndarray:
            pairs = ids[rows, pos] << _POSITION_BITS | ids[rows, next_pos[rows, pos]]
            return (
                self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
                    pairs.shape
                )
                | pos
            )

        rows = np.arange(len(pieces))
        trees = np.empty((len(pieces), 2 * size), np.int64)
        trees[:, size:] = compute_leaves(rows[:, None], positions[:-1])
        for level_start in (1 << level for level in reversed(range(depth))):
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes = trees.ravel()
        while len(rows := rows[trees[rows, 1] < _NO_PAIR_SENTINEL]):
            pos = trees[rows, 1] & _POSITION_MASK
            right_pos = next_pos[rows, pos]
            ids[rows, pos], ids[rows, right_pos] = trees[rows, 1] >> _POSITION_BITS, -1
            next_pos[rows, pos] = next_pos[rows, right_pos]
            prev_pos[rows, next_pos[rows, pos]] = pos
            changed_pos = np.stack([right_pos, pos, np.maximum(prev_pos[rows, pos], 0)])
            tree_offset = rows * 2 * size
            node = size + changed_pos
            nodes[tree_offset + node] = compute_leaves(rows, changed_pos)
            for _ in range(depth):
                min_value = np.minimum(
                    nodes[tree_offset + node], nodes[tree_offset + (node ^ 1)]
                )
                node >>= 1
                nodes[tree_offset + node] = min_value
        return Ragged.of_lengths(ids[ids >= 0], (ids >= 0).sum(axis=1))


@lru_cache(maxsize=2)
def _load_vocabulary(ranks_file: bytes) -> Vocabulary:
    """Build the vocabulary once per worker process, so its word cache is also reused across tasks."""
    return Vocabulary(ranks_file)
