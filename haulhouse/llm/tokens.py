"""Pre-tokenization and word-level caching, so that a byte-level tokenizer encodes each distinct word only once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from haulhouse.llm.ragged import Ragged
from haulhouse.llm.words import is_ascii_letter, is_ascii_whitespace

# Token ids are serialized in binary columns as little-endian uint32 values.
TOKEN_ID_DTYPE = "<u4"

# The pre-tokenization regex that common byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cached words are rehashed for every block; this block size amortizes that cost.
ENCODING_BLOCK_BYTES = 4 << 20
_WORD_BATCH_SIZE = 20_000

# Lookup table marking the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MAY_PRECEDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, resolving a bare file name against the ``TOKENIZER_DIR`` environment variable."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()


def find_word_starts(texts: Ragged) -> np.ndarray:
    """Return the byte offsets where ``SPLIT_PATTERN`` starts a match regardless of context.

    These are whitespace following non-whitespace, and an ASCII non-letter following an ASCII
    letter. The spans between them can be encoded independently.
    """
    data = texts.values
    is_space = is_ascii_whitespace(data)
    is_letter = is_ascii_letter(data)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_space[1:] & ~is_space[:-1] | is_letter[:-1] & ~is_letter[
        1:
    ] & (data[1:] < 128)
    penultimate_offsets = np.flatnonzero(is_boundary[2:] & (data[1:-1] >= 128))
    is_boundary[
        penultimate_offsets[_MAY_PRECEDE_SPACE[data[penultimate_offsets]]] + 2
    ] = False
    return np.flatnonzero(is_boundary | texts.firsts())


class WordCache:
    """Encodes texts, calling ``encode_words`` only on cache misses.

    Caches up to ``max_bytes`` of words in first-seen order, which captures the frequent ones.
    """

    def __init__(
        self, encode_words: Callable[[list[bytes]], Ragged], max_bytes: int = 6 << 20
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        token_ids = self._encode(texts)
        # Arrow would otherwise retain its hash table memory, and the worker may live as long as the application.
        pa.default_memory_pool().release_unused()
        return token_ids

    def _encode(self, texts: Ragged) -> Ragged:
        starts = find_word_starts(texts)
        num_cached = len(self._words)
        words = Ragged(texts.values, np.append(starts, len(texts.values))).to_binary()
        # Dictionary encoding orders values by first occurrence, so the cached words come first.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        uncached_batches = (
            distinct_words.slice(offset, _WORD_BATCH_SIZE)
            for offset in range(num_cached, len(distinct_words), _WORD_BATCH_SIZE)
        )
        token_ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode_words(batch.to_pylist()).to_binary()
                    for batch in uncached_batches
                ),
            ]
        )

        num_to_cache = int(
            np.searchsorted(
                Ragged.of_binary(distinct_words).offsets[1:], self._max_bytes, "right"
            )
        )
        self._words, self._ids = distinct_words[:num_to_cache], token_ids[:num_to_cache]

        ids_by_word = Ragged.of_binary(
            token_ids.take(dict_encoded.indices[num_cached:]), TOKEN_ID_DTYPE
        )
        return Ragged(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(starts, texts.offsets)],
        )
