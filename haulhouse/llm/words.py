"""Vectorized word splitting, hashing and shingling over blocks of texts."""

import numpy as np

from haulhouse.llm.ragged import Ragged, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values. It is bijective, so it introduces no collisions."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - 9 < 5)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letter bytes (A-Z and a-z)."""
    return (data | 32) - 97 < 26


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII alphanumeric or part of a non-ASCII character."""
    return is_ascii_letter(data) | (data - 48 < 10) | (data >= 128)


def ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return Ragged(
        texts.values | (texts.values - 65 < 26).view(np.uint8) * 32, texts.offsets
    )


def find_spans(texts: Ragged, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of bytes selected by ``mask``, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    chunk_indices = concat_ranges(chunk_counts) + 1
    chunk_offsets = np.repeat(starts[long_spans], chunk_counts) + 8 * chunk_indices
    chunks = (
        uint64_view[chunk_offsets]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], chunk_counts) - chunk_offsets, 8)
        ]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(chunks) + chunk_indices.view(np.uint64) * GOLDEN_RATIO_64),
        np.cumsum(chunk_counts) - chunk_counts,
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def hash_words(texts: Ragged, word_mask: np.ndarray) -> Ragged:
    """Return each text's word hashes in order, where a word is a run of bytes selected by ``word_mask``."""
    starts, ends = find_spans(texts, word_mask)
    return texts.regroup(hash_spans(texts.values, starts, ends), starts)


def build_shingle_sets(texts: Ragged, shingle_size: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's shingles (n-grams of ``shingle_size`` lowercased words).

    A text with fewer words yields a single shingle of all its words; a text with no words yields none.
    """
    word_hashes = hash_words(ascii_lower(texts), ~is_ascii_whitespace(texts.values))
    word_counts = word_hashes.lengths
    # Zero-pad after each text so that short texts still fill one shingle.
    padded = np.zeros(
        len(word_hashes.values) + (len(texts) + 1) * (shingle_size - 1), np.uint64
    )
    padded[
        np.arange(len(word_hashes.values)) + word_hashes.owners() * (shingle_size - 1)
    ] = word_hashes.values
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= _MIX_MULTIPLIERS[0]
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    text_starts = word_hashes.offsets[:-1] + np.arange(len(texts)) * (shingle_size - 1)
    return deduplicate_within_rows(
        Ragged.of_lengths(
            mix64(
                rolling_hashes[
                    np.repeat(text_starts, shingle_counts)
                    + concat_ranges(shingle_counts)
                ]
            ),
            shingle_counts,
        )
    )[0]


def deduplicate_within_rows(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Sort each row in place, and return the deduplicated rows with the occurrence count of each distinct value."""
    for row in rows:
        row.sort()
    is_first_occurrence = rows.firsts()
    is_first_occurrence[1:] |= rows.values[1:] != rows.values[:-1]
    unique_indices = np.flatnonzero(is_first_occurrence)
    return rows.regroup(rows.values[unique_indices], unique_indices), np.diff(
        unique_indices, append=len(is_first_occurrence)
    )
