"""Document fingerprinting using locally consistent parsing.

A text's bytes are split into short phrases and each phrase is hashed. The hashes are then split and
hashed recursively until one remains. Deterministic coin tossing (Cole and Vishkin, 1986) picks each
boundary from only a few neighbouring symbols. A passage is therefore parsed the same way at any offset,
except near its ends, and texts that share it also share the hashes of its inner phrases.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    substring_index,
    when,
)

from haulhouse.llm.ragged import Ragged
from haulhouse.llm.runtime import column, apply_text_udf, to_struct_array
from haulhouse.llm.words import deduplicate_within_rows, hash_spans

# Shorter phrases are often shared by unrelated texts in the same language.
MIN_PHRASE_BYTES = 16

# Four rounds reduce 64-bit hashes to 128, 14, 8 and finally 6 distinct labels.
_COIN_TOSS_ROUNDS = 4


@dataclass(frozen=True)
class Phrases:
    """Phrases in a block of texts: text index (``owners``), level, byte range in the block and hash (``names``)."""

    owners: np.ndarray
    levels: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray


def fingerprint(text: Column | str, sketch_size: int | None = None) -> Column:
    """Compute a text's hex fingerprint: its root phrase hash, a colon, and a sketch of its phrases.

    The sketch holds the 32-bit hashes of all phrases spanning at least ``MIN_PHRASE_BYTES`` or an eighth
    of the text, so it grows with the text. Set ``sketch_size`` to keep only that many of the smallest hashes.
    The result depends only on the text and needs no shuffle, so identical texts and duplicate rows get
    identical fingerprints. A null text is treated as empty and has an empty sketch.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, sketch_size), text, "binary"
    ).cast("string")


def estimate_jaccard_similarity(
    left: Column | str, right: Column | str, sketch_size: int | None = None
) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' phrase hashes; null if either is null.

    Identical fingerprints return 1, including those of empty texts. If the fingerprints were built with a
    ``sketch_size``, pass the same value here; the standard error is then at most ``0.5 / sqrt(sketch_size)``.
    """
    left, right = (
        column(side) if isinstance(side, str) else side for side in (left, right)
    )
    sketches = [
        regexp_extract_all(substring_index(side, ":", -1), lit(".{8}"), 0)
        for side in (left, right)
    ]
    union = array_union(*sketches)
    intersection = array_intersect(*sketches)
    if sketch_size is not None:
        union = F.slice(sort_array(union), 1, sketch_size)
        intersection = array_intersect(union, intersection)
    return when(left == right, 1.0).when(
        left != right, size(intersection) / greatest(size(union), lit(1))
    )


def fingerprint_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return only ``doc_id`` and ``fingerprint`` for each row, including rows with null or duplicate ids."""
    return docs.select(
        column(id_col).alias("doc_id"), fingerprint(text_col).alias("fingerprint")
    )


def compute_phrase_signatures(
    docs: DataFrame, min_bytes: int = 64, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per phrase of at least ``min_bytes``: ``doc_id``, ``level``, ``start``, ``end`` and ``name``.

    ``start`` and ``end`` are byte offsets. ``name`` is the phrase hash; matching hashes identify identical
    passages at any offset. Texts that are null, empty or shorter than ``min_bytes`` produce no rows.
    """
    result_type = "array<struct<level int, start long, end long, name long>>"
    phrases = apply_text_udf(
        partial(_compute_signatures, min_bytes), text_col, result_type
    )
    return docs.select(column(id_col).alias("doc_id"), inline(phrases))


def parse_phrases(texts: Ragged, min_bytes: np.ndarray) -> Phrases:
    """Return the phrases that meet their text's ``min_bytes``, ordered by text, level and position."""
    level_results = []
    for level, (hashes, starts, ends) in enumerate(_iter_phrase_levels(texts), start=1):
        selected = np.flatnonzero(ends - starts >= np.repeat(min_bytes, hashes.lengths))
        text_indices = np.searchsorted(hashes.offsets, selected, "right") - 1
        level_results.append(
            (
                text_indices,
                np.full(len(selected), level),
                starts[selected],
                ends[selected],
                hashes.values[selected],
            )
        )
    fields = list(map(np.concatenate, zip(*level_results)))
    order = np.argsort(fields[0], kind="stable")
    return Phrases(*(field[order] for field in fields))


def find_phrase_starts(symbols: Ragged) -> np.ndarray:
    """Return phrase start offsets: each row start, and each run of equal symbols whose label is a local minimum.

    Adjacent runs have different labels out of six possible values, so a phrase spans two to eleven runs.
    """
    is_row_start = symbols.firsts()
    is_run_start = is_row_start.copy()
    is_run_start[1:] |= symbols.values[1:] != symbols.values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    labels = symbols.values[run_starts]
    is_row_start = is_row_start[run_starts]
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _coin_toss_relabel(labels, is_row_start)

    is_boundary = is_row_start.copy()
    is_boundary[1:-1] |= (
        (labels[1:-1] < labels[:-2])
        & (labels[1:-1] < labels[2:])
        & ~is_row_start[:-2]
        & ~is_row_start[2:]
    )
    return run_starts[np.flatnonzero(is_boundary)]


def _coin_toss_relabel(labels: np.ndarray, is_row_start: np.ndarray) -> np.ndarray:
    """Relabel each symbol with the index and value of the lowest bit that differs from its left neighbour."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[is_row_start] = 1
    lowest_bit = diff_bits & -diff_bits
    return np.bitwise_count(lowest_bit - 1) * 2 + (labels & lowest_bit != 0)


def _iter_phrase_levels(
    texts: Ragged,
) -> Iterator[tuple[Ragged, np.ndarray, np.ndarray]]:
    """Yield phrase hashes and byte ranges for each level. A text drops out once it is reduced to one hash."""
    symbols = texts
    starts = np.arange(len(texts.values))
    ends = starts + 1
    while True:
        bounds = np.append(find_phrase_starts(symbols), len(symbols.values))
        byte_bounds = bounds * symbols.values.itemsize
        hashes = symbols.regroup(
            hash_spans(
                symbols.values.view(np.uint8), byte_bounds[:-1], byte_bounds[1:]
            ),
            bounds[:-1],
        )
        starts = starts[bounds[:-1]]
        ends = ends[bounds[1:] - 1]
        yield hashes, starts, ends

        is_active = hashes.lengths > 1
        if not is_active.any():
            return
        phrase_mask = np.repeat(is_active, hashes.lengths)
        symbols = Ragged.of_lengths(
            hashes.values[phrase_mask], hashes.lengths * is_active
        )
        starts = starts[phrase_mask]
        ends = ends[phrase_mask]


def _compute_fingerprints(sketch_size: int | None, texts: Ragged) -> pa.Array:
    phrases = parse_phrases(texts, np.minimum(texts.lengths // 8, MIN_PHRASE_BYTES))
    hashes = Ragged.of_lengths(
        phrases.names, np.bincount(phrases.owners, minlength=len(texts))
    )
    root_hashes = [int(row[-1]) if len(row) else 0 for row in hashes]
    sketches, _ = deduplicate_within_rows(
        Ragged((hashes.values >> 32).astype(np.uint32), hashes.offsets)
    )
    hex_sketches = (
        sketch[:sketch_size].astype(">u4").tobytes().hex() for sketch in sketches
    )
    return pa.array(
        [f"{root:016x}:{sketch}" for root, sketch in zip(root_hashes, hex_sketches)],
        pa.binary(),
    )


def _compute_signatures(min_bytes: int, texts: Ragged) -> pa.Array:
    phrases = parse_phrases(texts, np.full(len(texts), min_bytes))
    text_offsets = texts.offsets[phrases.owners]
    entries = to_struct_array(
        level=phrases.levels.astype(np.int32),
        start=phrases.starts - text_offsets,
        end=phrases.ends - text_offsets,
        name=phrases.names.view(np.int64),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(phrases.owners, np.arange(len(texts) + 1)), entries
    )
