"""Test document chunking and sequence packing against the tokenizers library and brute-force subset sums."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulhouse.llm import packing, queries
from tests.helpers import assert_rows_equal, run_sql, table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, vocabulary_path


def expected_pieces(
    rows: list[tuple], capacity: int, tokenizer_name: str = queries.PACKING_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def validate_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that (sequence_id, offset, length) placements are contiguous and fit capacity; return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, *span in sorted(placements):
        sequences[sequence_id].append(span)
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity
    return len(sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_finds_largest_total_within_capacity(lengths, capacity):
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    solution = packing.solve_subset_sum(
        sorted(set(lengths)), Counter(lengths), capacity
    )
    assert sum(solution) == max(total for total in sums if total <= capacity)
    assert Counter(solution) <= Counter(lengths)


def test_bin_packing_outperforms_best_fit_decreasing():
    lengths = np.array([5, 4, 4, 3, 2, 2])
    assert (
        validate_and_count_sequences(
            list(zip(*packing.bin_pack_sequences(lengths, 10), lengths)), 10
        )
        == 2
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_chunks_edge_case_long_and_duplicate_documents_without_token_loss(spark, name):
    boundary_texts = [" a" * (size - 1) for size in (63, 64, 65, 128)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, prose(1, 20_000)]),
        (None, "no id"),
        (1, "again"),
        (1, "again"),
    ]
    assert_rows_equal(
        packing.chunk_documents(make_documents_df(spark, rows), name, capacity=64),
        expected_pieces(rows, 64, name),
    )


def test_packing_preserves_token_ids_and_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, prose(doc_id, doc_id % 40)) for doc_id in range(300)]
    )
    pieces_df = packing.chunk_documents(docs_df, queries.PACKING_TOKENIZER, capacity=64)
    packed_df = packing.pack_pieces(pieces_df, 64, shard_pieces=100)
    rows = packed_df.collect()
    assert_rows_equal(
        packing.pack_pieces(pieces_df.repartition(5), 64, shard_pieces=100), rows
    )

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 64
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_handles_invalid_piece_lengths_and_empty_input(spark):
    pieces_df = table(
        spark,
        "length int, offset string, row string",
        [(size, "x", "y") for size in (4, 4, 0, 9, None)],
    )
    expected = [
        (4, "y", 0, 0),
        (4, "y", 0, 4),
        *((size, "y", None, None) for size in (0, 9, None)),
    ]
    assert_rows_equal(packing.pack_pieces(pieces_df, capacity=8), expected)
    assert queries.build_packing_plan(make_documents_df(spark, [])).isEmpty()


def test_query_sequence_count_is_near_optimal(spark, sample):
    rows = queries.packed_sequences(spark, sample).collect()
    expected = expected_pieces(
        run_sql(sample, "SELECT doc_id, text FROM documents"), 2048
    )
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    lower_bound = math.ceil(sum(row.length for row in rows) / 2048)
    assert (
        validate_and_count_sequences(
            [(row.sequence_id, row.offset, row.length) for row in rows], 2048
        )
        <= lower_bound + 1
    )
