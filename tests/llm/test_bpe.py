"""Test byte-level BPE against tiktoken and a brute-force merge implementation."""

import base64
import hashlib
from itertools import pairwise

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from haulhouse.llm import queries
from haulhouse.llm.bpe import BytePairCodec, Vocabulary
from haulhouse.llm.ragged import Ragged
from haulhouse.llm.tokens import SPLIT_PATTERN, WordCache
from tests.helpers import assert_rows_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents_df,
    prose,
    vocabulary_path,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    "as'tre1٣ \t\n\r\x1c\x85\xa0\u1680\u2003\u205f\u3000.é語🚚\u0301", max_size=24
)


@pytest.fixture(scope="module")
def ranks_file() -> bytes:
    return vocabulary_path(queries.MULTILINGUAL_RANKS).read_bytes()


@pytest.fixture(scope="module")
def vocabulary(ranks_file) -> Vocabulary:
    return Vocabulary(ranks_file)


@pytest.fixture(scope="module")
def expected_ids(ranks_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, database=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(max_codepoint=0x52F), max_size=24),
        max_size=60,
    )
)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    assert [ids.tolist() for ids in vocabulary.encode(make_text_batch(texts))] == list(
        map(expected_ids, texts)
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.binary(max_size=30), max_size=9))
def test_arbitrary_bytes_round_trip(vocabulary, texts):
    assert (
        vocabulary.decode(vocabulary.encode(make_text_batch(texts)).to_binary())
        .to_binary()
        .to_pylist()
        == texts
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=16)),
)
def test_single_and_batch_merge_pick_leftmost_lowest_rank_pair(merged_tokens, pieces):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    vocabulary = Vocabulary(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )

    def brute_force_merge(piece: str) -> list[int]:
        parts = [char.encode() for char in piece]
        while candidates := [
            (tokens.index(a + b), i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in tokens
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return list(map(tokens.index, parts))

    expected = list(map(brute_force_merge, pieces))
    assert list(map(vocabulary.merge_one, make_text_batch(pieces))) == expected
    assert [
        ids.tolist() for ids in vocabulary.merge_many(make_text_batch(pieces), depth=4)
    ] == expected


def test_full_cache_does_not_change_results():
    cache = WordCache(lambda words: Ragged.of_lists(words, "<u4"), max_bytes=40)
    for seed in range(5):
        text = prose(seed, 60).encode()
        assert cache.encode(make_text_batch([text])).values.tolist() == list(text)


def test_decode_raises_on_unknown_token_id(vocabulary):
    with pytest.raises((ValueError, IndexError)):
        vocabulary.decode(Ragged.of_lists([[60_000]], "<u4").to_binary())


def test_edge_case_long_and_duplicate_rows_round_trip(spark, expected_ids):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, prose(1, 20_000).replace(" ", ""), prose(2, 100_000)]
        ),
        (None, "x"),
        (None, "x"),
    ]
    codec = BytePairCodec(spark, str(vocabulary_path(queries.MULTILINGUAL_RANKS)))
    encoded_df = make_documents_df(spark, rows).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, np.array(expected_ids(text), "<u4").tobytes(), text.encode())
        for doc_id, text in texts
    ]
    assert_rows_equal(encoded_df.withColumn("decoded", codec.decode("ids")), expected)
    assert make_documents_df(spark, []).select(codec.encode("text")).isEmpty()


def test_query_matches_tiktoken(spark, sample, expected_ids):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*document)
        for document in run_sql(
            sample, "SELECT doc_id, coalesce(text, '') FROM documents"
        )
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample), expected)
