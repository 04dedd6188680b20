"""Tests for ragged arrays, word hashes and shingles against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from haulhouse.llm.ragged import Ragged
from haulhouse.llm.sampling import balanced_sample, count_class_sizes
from haulhouse.llm.words import hash_spans, build_shingle_sets
from tests.llm.corpus import make_text_batch

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\0 \t\n\x0b\x1c\xa0", max_size=30), max_size=8
)


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(0, 3), st.integers(1, 40))
def test_blocks_of_sliced_column_contain_each_text_once(texts, offset, block_size):
    ragged = Ragged.of_binary(pa.array(texts, pa.string())[offset:])
    actual = [
        text.tobytes().decode()
        for _, block in ragged.blocks(block_size)
        for text in block
    ]
    assert actual == [text or "" for text in texts[offset:]]


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\0", max_size=20).map(lambda text: text * 2), max_size=40))
def test_span_hashes_match_only_for_equal_spans(texts):
    batch = make_text_batch(texts)
    hashes = hash_spans(batch.values, batch.offsets[:-1], batch.offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(texts)) == len(set(zip(hashes, texts)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_exact_overlap(texts, width):
    pairs = list(
        zip(
            build_shingle_sets(make_text_batch(texts), width),
            [shingles(text, width) for text in texts],
            strict=True,
        )
    )
    for hashed, exact in pairs:
        assert [len(np.intersect1d(hashed, other)) for other, _ in pairs] == [
            len(exact & other) for _, other in pairs
        ]
        assert len(hashed) == len(exact)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "least(id div 10, 1) + int(id >= 1000) AS class", "xxhash64(id) AS draw"
    )
    class_sizes = count_class_sizes(df.union(df), "class")
    sampled_rows = balanced_sample(df.union(df), "class", class_sizes, 410).collect()
    assert class_sizes == {0: 10, 1: 990, 2: 4000}
    assert len(sampled_rows) <= 410
    assert np.allclose(
        np.bincount([row["class"] for row in sampled_rows]), [10, 200, 200], rtol=0.2
    )
    assert (
        sampled_rows
        == balanced_sample(df.repartition(7), "class", class_sizes, 410).collect()
    )
