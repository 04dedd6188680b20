"""Test locally consistent parsing against a scalar reference implementation, and verify fingerprint guarantees."""

from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulhouse.llm import fingerprints
from haulhouse.llm.ragged import Ragged
from tests.helpers import table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_batch, make_documents_df, prose


def brute_force_starts(symbols: list[int]) -> list[int]:
    runs = [next(run) for _, run in groupby(enumerate(symbols), lambda entry: entry[1])]
    labels = [symbol for _, symbol in runs]
    for _ in range(4):
        bits = [
            0,
            *(
                next(bit for bit in range(64) if (prev ^ curr) >> bit & 1)
                for prev, curr in pairwise(labels)
            ),
        ]
        labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
    assert max(labels, default=0) < 6
    assert all(left != right for left, right in pairwise(labels))
    minima = [
        i
        for i in range(2, len(labels) - 1)
        if labels[i - 1] > labels[i] < labels[i + 1]
    ]
    return [runs[i][0] for i in [0, *minima] if runs]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 2**64 - 1), max_size=40), max_size=5
    )
)
def test_phrase_starts_match_per_row_deterministic_coin_tossing(rows):
    symbols = Ragged.of_lists(rows, "uint64")
    expected = [
        offset + start
        for offset, row in zip(symbols.offsets, rows)
        for start in brute_force_starts(row)
    ]
    assert fingerprints.find_phrase_starts(symbols).tolist() == expected


def test_each_level_covers_text_and_at_least_halves_phrase_count():
    text = prose(1, 2000) + "ab" * 500
    phrases = fingerprints.parse_phrases(make_text_batch([text]), np.zeros(1))
    counts = np.bincount(phrases.levels)[1:]
    assert set(np.bincount(phrases.levels, phrases.ends - phrases.starts)[1:]) == {
        len(text)
    }
    assert counts[-1] == 1
    assert all(2 * upper <= lower for lower, upper in pairwise([len(text), *counts]))


def test_interior_signatures_are_shift_invariant(spark):
    passage = prose(1, 1500)
    docs_df = make_documents_df(
        spark,
        [
            (offset, prose(offset, 200)[:offset] + passage + prose(offset, 9))
            for offset in (0, 1, 2, 7, 333)
        ],
    )
    signatures_by_offset = {offset: set() for offset in (0, 1, 2, 7, 333)}
    phrases_df = fingerprints.compute_phrase_signatures(docs_df, min_bytes=8).where(
        "level <= 3"
    )
    for offset, level, start, end, signature in phrases_df.collect():
        if 500 <= start - offset < len(passage) - 500:
            signatures_by_offset[offset].add(
                (level, start - offset, end - offset, signature)
            )
    assert len(signatures_by_offset[0]) > 300
    assert all(
        signatures == signatures_by_offset[0]
        for signatures in signatures_by_offset.values()
    )


def test_fingerprints_match_only_for_identical_texts(spark):
    long_text = prose(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 3001,
        long_text,
        long_text + "!",
        "!" + long_text[1:],
    ]
    rows = fingerprints.fingerprint_documents(
        make_documents_df(spark, [*enumerate(texts)] * 2 + [(None, "x")])
    ).collect()
    by_id = dict(rows)
    assert len(rows) == 2 * len(texts) + 1
    assert len(set(rows)) == len(texts) + 1
    assert by_id[texts.index(None)] == by_id[texts.index("")]
    assert by_id[None] == by_id[texts.index("x")]
    assert len(set(by_id.values())) == len(texts) - 1
    assert fingerprints.fingerprint_documents(make_documents_df(spark, [])).isEmpty()


def test_jaccard_estimate_reflects_text_overlap(spark):
    text_a, text_b, text_c = (prose(seed, 1000) for seed in range(3))
    cases = [
        (text_a, text_a, 1),
        ("", None, 1),
        ("", text_a, 0),
        (text_a, text_b, 0),
        (text_a + text_b, text_c + text_a, 1 / 3),
    ]
    pairs_df = table(
        spark,
        "a string, b string, expected double",
        [*cases, (text_a + text_b, text_b + text_a, 0.98)],
    )
    sketches = (fingerprints.fingerprint(col_name, 256) for col_name in "ab")
    for actual, expected in pairs_df.select(
        fingerprints.estimate_jaccard_similarity(*sketches, 256), "expected"
    ).collect():
        assert actual == pytest.approx(expected, abs=0.08)
    assert table(spark, "a string, b string", [(None, "0:")]).select(
        fingerprints.estimate_jaccard_similarity("a", "b")
    ).first() == (None,)


def test_jaccard_estimate_is_exact_for_small_overlap_of_long_texts(spark):
    def get_signatures(text: str) -> set[int]:
        return set(
            fingerprints.parse_phrases(
                make_text_batch([text]), np.array([fingerprints.MIN_PHRASE_BYTES])
            ).names
            >> 32
        )

    texts = [prose(seed, 10_000) + prose(0, 200) for seed in range(1, 10)]
    cases = [
        (
            a,
            b,
            len(get_signatures(a) & get_signatures(b))
            / len(get_signatures(a) | get_signatures(b)),
        )
        for a, b in pairwise(texts)
    ]
    pairs_df = table(spark, "a string, b string, expected double", cases)
    similarity = fingerprints.estimate_jaccard_similarity(
        *map(fingerprints.fingerprint, "ab")
    )
    for actual, expected in pairs_df.select(similarity, "expected").collect():
        assert 0 < expected < 0.02
        assert actual == pytest.approx(expected)
