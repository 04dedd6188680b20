"""Test GRU backpropagation against numerical gradients, and language identification on held-out texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, inline, substring_index

from haulhouse.llm import language, queries
from haulhouse.llm.gru import PADDING_SYMBOL, ByteGru
from tests.helpers import assert_rows_equal, run_sql, table
from tests.llm.corpus import make_documents_df, prose, with_extra_columns

# Two synthetic languages that share an alphabet, so only character order distinguishes them.
SYLLABLES = {"up": "abc def ghi", "down": "cba fed ihg"}


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        (prose(seed, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    rows += [(None, "none"), ("", "empty"), ("unlabelled", None)]
    return language.train_language_model(
        table(spark, "text string, lang string", rows * 2), steps=60
    )


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    network = ByteGru.untrained(3, 2, rng, np.float64)
    windows = np.array([[1, 2], [2, 0], [0, PADDING_SYMBOL], [1, PADDING_SYMBOL]])
    labels = np.array([0, 1])
    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels)[1]
    ):
        step = (
            1e-6
            * rng.normal(size=weights.shape)
            * (weights != 0 if weights is network.inputs else 1)
        )
        weights += step
        loss_plus = network.gradients(windows, labels)[0]
        weights -= 2 * step
        loss_minus = network.gradients(windows, labels)[0]
        weights += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_gru_is_bidirectional_and_ignores_padding():
    network = ByteGru.untrained(4, 3, np.random.default_rng(0), np.float64)
    middle_probs = network.probabilities(np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]]))[1]
    assert not np.allclose(middle_probs[:, 0], middle_probs[:, 1])
    assert not np.allclose(middle_probs[:, 0], middle_probs[:, 2])
    assert np.allclose(
        network.probabilities(np.array([[1], [2], [3], [PADDING_SYMBOL]]))[1, :, 0],
        middle_probs[:, 0],
    )


def test_classifies_edge_case_long_and_duplicate_rows(spark, model):
    up_text = prose(99, 20, SYLLABLES["up"])
    down_text = prose(99, 30_000, SYLLABLES["down"])
    cases = [
        (None, "und"),
        ("", "und"),
        (" 12 … 🚚", "und"),
        (up_text, "up"),
        (up_text.upper(), "up"),
        (up_text * 99 + down_text, "down"),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)] + [
        (None, up_text)
    ] * 2
    predictions = language.identify_languages(
        make_documents_df(spark, rows), model
    ).collect()
    assert model.languages == ("down", "up")
    assert_rows_equal(
        [row[:2] for row in predictions],
        [*enumerate(lang for _, lang in cases), (None, "up"), (None, "up")],
    )
    for _, lang, score, probabilities in predictions:
        assert (score, sum(probabilities)) == (
            max(probabilities),
            pytest.approx(int(lang != "und")),
        )

    filtered_df = language.filter_by_language(
        make_documents_df(spark, rows), model, ["up"]
    )
    assert_rows_equal(
        filtered_df, with_extra_columns(row for row in rows if row[0] in (3, 4, None))
    )
    assert language.identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_segments_mixed_language_text(spark, model):
    up_text, down_text = (
        prose(77, 300, SYLLABLES[lang]) + " " for lang in ("up", "down")
    )
    docs_df = make_documents_df(spark, [(1, up_text + down_text), (2, None)])
    segments = docs_df.select(inline(model.segments("text"))).collect()
    labels = np.array(
        [lang for start, end, lang in segments for _ in range(start, end)]
    )
    assert (labels == ["up"] * len(up_text) + ["down"] * len(down_text)).mean() > 0.95


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("abc", "only")], ("only", 1.0))]
)
def test_handles_empty_or_single_language_training_data(spark, rows, expected):
    trained_model = language.train_language_model(
        table(spark, "text string, lang string", rows)
    )
    assert (
        language.identify_languages(
            make_documents_df(spark, [(1, "語")]), trained_model
        ).first()[1:3]
        == expected
    )


def test_query_accuracy_on_held_out_documents(spark, sample):
    true_labels = dict(run_sql(sample, "SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, sample).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in true_labels],
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_most_two_word_texts_are_retained_and_classified_correctly(spark, sample):
    docs_df = queries.load_table(spark, sample)
    trained_model = language.train_language_model(docs_df.where(~queries.held_out()))
    two_word_df = docs_df.where(queries.held_out()).withColumn(
        "text", substring_index("text", " ", 2)
    )
    is_correct = (
        language.filter_by_language(two_word_df, trained_model)
        .select(trained_model.predict("text")["lang"] == col("lang"))
        .collect()
    )
    assert len(is_correct) > 0.94 * two_word_df.count()
    assert np.mean(is_correct) > 0.94
