"""Test ordinal regression against a known model, and the quality classifier on held-out documents."""

import numpy as np
import pytest

from haulhouse.llm import ordinal, quality, queries
from haulhouse.llm.ragged import Ragged
from tests.helpers import assert_rows_equal, run_sql, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_extra_columns,
)

WEIGHTS = np.array([2.0, -1.0, 0.0])
THRESHOLDS = np.array([-1.0, 0.5, 2.0])


def generate_ordinal_dataset(size: int) -> tuple[ordinal.SparseRows, np.ndarray]:
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(size, 3))
    rows = ordinal.SparseRows(
        Ragged.of_lists([range(3)] * size, "int64"), dense.ravel()
    )
    return rows, np.searchsorted(THRESHOLDS, dense @ WEIGHTS + rng.logistic(size=size))


def generate_rated_text(seed: int, grade: int, num_words: int = 80) -> str:
    """Generate synthetic text: noise for grade 1, an advertisement for grade 3, and plain prose for grade 5."""
    text = prose(seed, num_words)
    return {1: text.replace(" ", " ## "), 3: text.replace(" k", " buy now k"), 5: text}[
        grade
    ]


def test_analytic_gradient_matches_numerical_gradient():
    rows, ranks = generate_ordinal_dataset(50)
    params = np.linspace(-1, 1, 6)
    row_weights = np.linspace(1, 2, 50)

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        return ordinal.objective(rows, 3, ranks, row_weights, 0.3, x)

    numerical_gradient = [
        (objective(params + step)[0] - objective(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert objective(params)[1] == pytest.approx(numerical_gradient, rel=1e-5)


def test_fit_recovers_weights_and_thresholds():
    rows, ranks = generate_ordinal_dataset(20_000)
    weights, thresholds = ordinal.fit(rows, 3, ranks, np.ones(len(ranks)), penalty=0.1)
    assert weights == pytest.approx(WEIGHTS, abs=0.08)
    assert thresholds == pytest.approx(THRESHOLDS, abs=0.08)


def test_scores_unseen_edge_case_long_and_duplicate_texts(spark):
    grades = {doc_id: (1, 3, 5)[doc_id % 3] for doc_id in range(150)}
    docs_df = make_documents_df(
        spark,
        [
            *(
                (doc_id, generate_rated_text(doc_id, grade))
                for doc_id, grade in grades.items()
            ),
            (-1, None),
        ],
    )
    edge_case_ratings = [(None, 1), (0, None), (0, 1), (-1, 1), (999, 4)]
    model = quality.train_quality_model(
        docs_df,
        table(spark, "doc_id long, grade int", [*grades.items(), *edge_case_ratings]),
    )
    assert model.grades == (1, 3, 5)
    assert model.thresholds[0] < model.thresholds[1]

    unseen_rows = [
        (grade, generate_rated_text(999, grade, num_words))
        for grade in (1, 3, 5)
        for num_words in (200, 200, 100_000)
    ]
    scored_rows = quality.score_documents(
        make_documents_df(
            spark, [*unseen_rows, *((None, text) for text in EDGE_CASE_TEXTS)]
        ),
        model,
    ).collect()
    assert len(scored_rows) == len(unseen_rows) + len(EDGE_CASE_TEXTS)
    for grade, expected_grade, tail_probs, tail_probability, is_kept in scored_rows:
        assert (
            1
            == tail_probs[0]
            >= tail_probs[1]
            >= tail_probs[2]
            == tail_probability
            >= 0
        )
        assert expected_grade == pytest.approx(
            1 + 2 * tail_probs[1] + 2 * tail_probs[2]
        )
        assert grade is None or (round(expected_grade), is_kept) == (grade, grade == 5)
    assert_rows_equal(
        quality.filter_by_quality(
            make_documents_df(spark, unseen_rows), model, min_grade=2
        ),
        with_extra_columns(unseen_rows[3:]),
    )
    assert quality.score_documents(make_documents_df(spark, []), model).isEmpty()


def test_generalizes_to_unseen_forms_of_predictive_stem(spark):
    def generate_text(seed: int, grade: int) -> str:
        """Generate synthetic prose, appending three words with a shared stem and random suffixes for grade 0."""
        word_forms = [
            f"grumbl{prose(seed + seed_offset, 3).replace(' ', '')}"
            for seed_offset in (0, 1000, 2000)
        ]
        return " ".join([prose(seed, 80), *(word_forms if grade == 0 else ())])

    grades = [(doc_id, doc_id % 2) for doc_id in range(240)]
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, grade)) for doc_id, grade in grades]
    )
    model = quality.train_quality_model(
        docs_df, table(spark, "doc_id long, grade int", grades[:200])
    )
    filtered_df = quality.filter_by_quality(
        docs_df.where("doc_id >= 200"), model
    ).select("doc_id")
    assert_rows_equal(
        filtered_df, [(doc_id,) for doc_id, grade in grades[200:] if grade]
    )


@pytest.mark.parametrize(
    ("ratings", "grade"), [([], 0.0), ([(1, 4)], 4.0), ([(1, 4), (1, 2)], 3.0)]
)
def test_handles_empty_single_or_conflicting_ratings(spark, ratings, grade):
    docs_df = make_documents_df(spark, [(1, "text")])
    model = quality.train_quality_model(
        docs_df, table(spark, "doc_id long, grade int", ratings)
    )
    assert quality.score_documents(
        docs_df, model
    ).first().expected_grade == pytest.approx(grade)


def test_query_retains_clean_and_drops_low_quality_held_out_documents(spark, sample):
    labels = {
        row.doc_id: row[1:]
        for row in run_sql(sample, "SELECT doc_id, quality, toxic FROM labels")
    }
    rows = queries.quality_grades(spark, sample).collect()
    assert_rows_equal(
        [row[:1] for row in rows], run_sql(sample, "SELECT doc_id FROM documents")
    )
    held_out_results = [
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([is_kept for label, is_kept in held_out_results if label == (1, 0)])
        > 0.95
    )
    assert (
        np.mean([is_kept for label, is_kept in held_out_results if label[0] == 0]) < 0.1
    )


def test_query_drops_toxic_held_out_documents_with_larger_training_set(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    held_out_df = queries.quality_grades(spark, dataset_dir).where("held_out")
    graded_df = held_out_df.join(
        queries.labels_to_grades(queries.load_table(spark, dataset_dir, "labels")),
        "doc_id",
    )
    retention_by_grade = dict(
        graded_df.selectExpr("grade", "int(kept) AS kept")
        .groupBy("grade")
        .avg("kept")
        .collect()
    )
    assert retention_by_grade[0] < 0.02
    assert retention_by_grade[1] < 0.1
    assert retention_by_grade[2] > 0.99
