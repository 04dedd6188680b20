"""A quality classifier for graded ratings: ordinal cumulative-link regression on hashed text features.

A single weight vector scores each text, and ordered thresholds convert the score into the probability
of reaching each grade. These tail probabilities are used to filter documents and compute the expected grade.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from haulhouse.llm import ordinal
from haulhouse.llm.ordinal import SparseRows
from haulhouse.llm.ragged import Ragged
from haulhouse.llm.runtime import (
    column,
    apply_text_udf,
    prepare_session,
    to_struct_array,
)
from haulhouse.llm.sampling import balanced_sample, count_class_sizes
from haulhouse.llm.words import (
    ascii_lower,
    deduplicate_within_rows,
    hash_spans,
    hash_words,
    is_word_byte,
    mix64,
    find_spans,
)

FEATURE_BITS = 18

# The model is trained on the full text of at most this many rated documents.
MAX_TRAINING_DOCUMENTS = 8000

# Byte lengths of the word prefixes used as stems, which a word shares with its inflections and compounds.
_STEM_LENGTHS = np.arange(3, 9)

_FEATURE_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])

# Character class of each byte: 1 for digits, 2 for uppercase, 3 for lowercase and 0 otherwise.
_BYTE_CLASSES = np.array(
    [
        bytes([b]).isdigit() + 2 * bytes([b]).isupper() + 3 * bytes([b]).islower()
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: observed ``grades`` in ascending order, thresholds between them, and hashed feature weights."""

    grades: tuple[float, ...]
    thresholds: np.ndarray
    weights: np.ndarray

    def rate(self, text: Column | str) -> Column:
        """Return a struct of ``expected_grade`` and ``tails``, which holds P(grade >= g) for each g in ``grades``.

        A null or empty text has no features, so its prediction depends only on the thresholds.
        """
        return apply_text_udf(
            self._rate, text, "expected_grade double, tails array<double>"
        )

    def tail(self, prediction: Column, min_grade: float | None = None) -> Column:
        """Extract P(grade >= ``min_grade``) from the result of ``rate``. Defaults to the highest grade."""
        grade_index = (
            len(self.grades) - 1
            if min_grade is None
            else sum(grade < min_grade for grade in self.grades)
        )
        return (
            prediction["tails"][grade_index]
            if grade_index < len(self.grades)
            else lit(0.0)
        )

    def _rate(self, texts: Ragged) -> pa.Array:
        scores = sum(
            group.times(self.weights) for group in extract_text_features(texts)
        )
        tails = ordinal.tail_probabilities(scores, np.append(-np.inf, self.thresholds))
        tail_lists = Ragged.of_lengths(
            tails.ravel(), [len(self.grades)] * len(texts)
        ).to_lists()
        return to_struct_array(
            expected_grade=tails @ np.diff(self.grades, prepend=0), tails=tail_lists
        )


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    penalty: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> QualityModel:
    """Train the model on the driver from ``ratings`` with an id and a numeric grade; higher is better.

    At most ``max_documents`` ratings are sampled, balanced across grades and reweighted to the original
    distribution. Ratings with a null id or grade, or without a matching document, are ignored. Duplicate
    ratings count once, while different grades for the same document all count. With a single distinct
    grade the model always predicts that grade; with none it predicts 0.
    """
    prepare_session(docs.sparkSession)
    labels_df = ratings.select(
        column(id_col).alias("id"), column(grade_col).cast("double").alias("grade")
    ).dropna()
    labels_df = labels_df.withColumn("draw", xxhash64("id"))
    class_sizes = count_class_sizes(labels_df, "grade")
    # Safe to broadcast: the sample has at most max_documents rows.
    sample_df = broadcast(
        balanced_sample(labels_df, "grade", class_sizes, max_documents)
    )
    training_df = docs.select(
        column(id_col).alias("id"), column(text_col).alias("text")
    ).join(sample_df, "id")
    features, labels = _collect_training_data(training_df)

    grades, ranks, sample_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    sample_weights = (
        np.array([class_sizes[grade] for grade in grades]) / sample_counts
    )[ranks]
    sample_weights *= len(ranks) / max(sample_weights.sum(), 1)
    weights, thresholds = ordinal.fit(
        features, 1 << FEATURE_BITS, ranks, sample_weights, penalty
    )
    return QualityModel(
        tuple(grades.tolist()) or (0.0,), thresholds, weights.astype(np.float32)
    )


def score_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tails``, ``tail_probability`` of ``min_grade``, and ``kept`` per row.

    Each score depends only on the row's full text, so no shuffle is needed. Rows with null or
    duplicate ids are scored like any other. Other columns are dropped.
    """
    scored_df = docs.select(
        column(id_col).alias("doc_id"), model.rate(text_col).alias("rating")
    )
    tail_prob = model.tail(col("rating"), min_grade)
    return scored_df.select(
        "doc_id",
        "rating.*",
        tail_prob.alias("tail_probability"),
        (tail_prob >= min_probability).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that ``score_documents`` would mark as ``kept``, unchanged."""
    return docs.where(model.tail(model.rate(text_col), min_grade) >= min_probability)


def extract_text_features(texts: Ragged) -> list[SparseRows]:
    """Extract four feature groups from each text: words, separators, word shapes and stems.

    A word shape encodes the character classes of the first and last byte, the length, and whether the
    word repeats one of the previous two. Values are square roots of relative term frequencies, so each
    group has unit L2 norm.
    """
    text_bytes = texts.values
    lowercase_bytes = ascii_lower(texts).values
    word_mask = is_word_byte(text_bytes)
    starts, ends = find_spans(texts, word_mask)
    words = texts.regroup(hash_spans(lowercase_bytes, starts, ends), starts)

    word_idx, stem_idx = np.nonzero((ends - starts)[:, None] >= _STEM_LENGTHS)
    stems = texts.regroup(
        hash_spans(
            lowercase_bytes,
            starts[word_idx],
            starts[word_idx] + _STEM_LENGTHS[stem_idx],
        ),
        starts[word_idx],
    )

    row_indices = words.owners()
    is_repeat = np.zeros(len(starts), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (words.values[lag:] == words.values[:-lag]) & (
            row_indices[lag:] == row_indices[:-lag]
        )
    shapes = (
        np.minimum(ends - starts, 12) // 3 << 5
        | _BYTE_CLASSES[text_bytes[starts]] << 3
        | _BYTE_CLASSES[text_bytes[ends - 1]] << 1
        | is_repeat
    )

    feature_groups = (
        words,
        hash_words(texts, ~word_mask),
        Ragged(shapes.view(np.uint64), words.offsets),
        stems,
    )
    return [
        _compute_term_frequencies(group, group_index)
        for group_index, group in enumerate(feature_groups)
    ]


def _compute_term_frequencies(tokens: Ragged, group_index: int) -> SparseRows:
    feature_indices = (
        mix64(tokens.values + np.uint64(group_index)) >> 64 - FEATURE_BITS
    ).astype(np.int32)
    columns, counts = deduplicate_within_rows(Ragged(feature_indices, tokens.offsets))
    return SparseRows(
        columns, np.sqrt(counts / np.repeat(tokens.lengths, columns.lengths))
    )


def _collect_training_data(training_df: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's features and grades to the driver, sorted so the order is independent of partitioning."""
    sample = training_df.select(
        "draw",
        "grade",
        apply_text_udf(_serialize_features, "text", "binary").alias("features"),
    ).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    entries = Ragged.of_binary(sample["features"].combine_chunks(), _FEATURE_DTYPE)
    columns = Ragged(entries.values["column"].copy(), entries.offsets)
    return (
        SparseRows(columns, entries.values["value"].copy()),
        sample["grade"].to_numpy(),
    )


def _serialize_features(texts: Ragged) -> pa.Array:
    feature_groups = extract_text_features(texts)
    entries = np.empty(
        sum(len(group.values) for group in feature_groups), _FEATURE_DTYPE
    )
    entries["column"] = np.concatenate(
        [group.columns.values for group in feature_groups]
    )
    entries["value"] = np.concatenate([group.values for group in feature_groups])
    order = np.argsort(
        np.concatenate([group.columns.owners() for group in feature_groups]),
        kind="stable",
    )
    return Ragged.of_lengths(
        entries[order].view(np.uint64),
        sum(group.columns.lengths for group in feature_groups),
    ).to_binary()
