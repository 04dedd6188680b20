"""Language identification with a byte-level bidirectional GRU.

Each text is processed in full, in consecutive windows. The network predicts language probabilities
for every byte, which are mean-pooled over letter bytes to score the document. Windows from many texts
are batched together, so time and memory per byte are the same for short and very long texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from haulhouse.llm.gru import PADDING_SYMBOL, ByteGru
from haulhouse.llm.ragged import Ragged, concat_ranges
from haulhouse.llm.runtime import (
    column,
    apply_text_udf,
    prepare_session,
    to_struct_array,
    to_utf8_bytes,
)
from haulhouse.llm.sampling import balanced_sample, count_class_sizes
from haulhouse.llm.words import is_ascii_letter

UNDETERMINED = "und"

WINDOW_BYTES = 128

# Training set limits: the number of documents, and the length of the excerpt taken from each.
MAX_TRAINING_DOCUMENTS = 4096
EXCERPT_BYTES = 1024

# Training cycles through these window widths; the narrow ones teach the network to classify one or two words.
_TRAINING_WIDTHS = (8, 16, 32, WINDOW_BYTES)
_BYTES_PER_STEP = 4096

_INFERENCE_BATCH_SIZE = 1024
_LEARNING_RATE = 0.03
_BLOCK_BYTES = 4 << 20

# Lowercase A-Z in the network's input, since few training texts are written in uppercase.
_BYTE_TO_SYMBOL = np.array(list(bytes(range(256)).lower()), np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its output classes."""

    languages: tuple[str, ...]
    network: ByteGru

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang``, its ``score``, and ``probabilities`` in ``languages`` order.

        A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the
        model has no languages. Ties go to the language that comes first in ``languages``.
        """
        return apply_text_udf(
            self._predict,
            text,
            "lang string, score double, probabilities array<double>",
            _BLOCK_BYTES,
        )

    def segments(self, text: Column | str) -> Column:
        """Split text into byte ranges by predicted language: ``start``, ``end`` and ``lang``. Null or empty text has none."""
        return apply_text_udf(
            self._segments,
            text,
            "array<struct<start long, end long, lang string>>",
            _BLOCK_BYTES,
        )

    def _predict(self, texts: Ragged) -> pa.Array:
        totals = np.zeros((len(texts), len(self.network.bias)))
        for text_indices, windows, probabilities in self._positions(texts):
            letter_mask = is_ascii_letter(windows) | (windows >= 128) & (
                windows != PADDING_SYMBOL
            )
            np.add.at(
                totals,
                text_indices,
                (probabilities * letter_mask[:, None]).sum(axis=0).T,
            )
        is_classifiable = np.array(
            [bool(self.languages) and _has_letter(text) for text in texts], bool
        )
        pooled = np.divide(
            totals,
            totals.sum(axis=1, keepdims=True),
            np.zeros_like(totals),
            where=is_classifiable[:, None],
        )
        language_probs = pooled[:, : len(self.languages)]
        return to_struct_array(
            lang=self._names(
                np.where(is_classifiable, pooled.argmax(axis=1), len(self.languages))
            ),
            score=pooled.max(axis=1),
            probabilities=Ragged.of_lengths(
                language_probs.ravel(), [len(self.languages)] * len(texts)
            ).to_lists(),
        )

    def _segments(self, texts: Ragged) -> pa.Array:
        label_batches = [
            probs.argmax(axis=1).T[windows.T != PADDING_SYMBOL]
            for _, windows, probs in self._positions(texts)
        ]
        labels = np.concatenate([np.empty(0, int), *label_batches])
        starts = np.flatnonzero(texts.firsts() | (labels != np.roll(labels, 1)))
        runs = texts.regroup(starts, starts)
        text_offsets = texts.offsets[runs.owners()]
        ends = np.append(starts, len(labels))[1:]
        segments = to_struct_array(
            start=starts - text_offsets,
            end=ends - text_offsets,
            lang=self._names(labels[starts]),
        )
        return pa.ListArray.from_arrays(runs.offsets, segments)

    def _positions(
        self, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of windows in text order, as (text indices, symbols, per-byte probabilities)."""
        window_counts = -(-texts.lengths // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        window_offsets = concat_ranges(window_counts) * WINDOW_BYTES
        for start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            windows = _extract_windows(
                texts, text_indices[batch], window_offsets[batch]
            )
            yield text_indices[batch], windows, self.network.probabilities(windows)

    def _names(self, labels: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(labels)


def train_language_model(
    docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    hidden_size: int | None = None,
    steps: int = 600,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train the network on the driver using backpropagation through time.

    Samples at most ``max_documents``, roughly balanced by language, and takes one excerpt of
    ``EXCERPT_BYTES`` from a hash-based offset in each. Sampling depends only on the texts. Rows with a
    null language, or a null or empty text, are ignored, and duplicate texts count once. Each direction
    has ``hidden_size`` units: by default two per language, with a minimum of eight.
    """
    prepare_session(docs.sparkSession)
    rows = docs.select(
        column(lang_col).cast("string").alias("lang"),
        to_utf8_bytes(text_col).alias("text"),
    )
    rows = rows.where("lang IS NOT NULL AND length(text) > 0").withColumn(
        "draw", xxhash64("text", lit(seed))
    )
    class_sizes = count_class_sizes(rows, "lang")
    offset = pmod("draw", greatest(length("text") - EXCERPT_BYTES + 1, lit(1)))
    excerpts = rows.withColumn(
        "text", substring("text", offset.cast("int") + 1, lit(EXCERPT_BYTES))
    )
    sample = balanced_sample(excerpts, "lang", class_sizes, max_documents).toArrow()

    languages = tuple(sorted(pc.unique(sample["lang"]).to_pylist()))
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(
        hidden_size or max(2 * len(languages), 8), max(len(languages), 1), rng
    )
    if len(languages) > 1:
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
        batches = _iter_training_batches(
            Ragged.of_binary(sample["text"].combine_chunks()), labels, rng
        )
        network.fit(batches, np.linspace(_LEARNING_RATE, 0, steps, endpoint=False))
    return LanguageModel(languages, network)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict each row's language from its text, returning ``doc_id``, ``lang_pred``, ``score`` and ``probabilities``.

    Rows with null or duplicate ids are treated like any other. Other columns are dropped.
    """
    predictions = docs.select(
        column(id_col).alias("doc_id"), model.predict(text_col).alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "found.lang AS lang_pred", "found.score", "found.probabilities"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all the model's) with a score of at least ``min_score``."""
    prediction = model.predict(text_col)
    allowed_languages = list(model.languages) if languages is None else languages
    return docs.where(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def _extract_windows(
    texts: Ragged,
    text_indices: np.ndarray,
    window_offsets: np.ndarray,
    width: int = WINDOW_BYTES,
) -> np.ndarray:
    """Return a matrix with one column per (text index, offset) pair, holding that window padded to ``width``."""
    positions = texts.offsets[text_indices] + window_offsets + np.arange(width)[:, None]
    windows = _BYTE_TO_SYMBOL[texts.values.take(positions, mode="clip")]
    windows[positions >= texts.offsets[text_indices + 1]] = PADDING_SYMBOL
    return windows


def _iter_training_batches(
    texts: Ragged, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels indefinitely, sampling each language with equal probability."""
    sample_weights = 1 / np.bincount(labels)[labels]
    for width in cycle(_TRAINING_WIDTHS):
        text_indices = rng.choice(
            len(texts),
            _BYTES_PER_STEP // width,
            p=sample_weights / sample_weights.sum(),
        )
        yield _extract_windows(
            texts, text_indices, rng.integers(texts.lengths[text_indices]), width
        ), labels[text_indices]


def _has_letter(text: np.ndarray) -> bool:
    return any(map(str.isalpha, text.tobytes().decode(errors="ignore")))
