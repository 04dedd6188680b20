"""Secret scanning and redaction, with a random forest to filter out false positives.

High-recall regexes generate candidates. The classifier scores each one on its length, character
transitions, dictionary coverage, document path and context words.
Scanning and redaction run in a single pass over the texts, without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    make_valid_utf8,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from haulhouse.llm.forest import RandomForest
from haulhouse.llm.ragged import Ragged
from haulhouse.llm.runtime import (
    column,
    prepare_session,
    prefetch_batches,
    replace_column,
    to_struct_array,
    to_utf8_bytes,
)
from haulhouse.llm.sampling import balanced_sample, count_class_sizes
from haulhouse.llm.secret_candidates import (
    PREFILTER_PATTERN,
    LONGEST_WORD,
    SHORTEST_WORD,
    FeatureExtractor,
    find_candidates,
)
from haulhouse.llm.secret_examples import generate_synthetic_findings
from haulhouse.llm.words import ascii_lower, is_word_byte, find_spans
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import observe_row_count

REDACTION = "[REDACTED]"

MAX_DICTIONARY_WORDS = 200_000

# Maximum number of hand-labelled findings sampled for training.
MAX_TRAINING_FINDINGS = 50_000

_FINDING_COLUMNS = ("kind", "value", "before", "after", "path")
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            **_SPAN_FIELDS,
            "value": pa.string(),
            "before": pa.string(),
            "after": pa.string(),
        }
    )
)
_SECRETS_TYPE = pa.list_(pa.struct({**_SPAN_FIELDS, "probability": pa.float64()}))
_SCORING_BATCH_SIZE = 4096
_WORD_COUNT_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest with its feature extractor and the probability threshold for reporting a secret."""

    describer: FeatureExtractor
    forest: RandomForest
    min_probability: float = 0.5

    def scan(self, text: Column | str, path: Column | str | None = None) -> Column:
        """Return a struct column of ``n_candidates``, ``secrets`` and the ``redacted`` text (null if no secrets).

        Each secret has ``start`` and ``end`` offsets in code points, a ``kind`` and a ``probability``; its
        value is not returned. Null or empty text has no candidates, and a null path is treated as empty.
        """
        prepare_session(SparkSession.active())
        return_type = from_arrow_type(
            pa.struct(
                {
                    "n_candidates": pa.int64(),
                    "secrets": _SECRETS_TYPE,
                    "redacted": pa.string(),
                }
            )
        )
        return arrow_udf(self._scan, return_type)(to_utf8_bytes(text), _path(path))

    def _scan(self, texts: pa.Array, paths: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        secrets = [[] for _ in texts]
        redacted = [None] * len(texts)
        candidates = (
            (row, candidate)
            for row, text in _prefilter_texts(texts)
            for candidate in find_candidates(text)
        )
        while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
            features = [
                self.describer.features(*candidate[2:], paths[row].as_py())
                for row, candidate in batch
            ]
            for (row, candidate), probability in zip(
                batch, self.forest.probabilities(np.array(features, float))
            ):
                counts[row] += 1
                if probability >= self.min_probability:
                    secrets[row].append(
                        (candidate.start, candidate.end, candidate.kind, probability)
                    )
        for row, row_secrets in enumerate(secrets):
            if row_secrets:
                redacted[row] = _redact(_decode_text(texts[row]), row_secrets)
        return to_struct_array(
            n_candidates=counts,
            secrets=pa.array(secrets, _SECRETS_TYPE),
            redacted=pa.array(redacted, pa.string()),
        )


def build_corpus_dictionary(
    docs: DataFrame, max_words: int = MAX_DICTIONARY_WORDS, text_col: str = "text"
) -> list[str]:
    """Return the sorted words that occur at least twice and have a corpus frequency of at least ``1 / max_words``.

    The frequency threshold bounds the dictionary size regardless of corpus size.
    """
    partial_counts = docs.select(to_utf8_bytes(text_col).alias("text")).mapInArrow(
        _count_words, "word binary, count long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    observed_df, observation = observe_row_count(
        word_counts, expr("coalesce(sum(count), 0) AS words")
    )
    with ScratchSpace(prepare_session(docs.sparkSession)) as scratch:
        frequent_words = scratch.keep(observed_df.where("count > 1")).where(
            col("count") >= observation.get["words"] / max_words
        )
        return sorted(
            word.decode(errors="replace")
            for word in frequent_words.select("word").toArrow()["word"].to_pylist()
        )


def list_candidates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return one row per candidate for manual labelling.

    Add a boolean ``is_secret`` column and pass the result to ``train_secret_scanner``.
    The output contains candidate values in plaintext. Its columns are ``doc_id``, ``path``, ``start``,
    ``end``, ``kind``, ``value``, ``before`` and ``after``.
    """

    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates_by_row = {
            row: list(find_candidates(text)) for row, text in _prefilter_texts(texts)
        }
        return pa.array(
            [candidates_by_row.get(row) for row in range(len(texts))], _CANDIDATES_TYPE
        )

    prepare_session(docs.sparkSession)
    candidates = arrow_udf(extract_candidates, from_arrow_type(_CANDIDATES_TYPE))(
        to_utf8_bytes(text_col)
    )
    return docs.select(
        column(id_col).alias("doc_id"),
        _path(path_col).alias("path"),
        inline(candidates),
    )


def train_secret_scanner(
    dictionary: Sequence[str],
    findings: DataFrame | None = None,
    with_starter_findings: bool = True,
    max_findings: int = MAX_TRAINING_FINDINGS,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on the driver, using the synthetic findings and up to ``max_findings`` labelled ``findings``.

    Findings with a null label are ignored, other nulls become empty strings, and duplicates count once.
    """
    examples = (
        list(generate_synthetic_findings(dictionary, seed=seed))
        if with_starter_findings
        else []
    )
    if findings is not None:
        labelled_df = (
            findings.select(*_FINDING_COLUMNS, "is_secret")
            .fillna("")
            .withColumn("draw", xxhash64(*_FINDING_COLUMNS))
        )
        examples += balanced_sample(
            labelled_df,
            "is_secret",
            count_class_sizes(labelled_df, "is_secret"),
            max_findings,
        ).collect()
    if not examples:
        raise ValueError("there are no labelled findings to learn from")
    extractor = FeatureExtractor(dictionary)
    features = np.array(
        [
            extractor.features(*(finding[name] for name in _FINDING_COLUMNS))
            for finding in examples
        ],
        float,
    )
    labels = np.array([finding["is_secret"] for finding in examples], float)
    return SecretScanner(extractor, RandomForest.fit(features, labels, seed=seed))


def scan_documents(
    docs: DataFrame,
    scanner: SecretScanner,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, ``n_secrets``, ``secrets`` and the redacted ``text`` for each row.

    Text without secrets, including null text, is unchanged. Rows with null or duplicate ids get
    no special handling, and all other columns are dropped.
    """
    scanned_df = _apply_scanner(docs, scanner, text_col, path_col)
    count_cols = (
        "found.n_candidates",
        size("found.secrets").cast("long").alias("n_secrets"),
    )
    return scanned_df.select(
        col("row")[id_col].alias("doc_id"), *count_cols, "found.secrets", "text"
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Replace each secret with ``REDACTION``, preserving all rows and columns."""
    scanned_df = _apply_scanner(docs, scanner, text_col, path_col)
    return scanned_df.select(replace_column("row", docs.columns, text_col, col("text")))


def _apply_scanner(
    docs: DataFrame, scanner: SecretScanner, text_col: str, path_col: str | None
) -> DataFrame:
    scanned_df = docs.select(
        struct("*").alias("row"), scanner.scan(text_col, path_col).alias("found")
    )
    return scanned_df.withColumn(
        "text", coalesce("found.redacted", col("row")[text_col])
    )


def _path(path: Column | str | None) -> Column:
    return (
        lit("") if path is None else make_valid_utf8(to_utf8_bytes(path).cast("string"))
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(row index, text)`` for texts that match the fast prefilter regex and so may contain a candidate."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    return ((row, _decode_text(texts[row])) for row in row_indices.to_pylist())


def _decode_text(text: pa.Scalar) -> str:
    return text.as_py().decode(errors="replace")


def _redact(text: str, secrets: Iterable[tuple]) -> str:
    starts, ends, *_ = zip(*secrets)
    return REDACTION.join(
        text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, skipping tokens with digits so that frequently copied keys stay out of the dictionary."""
    for batch in prefetch_batches(batches):
        for _, texts in Ragged.of_binary(batch["text"]).blocks(_WORD_COUNT_BLOCK_BYTES):
            data = ascii_lower(texts).values
            word_mask = is_word_byte(data)
            starts, ends = find_spans(texts, word_mask)
            words, counts = pc.value_counts(
                Ragged.of_lengths(data[word_mask], ends - starts).to_binary()
            ).flatten()
            is_valid_word = pc.match_substring_regex(
                words, f"^[^0-9]{{{SHORTEST_WORD},{LONGEST_WORD}}}$"
            )
            yield pa.record_batch(
                {"word": words.cast(pa.binary()), "count": counts}
            ).filter(is_valid_word)
