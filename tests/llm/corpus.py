"""Test data builders for the text operators. All texts are synthetic."""

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulhouse.llm.ragged import Ragged

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 34 -- !!",
    "It's THEY'RE we'Ve 'tis",
    "two  spaces,\u00a0no-break \u2003 em \u3000\n  indent\r\n",
    "Ärger ÉCOLE İstanbul ß",
    "日本語のテキスト 🚚🚚 e\u0301",
    "nul\0byte and <|endoftext|> inside",
    "a" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row id key hash found size label cell content page draw lines kept n_dropped score a.b".split()


def prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ra tu ne so vi de pa"
) -> str:
    """Generate text of random words built from the given syllables."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_text_batch(texts: Iterable[str | bytes | None]) -> Ragged:
    """Convert texts to the ragged array format that Spark tasks operate on."""
    return Ragged.of_binary(pa.array(list(texts), pa.binary()))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_type: pa.DataType = pa.int64()
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], id_type),
        "text": pa.array([row[1] for row in rows], "str"),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def with_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Append the extra column values that ``make_documents_df`` adds to each row."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]


def vocabulary_path(file_name: str) -> Path:
    """Return the path to a public tokenizer vocabulary file."""
    return Path(os.environ["TOKENIZER_DIR"], file_name)
