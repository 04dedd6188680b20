"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from haulhouse.llm import jaccard, language, line_dedup, queries, secret_scan
from haulhouse.sources.scratch import new_folder
from haulhouse.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no majority language among the corpus languages."""
    return language.filter_by_language(
        docs_df, language.train_language_model(docs_df.where(~queries.held_out()))
    )


def remove_common_lines(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents, and drop documents that contain only such lines."""
    return _update_char_counts(line_dedup.drop_common_lines(docs_df))


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs_df)


def remove_secrets(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker, without dropping any documents."""
    scanner = secret_scan.train_secret_scanner(
        secret_scan.build_corpus_dictionary(docs_df)
    )
    return _update_char_counts(
        secret_scan.redact_secrets(docs_df, scanner, path_col="source")
    )


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return queries.build_packing_plan(docs_df)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    scratch_dir = new_folder(spark, "corpus")
    docs_df = queries.load_table(spark, sf_dir)
    for name, stage in STAGES:
        docs_df = write_table(stage(spark, docs_df, sf_dir), f"{scratch_dir}/{name}")
    return docs_df


def _update_char_counts(docs_df: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text``, keeping the existing count where the text is null."""
    return docs_df.withColumn(
        "n_chars",
        coalesce(length("text"), "n_chars").cast(docs_df.schema["n_chars"].dataType),
    )
