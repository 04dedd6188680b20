"""Queries that run the text operators on a directory with the Parquet tables ``documents``, ``labels`` and ``pages``.

Each query applies one operator to a full table and returns digests in place of large outputs.
Where possible, the SQL constants give equivalent DuckDB queries, which the tests use as a reference.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, sha2, substring_index

from haulhouse.llm import (
    exact_dedup,
    jaccard,
    language,
    line_dedup,
    packing,
    quality,
    secret_scan,
    warc,
)
from haulhouse.llm.bpe import BytePairCodec
from haulhouse.llm.runtime import prepare_session, to_utf8_bytes
from haulhouse.sources.scratch import new_folder

# File names relative to the directory in the TOKENIZER_DIR environment variable.
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

COMMON_LINE_REMOVAL_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS number FROM split),
keyed AS (SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
common AS (SELECT key, true AS dropped FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY number) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i : i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS original, unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i : i + 4])::INTEGER + 1] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM marked
"""


def load_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the third of the documents that is held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False)).alias(
        "held_out"
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = packing.chunk_documents(docs, PACKING_TOKENIZER)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, returning one row per piece."""
    return build_packing_plan(load_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network fitted on the training split."""
    docs = load_table(spark, data_dir)
    model = language.train_language_model(docs.where(~held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, returning line counts and a digest of the remaining text."""
    stripped_df = line_dedup.strip_common_lines(load_table(spark, data_dir))
    return stripped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy that exact deduplication retains."""
    return exact_dedup.find_exact_duplicates(load_table(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids and decode it again, returning the token count and digests of both."""
    codec = BytePairCodec(spark, MULTILINGUAL_RANKS)
    encoded_df = load_table(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        expr("length(ids) div 4 AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by at least 80% Jaccard similarity of five-word shingles."""
    return jaccard.find_similarity_groups(load_table(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential locations and a digest of its redacted text, using ``source`` as the path."""
    docs = load_table(spark, data_dir)
    scanner = secret_scan.train_secret_scanner(
        secret_scan.build_corpus_dictionary(docs)
    )
    scanned_df = secret_scan.scan_documents(docs, scanner, path_col="source")
    return scanned_df.withColumn(
        "redacted_sha256", sha2(to_utf8_bytes("text"), 256)
    ).drop("text")


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the quality and toxicity flags to a ``grade``: 0 for low quality, 1 for good quality but toxic, 2 otherwise."""
    return labels.selectExpr(
        "doc_id",
        "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN 2 - toxic END AS grade",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether its probability of the top grade is at least 0.5."""
    docs = load_table(spark, data_dir)
    ratings = labels_to_grades(load_table(spark, data_dir, "labels"))
    model = quality.train_quality_model(docs, ratings.where(~held_out()))
    scored_df = quality.score_documents(docs, model)
    return scored_df.select(
        "doc_id", held_out(), "expected_grade", "tail_probability", "kept"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the record metadata back."""
    pages = load_table(spark, data_dir, "pages")
    output_dir = new_folder(spark, "warc")
    warc.write_warc(pages, output_dir)
    id_type = dict(pages.dtypes)["page_id"]
    return warc.read_warc(spark, output_dir, with_payload=False).select(
        warc.page_id("page-id", id_type).alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.page_id("refers-to-page-id", id_type).alias("refers_to"),
    )
