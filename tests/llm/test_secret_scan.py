"""Test secret scanning on held-out findings. All credentials here are fake test values and grant no access."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from haulhouse.llm import queries, secret_scan
from haulhouse.llm.forest import RandomForest
from haulhouse.llm.secret_candidates import PREFILTER_PATTERN, find_candidates
from haulhouse.llm.secret_examples import generate_synthetic_findings
from tests.helpers import assert_rows_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_extra_columns,
)

DICTIONARY = "about annual before company during market notes release report server summer update water which".split()
FAKE_HEX_TOKEN = "9f3c1a7e5b20d84c6e1f0a93b7d25c48e06a1f7b"
FAKE_API_KEY = "q7Lm2XvB9rTz4KpW8sNd1YhC6fJg3EaU5oIx"

# Each case is (text, secret contained in the text).
SECRET_CASES = [
    (f'é token = "{FAKE_HEX_TOKEN}" next', FAKE_HEX_TOKEN),
    (f"export API_KEY={FAKE_API_KEY}", FAKE_API_KEY),
    (f"use ghp_{FAKE_API_KEY}.", f"ghp_{FAKE_API_KEY}"),
    ("mysql://app:x8Kq2mZp0Rw7@db.invalid/shop", "x8Kq2mZp0Rw7"),
    ("login with password: Tq9!vRz3#k, then wait", "Tq9!vRz3#k"),
]
NON_SECRET_TEXTS = [
    f"fixed in commit {FAKE_HEX_TOKEN}",
    "see annual-report-2019-summer-update",
    "password = ${DB_PASSWORD}",
    'api_key = "your_api_key_here"',
    "token: xxxxxxxxxxxxxxxxxxxx",
    "order 4929183746501928 has shipped",
]


@pytest.fixture(scope="module")
def scanner() -> secret_scan.SecretScanner:
    return secret_scan.train_secret_scanner(DICTIONARY)


def test_random_forest_learns_feature_interactions():
    features = np.random.default_rng(0).normal(size=(1500, 4))
    labels = features[:, 0] * features[:, 1] > 0
    forest = RandomForest.fit(features[:1000], labels[:1000].astype(float), trees=15)
    assert np.mean((forest.probabilities(features[1000:]) > 0.5) == labels[1000:]) > 0.9


def test_precision_and_recall_on_held_out_findings(scanner):
    findings = list(generate_synthetic_findings(prose(1, 300).split(), 1500, seed=1))
    cases = [
        [finding[field] for field in ("kind", "value", "before", "after", "path")]
        for finding in findings
    ]
    flagged = (
        scanner.forest.probabilities(
            np.array([scanner.describer.features(*case) for case in cases])
        )
        >= 0.5
    )
    is_secret = np.array([finding["is_secret"] for finding in findings])
    assert is_secret.mean() < 0.55
    assert is_secret[flagged].mean() > 0.95
    assert flagged[is_secret].mean() > 0.95
    assert all(
        re.search(PREFILTER_PATTERN, before + value + after)
        for _, value, before, after, _ in cases
    )


@pytest.mark.parametrize(
    "unit", ["a", "a1", "sk-", "eyJ-", "token=", "://a:", "-----BEGIN PRIVATE KEY-----"]
)
def test_patterns_avoid_catastrophic_backtracking_on_repetitive_text(unit):
    text = unit * (300_000 // len(unit))
    assert sum(len(candidate.value) for candidate in find_candidates(text)) <= len(text)


def test_redacts_secrets_and_preserves_other_content(spark, scanner):
    secret_cases = [
        *SECRET_CASES,
        (
            f"{prose(1, 100_000)} secret={FAKE_API_KEY} and secret={FAKE_API_KEY}",
            FAKE_API_KEY,
        ),
    ]
    clean_rows = [
        (None, text) for text in (*NON_SECRET_TEXTS, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS)
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(text for text, _ in secret_cases), *clean_rows]
    )
    redacted_rows = enumerate(
        text.replace(secret, secret_scan.REDACTION) for text, secret in secret_cases
    )
    assert_rows_equal(
        secret_scan.redact_secrets(docs_df, scanner, path_col="a.b"),
        with_extra_columns([*redacted_rows, *clean_rows]),
    )

    scan_results = (
        secret_scan.scan_documents(docs_df, scanner).where("n_candidates > 0").collect()
    )
    expected_counts = [
        *((doc_id, 1, 1) for doc_id in range(len(SECRET_CASES))),
        (len(SECRET_CASES), 2, 2),
        *[(None, 1, 0)] * len(NON_SECRET_TEXTS),
    ]
    assert_rows_equal([row[:3] for row in scan_results], expected_counts)
    assert [
        secret[:3] for row in scan_results if row.doc_id == 0 for secret in row.secrets
    ] == [(11, 51, "assigned_value")]
    assert secret_scan.scan_documents(make_documents_df(spark, []), scanner).isEmpty()


def test_learns_path_features_from_labelled_findings(spark):
    docs_df = spark.range(300).selectExpr(
        "id AS doc_id",
        "'token=' || md5(string(id)) AS text",
        "CASE id % 2 WHEN 0 THEN 'tests/a.py' END AS file",
    )
    labelled_df = secret_scan.list_candidates(
        docs_df.where("doc_id < 200"), path_col="file"
    )
    labelled_df = labelled_df.withColumn(
        "is_secret", expr("if(doc_id > 0, path = '', NULL)")
    )
    trained_scanner = secret_scan.train_secret_scanner(
        [], labelled_df, with_starter_findings=False
    )
    result_df = secret_scan.scan_documents(
        docs_df.where("doc_id >= 200"), trained_scanner, path_col="file"
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_secrets"),
        [(doc_id, doc_id % 2) for doc_id in range(200, 300)],
    )


def test_dictionary_includes_frequent_words_and_excludes_key_like_tokens(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "Water water, WATER it abcd1efgh once"),
            (2, "abcd1efgh it früh früh"),
            (3, None),
        ],
    )
    assert secret_scan.build_corpus_dictionary(docs_df) == ["früh", "water"]
    assert secret_scan.build_corpus_dictionary(docs_df, max_words=2) == ["water"]
    assert secret_scan.build_corpus_dictionary(make_documents_df(spark, [])) == []


def test_query_secret_counts_match_reference_regex(spark, sample):
    secret_count_expr = """len(regexp_extract_all(text, '(?i)token = "[0-9a-f]{40}|password=[0-9a-f]{18}|(?-i)AKIA\\w{16}'))"""
    expected = run_sql(
        sample, f"SELECT doc_id, {secret_count_expr} AS n_secrets FROM documents"
    )
    assert any(row.n_secrets for row in expected)
    assert_rows_equal(
        queries.secret_findings(spark, sample).select("doc_id", "n_secrets"), expected
    )
