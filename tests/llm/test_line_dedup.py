"""Test line deduplication against hand-computed results and reference SQL."""

import pyarrow.parquet as pq
import pytest

from haulhouse.llm import line_dedup, queries, runtime
from haulhouse.llm.line_dedup import LineIndex
from haulhouse.sources.ledger import CommitLog
from tests.helpers import assert_rows_equal, run_sql, spark_settings
from tests.llm.corpus import make_documents_df, with_extra_columns

LONG_TEXT = "\n".join(f"line {i}" for i in range(50_000))
INPUT_ROWS = [
    (1, "Menu\nfirst\n\nÉcole\ntwice\ntwice"),
    (2, " \tMENU\r\nsecond\n\nécole\ntwice\nmenu"),
    (3, "menu \n\nÉcole\n"),
    (3, "same id\nmenu"),
    (None, "menu\n "),
    (4, None),
    (5, ""),
    (6, f"{LONG_TEXT}\nmenu"),
    *[(7, "repeated row")] * 3,
]
EXPECTED_ROWS = [
    (1, 6, 1, "first\n\nÉcole\ntwice\ntwice"),
    (2, 6, 2, "second\n\nécole\ntwice"),
    (3, 4, 0, "menu \n\nÉcole\n"),
    (3, 2, 1, "same id"),
    (None, 2, 1, " "),
    (4, 1, 0, ""),
    (5, 1, 0, ""),
    (6, 50_001, 1, LONG_TEXT),
    *[(7, 1, 1, "")] * 3,
]


def test_removes_common_lines_from_every_document(spark):
    assert_rows_equal(
        line_dedup.strip_common_lines(
            make_documents_df(spark, INPUT_ROWS), min_documents=3, batches=2
        ),
        EXPECTED_ROWS,
    )


def test_preserves_columns_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    retained_rows = [
        (doc_id, text) for doc_id, _, n_dropped, text in EXPECTED_ROWS if text.strip()
    ] + [(4, None), (5, "")]
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            line_dedup.drop_common_lines(
                make_documents_df(spark, INPUT_ROWS), min_documents=3, batches=1
            ),
            with_extra_columns(retained_rows),
        )


def test_handles_empty_input(spark):
    assert line_dedup.strip_common_lines(
        make_documents_df(spark, []), batches=2
    ).isEmpty()


def test_index_appends_sorted_runs_across_jobs_and_failed_commits(
    spark, tmp_path, monkeypatch
):
    def open_index() -> LineIndex:
        return LineIndex(
            spark, str(tmp_path), min_documents=4, buckets=2, runs_per_level=2
        )

    def make_batch(batch_id: int):
        return make_documents_df(
            spark,
            [
                (doc_id, f"footer\nown {batch_id} {doc_id}\nper batch {doc_id}")
                for doc_id in range(2)
            ],
        )

    def read_run_hashes(run: line_dedup.SortedRun) -> list[list[bytes]]:
        return [
            pq.read_table(file)["hash"].to_pylist()
            for file in tmp_path.glob(f"*/{run.name}/*.parquet")
        ]

    for batch_id in (0, 0, 1):
        open_index().add(make_batch(batch_id), str(batch_id))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(CommitLog, "append", None)
        open_index().add(make_batch(2), "2")
    open_index().add(make_batch(2), "2")

    index = open_index()
    assert [run.level for run in index.runs] == [1, 0]
    assert all(
        hashes == sorted(hashes)
        for run in index.runs
        for hashes in read_run_hashes(run)
    )
    # The footer reached min_documents before the last batch was added, so that batch's run omits it.
    assert [sum(map(len, read_run_hashes(run))) for run in index.runs] == [7, 4]
    assert_rows_equal(
        index.strip(make_batch(9)),
        [(doc_id, 3, 1, f"own 9 {doc_id}\nper batch {doc_id}") for doc_id in range(2)],
    )
    with pytest.raises(ValueError, match="up to 4"):
        LineIndex(spark, str(tmp_path))


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, queries.COMMON_LINE_REMOVAL_SQL)
    assert any(row.n_dropped for row in expected)
    assert_rows_equal(queries.common_line_removal(spark, sample), expected)
