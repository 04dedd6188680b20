"""Test the pipeline end to end on a small corpus with injected test cases. All texts and credentials are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from haulhouse.llm.secret_scan import REDACTION
from tests.helpers import assert_rows_equal
from tests.llm.corpus import prose
from tests.llm.test_packing import validate_and_count_sequences, expected_pieces
from tests.llm.test_secret_scan import FAKE_HEX_TOKEN

SYLLABLES = {"aa": "ka lo mi ra tu", "bb": "sch ung ei ver zu"}


def test_empty_corpus_produces_empty_output(spark, sample, tmp_path):
    pq.write_table(
        pq.read_schema(f"{sample}/documents.parquet").empty_table(),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path, monkeypatch):
    languages = {doc_id: ("aa", "bb")[doc_id % 2] for doc_id in range(40)}
    clean_texts = {
        doc_id: prose(doc_id, 60 + 40 * doc_id, SYLLABLES[lang])
        for doc_id, lang in languages.items()
    }
    texts = {
        doc_id: f"Home | About\n{text}" if doc_id < 12 else text
        for doc_id, text in clean_texts.items()
    }
    texts[20] += f' token = "{FAKE_HEX_TOKEN}"'
    texts |= {
        50: None,
        51: "12345",
        52: "home | about",
        53: clean_texts[2],
        54: f"{clean_texts[30]} one more",
    }
    columns = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "lang": list(map(languages.get, texts)),
    }
    columns |= {
        "source": pa.nulls(len(texts), "str"),
        "n_chars": [len(text or "") for text in texts.values()],
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")

    monkeypatch.setattr(
        corpus_pipeline, "new_folder", lambda *_: str(tmp_path / "stages")
    )
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    stages = [
        pq.read_table(tmp_path / "stages" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.column_names == list(columns) for stage in stages)
    after_lang_filter, after_line_dedup, after_dedup, after_redaction = (
        set(stage["doc_id"].to_pylist()) - set(clean_texts) for stage in stages
    )
    assert (
        after_lang_filter - {52},
        after_line_dedup,
        after_dedup,
        after_redaction,
    ) == ({53, 54}, {53, 54}, set(), set())

    clean_texts[20] += f' token = "{REDACTION}"'
    remaining_rows = [
        (row["doc_id"], row["text"], row["n_chars"]) for row in stages[-1].to_pylist()
    ]
    assert_rows_equal(
        remaining_rows,
        [(doc_id, text, len(text)) for doc_id, text in clean_texts.items()],
    )
    assert_rows_equal(
        [row[:4] for row in packed_rows],
        [piece[:4] for piece in expected_pieces(list(clean_texts.items()), 2048)],
    )
    assert validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 2048
    ) < len(packed_rows)
