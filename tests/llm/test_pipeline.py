import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.llm.corpus import load_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

QUESTION = generate_text(1, 14)
COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "score": pa.string(),
    "n_chars": pa.int64(),
}


def run(spark, data_dir, rows):
    docs = [
        dict(zip(COLUMN_TYPES, (doc_id, text, doc_id and "en", "in the way", None)))
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, pa.schema(COLUMN_TYPES)),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [
        (1, generate_text(2, 80)),
        *dict.fromkeys(row for row in EDGE_CASE_ROWS if (row[1] or "").strip()),
    ]
    # The email address is synthetic test data.
    pii_row = (2, f"{generate_text(3, 40)} ann@example.org")
    rejected_rows = [
        (3, "1234 5678 !"),
        (4, generate_text(2, 80).upper()),
        (5, f"{generate_text(4, 40)} {QUESTION}"),
    ]
    result = run(
        spark, tmp_path, [clean_rows[0], pii_row, *rejected_rows, *EDGE_CASE_ROWS]
    )

    assert result.columns == [*COLUMN_TYPES, "token_ids", "n_tokens", "round_trip"]
    expected = [*clean_rows, (2, f"{generate_text(3, 40)} [EMAIL]")]
    actual = result.select(
        "doc_id", load_tokenizer(spark).decode("token_ids"), "score", "n_chars"
    )
    assert_same_rows(
        actual, [(doc_id, text, "in the way", len(text)) for doc_id, text in expected]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, []).isEmpty()
