"""Sample-data tests for the named corpus queries not covered by other test modules."""

import hashlib

import pyarrow.parquet as pq

from tallyhouse.llm import queries
from tallyhouse.llm.pii.candidates import PII_KINDS
from tests.compare import assert_same_rows, collect_rows
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_simhash import reference_simhash


def read_texts_by_id(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_tokenization_round_trips_every_document(spark, sample_dir):
    result = queries.sentencepiece_round_trip(spark, sample_dir)
    assert_same_rows(
        result.select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id in read_texts_by_id(sample_dir)],
    )


def test_counts_and_lists_pii_in_standard_formats(spark, sample_dir):
    texts = read_texts_by_id(sample_dir)
    rows = collect_rows(queries.personal_data(spark, sample_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, reported_spans in rows:
        spans = reference_pii_spans(texts[doc_id])
        expected_spans = [
            f"{PII_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        ]
        assert counts == [sum(span[1] == kind for span in spans) for kind in range(4)]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(reported_spans.split(",")) and bool(
            expected_spans
        ) == bool(reported_spans)


def test_fingerprints_are_16_hex_digits(spark, sample_dir):
    texts = read_texts_by_id(sample_dir)
    rows = collect_rows(queries.simhash_groups(spark, sample_dir))
    assert len(rows) == len(texts) and all(
        min_doc_id <= doc_id for doc_id, _, min_doc_id in rows
    )
    assert all(
        fingerprint == f"{reference_simhash(texts[doc_id]):016x}"
        for doc_id, fingerprint, _ in rows[::10]
    )


def test_every_page_gets_a_verdict(spark, sample_dir):
    rows = collect_rows(
        queries.url_verdicts(spark, sample_dir).select(
            "rule", "verdict", "bad_rate_bound", "bad_rate"
        )
    )
    assert len(rows) == pq.read_metadata(f"{sample_dir}/pages.parquet").num_rows
    for rule, verdict, bound, rate in rows:
        assert (
            verdict == queries.URL_RULES.get(rule, "block" if bound > 0.5 else "allow")
            and 0 < bound < rate < 1
        )
