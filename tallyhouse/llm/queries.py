"""Queries that run each corpus operator with its default settings on a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallyhouse.llm.corpus import load_tokenizer, read_table
from tallyhouse.llm.decontamination.leaks import contamination_report
from tallyhouse.llm.language_id import LanguageModel
from tallyhouse.llm.lm.scoring import score_documents
from tallyhouse.llm.pages.extraction import extract_main_text
from tallyhouse.llm.pages.reputation import compute_host_reputation
from tallyhouse.llm.pages.url_filter import ALLOW, BLOCK, classify_urls
from tallyhouse.llm.pages.urls import extract_path
from tallyhouse.llm.pii.detector import default_detector
from tallyhouse.llm.simhash.dedup import find_near_duplicate_groups
from tallyhouse.llm.substring_dedup import remove_duplicate_substrings

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode back to the original text."""
    return load_tokenizer(spark).tokenize(_read_documents(spark, data_dir)).drop("text")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on six of seven folds of the corpus."""
    return score_documents(_read_documents(spark, data_dir), held_out=_fold_id(7) == 2)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the standard-format spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    findings_df = default_detector().find(_read_documents(spark, data_dir))
    counts = map(count_spans, ("email", "ip", "card", "phone"))
    digest = sha2(serialize_spans(certain_spans), 256).alias("base_sha256")
    return findings_df.select(
        "doc_id", *counts, digest, serialize_spans(col("spans")).alias("spans")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using :data:`URL_RULES`, falling back to host reputation.

    A page counts as bad if its URL path ends with the ID of a document labelled toxic or low quality. Pages with no
    matching labelled document do not contribute to the reputation.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        extract_path(col("url")), r"/([0-9]+)(?:/|\.html?)?\z", 1
    ).try_cast("long")
    is_bad = F.max((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad")
    labels_df = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    reputation_df = compute_host_reputation(
        pages.withColumn("doc_id", doc_id).join(labels_df, "doc_id", "left")
    )
    classified_df = classify_urls(pages, reputation_df, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(3) == 1
    )
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that exactly match a benchmark passage, with a digest of the matched item IDs."""
    report_df = contamination_report(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        lpad(lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes from each document, with a digest of the remaining words."""
    normalized = trim(
        regexp_replace(
            "kept_text", r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++", " "
        )
    )
    deduped_df = remove_duplicate_substrings(_read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
