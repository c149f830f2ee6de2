"""Preprocessing pipeline that converts raw documents into token IDs for training.

Each stage takes the session, the previous stage's output, and the input data directory. All stages except the last
preserve their input columns. IDs and texts may be null or duplicated, and the table may be empty.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.corpus import load_tokenizer, read_table
from tallyhouse.llm.decontamination.leaks import drop_contaminated
from tallyhouse.llm.language_id import LanguageModel
from tallyhouse.llm.pii.detector import default_detector
from tallyhouse.llm.simhash.dedup import drop_near_duplicates
from tallyhouse.session import get_session, set_config_defaults
from tallyhouse.sources.scratch import workspace

# Executors retain the off-heap memory of their largest Arrow batches, which can starve a later heap-intensive stage.
# Stages are evaluated lazily, so those that run Python leave this config set on the session after they return.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` column, and drop texts with no letters or no clear language."""
    set_config_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return LanguageModel.fit(docs).accept(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    set_config_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags, and recompute ``n_chars`` if the column exists."""
    set_config_defaults(spark, SMALL_ARROW_BATCH_CONF)
    redacted = default_detector().redact(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's ``token_ids``, its token count, and a flag for whether decoding reproduces the text."""
    set_config_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return load_tokenizer(spark).tokenize(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact_personal_data),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result so executor loss does not rerun a stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage_fn) = STAGES
    with workspace(spark, "corpus-pipeline") as scratch:
        for name, stage_fn in upstream_stages:
            docs = scratch.stage(stage_fn(spark, docs, sf_dir), name)
        return scratch.keep(final_stage_fn(spark, docs, sf_dir), final_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and tokenise a corpus."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the result")
    options = parser.parse_args()
    run(get_session(), options.data_dir).write.parquet(options.out)
