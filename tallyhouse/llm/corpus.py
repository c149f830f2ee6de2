"""Input loaders for the named queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.tokenizer.unigram import UnigramTokenizer, read_tokenizer

TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> UnigramTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, a local path or URI that defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    base_uri = (
        tokenizer_dir
        if "://" in tokenizer_dir
        else f"file://{Path(tokenizer_dir).resolve()}"
    )
    return read_tokenizer(spark, f"{base_uri}/{TOKENIZER_FILE}")
