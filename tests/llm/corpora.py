"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with skewed word frequencies. Texts from different seeds share no long passages."""
    rng = Random(seed)
    return " ".join(
        _make_word(int(vocabulary ** rng.random())) for _ in range(num_words)
    )


def _make_word(word_id: int) -> str:
    return "".join(ascii_lowercase[int(digit)] for digit in str(word_id)) + "x"


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "Ünï ÇODE\u00a0glued \U0001f600 nul\x00l İ"),
    (904, generate_text(904, 40_000)),
    (905, "z" * 50_000),
    (906, generate_text(906, 50)),
    (906, generate_text(906, 50)),
    (906, generate_text(907, 50)),
    (None, generate_text(908, 50)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: list[tuple], conflicting_columns: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame of IDs and texts, with a dummy column per name in ``conflicting_columns``."""
    ids, texts = zip(*rows) if rows else ((), ())
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return df.repartition(3).select(
        "*", *[lit("in the way").alias(name) for name in conflicting_columns.split()]
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
