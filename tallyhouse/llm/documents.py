"""Shared helpers for operators on document tables with ``doc_id`` and ``text`` columns."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tallyhouse.operators.lookup import Lookup

# Results are joined to documents on id and text hash, so that null or duplicate ids do not cause incorrect matches.
DOCUMENT_KEY = ("doc_id", "text_key")


def sanitize_text(column: str | Column = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the :data:`DOCUMENT_KEY` columns and the sanitized ``text``."""
    return docs.select(
        "doc_id",
        F.hash(sanitize_text()).alias("text_key"),
        sanitize_text().alias("text"),
    )


def get_doc_id_type(docs: DataFrame) -> str:
    """Return the SQL type of ``doc_id``."""
    return docs.select("doc_id").dtypes[0][1]


def make_temp_column_name() -> str:
    """Generate a unique column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing columns with the same names. The struct is evaluated once."""
    temp_col = make_temp_column_name()
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, a materialized table with one row per :data:`DOCUMENT_KEY`.

    Non-key result columns replace columns with the same names and are null for unmatched documents. The text is
    shuffled only if ``results`` is too large to broadcast.
    """
    text_key_col = make_temp_column_name()
    result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    keyed_docs = docs.drop(*result_cols).withColumn(
        text_key_col, F.hash(sanitize_text())
    )
    return (
        Lookup(results, *DOCUMENT_KEY)
        .attach(keyed_docs, on=["doc_id", text_key_col], hot=())
        .drop(text_key_col)
    )
