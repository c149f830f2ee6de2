"""Multi-pattern substring search using equi-joins, for inputs too large to cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_prepend,
    arrays_zip,
    col,
    explode,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
)

from tallyhouse.operators.costly import ensure_min_partitions
from tallyhouse.operators.lookup import Lookup
from tallyhouse.sources.scratch import stage

# Each term is indexed by a prefix (its anchor), using the largest of these widths that fits the term.
ANCHOR_WIDTHS = (1, 4)
# Sliding window size in characters. Matches for longer terms are verified against the full text.
WINDOW = 32


def find_terms(df: DataFrame, column: str, terms: DataFrame) -> DataFrame:
    """Join each row once to every ``term`` contained in its text ``column``. Terms must be distinct and non-empty.

    At each text position, the prefix determines the candidate term lengths, and substrings of those lengths are
    joined to the terms. The cost per position therefore depends on the number of distinct lengths, not on the text
    length or the number of terms sharing a prefix. Windows carry a row id instead of the full text.
    """
    substring = col("_piece")
    window = col("_window")
    width = col("_width")
    term_prefixes = terms.select("term", left("term", lit(WINDOW)).alias("_piece"))
    anchor_width = array_max(
        F.filter(lit(list(ANCHOR_WIDTHS)), lambda w: w <= length(substring))
    )
    anchors = term_prefixes.select(
        left(substring, anchor_width).alias("_anchor"),
        length(substring).alias("_length"),
    ).distinct()

    texts = stage(df.withColumn("_row", monotonically_increasing_id()), "texts")
    window_prefixes = (
        _sorted_windows(ensure_min_partitions(texts.select("_row", column)), column)
        .withColumn("_width", explode(lit(list(ANCHOR_WIDTHS))))
        .filter(width <= length(window))
        .withColumn("_anchor", left(window, width))
    )
    candidates = (
        Lookup(anchors, "_anchor")
        .attach(window_prefixes, "inner")
        .filter(col("_length") <= length(window))
        .withColumn("_piece", left(window, "_length"))
        # Windows sharing a prefix are adjacent in sort order, so this deduplicates substrings within a text.
        .filter(~col("_window_before").startswith(substring))
    )
    matches = (
        Lookup(term_prefixes, "_piece")
        .attach(candidates, "inner")
        .select("_row", substring, "term")
        .join(texts, "_row")
    )
    return matches.filter(
        (substring == col("term")) | col(column).contains(col("term"))
    ).select(*df.columns, "term")


def _sorted_windows(df: DataFrame, column: str) -> DataFrame:
    """Return one row per distinct window of each text, with the previous window in sort order."""
    windows = regexp_extract_all(column, lit(rf"(?s)(?=(.{{1,{WINDOW}}}))."), 1)
    adjacent_pairs = arrays_zip(
        "_window", array_prepend("_window", "").alias("_window_before")
    )
    windows_df = df.withColumn("_window", sort_array(array_distinct(windows)))
    return windows_df.select("_row", inline(adjacent_pairs))
