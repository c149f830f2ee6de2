"""Detect documents that contain passages from a benchmark, given as a table of ``item_id`` and ``text``.

A passage is any window of ``width`` consecutive words in an item. A shorter item forms a single window, and an item
with null text or no words has none. Texts are searched in full regardless of length. Items with the same id are treated
as one. An item with a null id counts as contamination but is omitted from the id lists. Either table may be empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tallyhouse.llm.decontamination.index import PositionalIndex, extract_terms
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    make_temp_column_name,
    join_document_results,
)
from tallyhouse.operators.lookup import Lookup
from tallyhouse.sources.scratch import workspace

WINDOW_WORDS, MAX_GAP = 10, 2


def find_leaks(
    index: PositionalIndex,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Find every occurrence of a benchmark window in the indexed corpus.

    Returns ``item_id``, the document key, and ``start``, ``end`` and ``gap`` measured in words.
    """
    if width < 1:
        raise ValueError("width must be at least 1.")
    items = benchmark.select("item_id", extract_terms("text").alias("words")).filter(
        size("words") > 0
    )
    starts = explode(sequence(lit(1), greatest(size("words") - width + 1, lit(1))))
    windows = items.withColumn("first", starts).select(
        "item_id", F.slice("words", "first", width).alias("terms")
    )
    phrase_id = unhex(md5(array_join("terms", " ")))
    with workspace(benchmark.sparkSession, "leaks") as scratch:
        windows = scratch.stage(
            windows.distinct().withColumn("phrase_id", phrase_id), "windows"
        )
        matches = index.search(windows.select("phrase_id", "terms").distinct(), max_gap)
        item_lookup = Lookup(windows.select("phrase_id", "item_id"), "phrase_id")
        return scratch.keep(
            item_lookup.attach(matches, "inner").drop("phrase_id"), "leaks"
        )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Return contamination metrics for each input row, including duplicates and null ids. Extra columns are ignored.

    ``n_words`` is the word count (0 for null text) and ``n_hit`` is the number of words covered by exact window
    matches. ``item_ids`` lists the exactly matched items as sorted strings. ``near_item_ids`` lists the items that
    match only with up to ``max_gap`` words inserted.
    """
    is_exact = col("gap") == 0
    item_id = col("item_id").cast("string")
    spans = collect_set(when(is_exact, struct("start", "end")))
    hit_positions = array_distinct(
        flatten(transform(spans, lambda span: sequence(span["start"], span["end"] - 1)))
    )
    exact_item_ids = collect_set(when(is_exact, item_id))
    with workspace(docs.sparkSession, "decontamination") as scratch:
        index = PositionalIndex.build(docs, scratch.path("index"))
        leaks = (
            find_leaks(index, benchmark, width, max_gap)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                size(hit_positions).cast("long").alias("n_hit"),
                sort_array(exact_item_ids).alias("item_ids"),
                sort_array(array_except(collect_set(item_id), exact_item_ids)).alias(
                    "near_item_ids"
                ),
            )
        )
        report = _with_null_safe_key(select_keyed_text(docs).drop("text"))
        for metrics in (index.lengths(), leaks):
            report = report.join(_with_null_safe_key(metrics), "key", "left")
        empty_array = array().cast("array<string>")
        report = report.select(
            "key.doc_id",
            *[coalesce(name, lit(0)).alias(name) for name in ("n_words", "n_hit")],
            *[
                coalesce(name, empty_array).alias(name)
                for name in ("item_ids", "near_item_ids")
            ],
        )
        return scratch.keep(report, "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, max_gap: int = 0
) -> DataFrame:
    """Drop rows that contain a benchmark window with up to ``max_gap`` words inserted. Other rows are unchanged."""
    flag_col = make_temp_column_name()
    with workspace(docs.sparkSession, "decontamination") as scratch:
        leaks = find_leaks(
            PositionalIndex.build(docs, scratch.path("index")),
            benchmark,
            width,
            max_gap,
        )
        contaminated = scratch.keep(
            leaks.select(*DOCUMENT_KEY, lit(True).alias(flag_col)).distinct(),
            "contaminated",
        )
    return (
        join_document_results(docs, contaminated)
        .filter(col(flag_col).isNull())
        .drop(flag_col)
    )


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Replace the document key columns with a struct join key, whose fields match even when they are null."""
    return df.withColumn("key", struct(*DOCUMENT_KEY)).drop(*DOCUMENT_KEY)
