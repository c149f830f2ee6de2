"""Read CSV files as record-aligned text splits, so that multiple tasks can process one file in parallel.

A task that starts mid-file cannot know whether it is inside a quoted field, so it computes each chunk's final quote
state for both cases. Chaining these state transitions gives the actual state at every chunk. Only the chunks around a
boundary that falls inside quotes are then shuffled and reassembled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lag,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from tallyhouse.functions.csv_text import quotes_are_closed, extract_quoted_record_tail
from tallyhouse.operators.lookup import Lookup
from tallyhouse.sources.parquet_files import store_parquet
from tallyhouse.sources.scratch import new_scratch_path


def read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each file as one ``text`` row with ``has_header`` set. Intended for files too small to be worth splitting."""
    return spark.read.text(paths, wholetext=True).select(
        col("value").alias("text"), lit(True).alias("has_header")
    )


def read_file_splits(spark: SparkSession, paths: list[str], line_end: str) -> DataFrame:
    """Read each file as ``text`` rows split at ``line_end``. ``has_header`` flags the split with the first record."""
    annotated_chunks = _add_quote_state(_read_chunks(spark, paths, line_end))
    chunks = store_parquet(
        annotated_chunks, new_scratch_path(spark, "csv-chunks"), compression="zstd"
    )
    boundaries = Lookup.staged(_find_split_boundaries(chunks), "chunk")
    text = col("text")
    offset = col("moved")
    no_header = lit(False)
    aligned_chunks = boundaries.not_matching(chunks, hot=()).select(
        text, no_header.alias("has_header")
    )

    head = struct(
        col("piece_before").alias("piece"),
        left(text, offset).alias("part"),
        no_header.alias("leads"),
    )
    tail = struct(
        "piece",
        substr(text, offset + 1).alias("part"),
        col("has_header").alias("leads"),
    )
    parts = boundaries.attach(chunks, "inner", hot=()).select(
        "file", "start", "chunk", inline(array(head, tail))
    )
    sorted_parts = sort_array(collect_list(struct("start", "chunk", "part")))["part"]
    merged = (
        parts.groupBy("file", "piece")
        .agg(array_join(sorted_parts, ""), F.max("leads"))
        .drop("file", "piece")
    )
    # The line reader already stripped the file's BOM. Prepend a blank line so a later U+FEFF is not mistaken for it.
    return aligned_chunks.union(merged).withColumn("text", concat(lit("\n"), "text"))


def _read_chunks(spark: SparkSession, paths: list[str], line_end: str) -> DataFrame:
    """Read chunks of consecutive lines. ``start`` and ``chunk`` define their order within each ``file``."""

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in batches:
            files = lines["file"].to_numpy()
            starts = lines["start"].to_numpy()
            offsets = np.flatnonzero(
                np.append(True, (files[1:] != files[:-1]) | (starts[1:] != starts[:-1]))
            )
            line_groups = pa.LargeListArray.from_arrays(
                np.append(offsets, len(lines)), lines["value"]
            )
            texts = pc.binary_join(
                line_groups, pa.scalar(line_end, lines["value"].type)
            )
            yield pa.record_batch(
                {"file": files[offsets], "start": starts[offsets], "text": texts}
            )

    metadata_cols = [
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
    ]
    return (
        spark.read.text(paths, lineSep=line_end)
        .select(*metadata_cols, "value")
        .mapInArrow(join_lines, "file bigint, start bigint, text string")
        .withColumns(
            {
                "text": concat("text", lit(line_end)),
                "chunk": monotonically_increasing_id(),
            }
        )
    )


def _add_quote_state(chunks: DataFrame) -> DataFrame:
    """Flag whether each chunk ends inside quotes when it starts outside them (``opens``) or inside (``stays_open``)."""
    text = col("text")
    has_quotes = text.contains('"')
    return chunks.withColumns(
        {
            "opens": has_quotes & ~quotes_are_closed(concat(lit("\n"), text)),
            "stays_open": ~has_quotes | ~quotes_are_closed(concat(lit('"'), text)),
            "head_length": when(
                has_quotes, length(extract_quoted_record_tail(text))
            ).otherwise(0),
            "length": length(text),
            "has_text": text.rlike(r"[^ \t\r\n]"),
        }
    )


def _find_split_boundaries(chunks: DataFrame) -> DataFrame:
    """Find chunks with a header or a partial record, and the number of characters to move to the previous split.

    The windows process only one small row per chunk of a file. Each chunk sets, preserves or toggles the quote state.
    """
    file_window = Window.partitionBy("file").orderBy("start", "chunk")
    opens = col("opens")
    stays_open = col("stays_open")
    in_quotes = col("starts_inside")
    base_state = last(
        when(opens == stays_open, opens != col("flipped")), ignorenulls=True
    ).over(file_window)
    starts_split = ~in_quotes | (col("head_length") > 0)
    return (
        chunks.withColumn(
            "flipped", count_if(opens & ~stays_open).over(file_window) % 2 == 1
        )
        .withColumn("ends_inside", coalesce(base_state, lit(False)) != col("flipped"))
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(file_window))
        .withColumn("piece", count_if(starts_split).over(file_window))
        .withColumn(
            "has_header",
            col("has_text") & (count_if("has_text").over(file_window) == 1),
        )
        .filter(in_quotes | col("ends_inside") | col("has_header"))
        .select(
            "chunk",
            "piece",
            "has_header",
            (col("piece") - starts_split.cast("int")).alias("piece_before"),
            when(~in_quotes, 0)
            .when(starts_split, col("head_length"))
            .otherwise(col("length"))
            .alias("moved"),
        )
    )
