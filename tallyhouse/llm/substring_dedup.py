"""Substring deduplication: remove repeated passages from a corpus using Rabin-Karp hashes of sliding word windows.

Detection shuffles only hashes and positions. Each window has two independent hashes: one selects its shard, and the
other, a 64-bit hash, identifies it within that shard. With 30 million windows per shuffle partition, the false positive
rate is about one window in 10^12, regardless of corpus size.

A first pass finds the most frequent windows. These need no further counting and are salted across all shards, so even
a passage that makes up a third of the corpus causes no skew. Shard assignment never depends on row order, so a task
retried after an executor failure sends each shard the same data as before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    transform,
    xxhash64,
)

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    to_list_array,
    concat_ranges,
)
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    get_doc_id_type,
    select_keyed_text,
    sanitize_text,
    with_struct_fields,
    join_document_results,
)
from tallyhouse.llm.hashing import OTHER_BASE, rolling_hashes, mix_hashes, hash_words
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import workspace

WINDOW_WORDS = 35
# Maximum number of frequent window hashes to broadcast (8 MB). Affects only load balancing, never the result.
MAX_FREQUENT = 1 << 20

_CHUNK_BYTES = 4 << 20


def remove_duplicate_substrings(
    docs: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that occurs more than once, within or across documents.

    Adds ``n_words``, ``n_removed``, ``kept_text`` and the removed word intervals ``cut_starts`` and ``cut_ends``,
    replacing existing columns with those names. Words are split on ASCII whitespace, and the remaining text keeps its
    original formatting.

    All occurrences are removed, including the first and those in duplicate rows. Null text is treated as empty, text
    with fewer than ``width`` words is unchanged, and there is no length limit. IDs may be null or duplicated, and the
    input may be empty.
    """
    with workspace(docs.sparkSession, "repeats") as scratch:
        intervals_df = scratch.keep(
            repeated_intervals(docs, width), "repeated-intervals"
        )
    empty_array = array().cast("array<int>")
    joined_df = join_document_results(docs, intervals_df)
    joined_df = joined_df.withColumns(
        {name: coalesce(name, empty_array) for name in ("cut_starts", "cut_ends")}
    )
    remove_udf = arrow_udf(
        _remove_spans_batch, "n_words bigint, n_removed bigint, kept_text string"
    ).asNondeterministic()
    return with_struct_fields(
        joined_df,
        remove_udf(sanitize_text(), "cut_starts", "cut_ends"),
        ["n_words", "n_removed", "kept_text"],
    )


def repeated_intervals(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return the merged duplicate word intervals of each document that has any. ``cut_ends`` values are exclusive."""
    if width < 1:
        raise ValueError("width must be at least 1.")
    starts = col("starts")
    first_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(starts, i - 1) + width, lit(True))
    )
    last_starts = F.filter(
        starts, lambda start, i: coalesce(get(starts, i + 1) > start + width, lit(True))
    )
    return (
        _find_duplicate_windows(docs, width)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("position")).alias("starts"))
        .withColumns(
            {
                "cut_starts": first_starts,
                "cut_ends": transform(last_starts, lambda start: start + width),
            }
        )
        .drop("starts")
    )


def _find_duplicate_windows(docs: DataFrame, width: int) -> DataFrame:
    """Find windows that occur more than once.

    Windows are shuffled as arrays, one row per chunk and shard, which is a third smaller than one row per window.
    """
    num_shards = get_shuffle_partitions(docs.sparkSession)
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_windows(docs, width)
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_windows_by_shard(chunk, width, num_shards, frequent_bc.value)
            for chunk in _iter_chunks(batches)
        )

    fields = {
        "hash": "bigint",
        "known": "boolean",
        "doc_id": get_doc_id_type(docs),
        "text_key": "int",
        "position": "int",
    }
    schema = ", ".join(
        ["shard int", *[f"{name} array<{dtype}>" for name, dtype in fields.items()]]
    )
    return (
        select_keyed_text(docs)
        .withColumn("salt", xxhash64(*DOCUMENT_KEY, spark_partition_id()))
        .mapInArrow(route_to_shards, schema)
        .repartitionById(num_shards, "shard")
        .select("shard", inline(arrays_zip(*fields)))
        .withColumn("copies", count("*").over(Window.partitionBy("hash", "shard")))
        .filter(col("known") | (col("copies") > 1))
    )


def _find_frequent_windows(docs: DataFrame, width: int) -> np.ndarray:
    """Return sorted hashes of windows that each make up at least ``1 / MAX_FREQUENT`` of within-chunk duplicates."""

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            word_hashes, starts, _ = _hash_words(chunk["text"], width)
            hashes, counts = np.unique(
                rolling_hashes(word_hashes, width)[starts], return_counts=True
            )
            yield pa.record_batch(
                {
                    "hash": hashes[counts > 1].view(np.int64),
                    "copies": counts[counts > 1],
                }
            )

    chunk_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_duplicates, "hash bigint, copies bigint"
    )
    with workspace(docs.sparkSession, "frequent-windows") as scratch:
        counts_df = scratch.stage(
            chunk_counts_df.groupBy("hash").agg(F.sum("copies").alias("copies")),
            "counts",
        )
        frequent_df = counts_df.filter(
            col("copies") >= counts_df.agg(F.sum("copies") / MAX_FREQUENT).scalar()
        )
        return np.sort(
            frequent_df.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    )


def _hash_words(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated word hashes, the start index of each window, and the window count per text."""
    word_hashes = [
        hash_words(text.split()) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    lengths = np.array([len(hashes) for hashes in word_hashes])
    window_counts = np.maximum(lengths - width + 1, 0)
    return (
        np.concatenate(word_hashes),
        concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts),
        window_counts,
    )


def _partition_windows_by_shard(
    docs: pa.RecordBatch, width: int, num_shards: int, frequent_hashes: np.ndarray
) -> pa.RecordBatch:
    word_hashes, starts, window_counts = _hash_words(docs["text"], width)
    doc_idx = np.repeat(np.arange(len(docs)), window_counts)
    position = concat_ranges(0, window_counts).astype(np.int32)
    hashes = rolling_hashes(word_hashes, width)[starts]
    is_frequent = _isin_sorted(hashes, frequent_hashes)
    salt = (
        mix_hashes(
            docs["salt"].to_numpy().view(np.uint64)[doc_idx]
            + position.astype(np.uint64)
        )
        * is_frequent
    )
    shard = mix_hashes(
        rolling_hashes(word_hashes, width, OTHER_BASE)[starts] + salt
    ) % np.uint64(num_shards)

    required_idx = np.flatnonzero(~_is_redundant_window(is_frequent, position, width))
    order = required_idx[
        np.argsort(
            shard[required_idx].astype(np.min_scalar_type(num_shards)), kind="stable"
        )
    ]
    sizes = np.bincount(shard[required_idx].view(np.int64))
    nonempty_shards = np.flatnonzero(sizes)
    columns = {
        "hash": (hashes + salt)[order].view(np.int64),
        "known": is_frequent[order],
        "doc_id": docs["doc_id"].take(doc_idx[order]),
        "text_key": docs["text_key"].take(doc_idx[order]),
        "position": position[order],
    }
    packed = {
        name: to_list_array(values, lengths_to_offsets(sizes[nonempty_shards]))
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": nonempty_shards.astype(np.int32), **packed})


def _isin_sorted(hashes: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(hashes), bool)
    return ascending.take(np.searchsorted(ascending, hashes), mode="clip") == hashes


def _is_redundant_window(
    known: np.ndarray, position: np.ndarray, width: int
) -> np.ndarray:
    """Flag known duplicate windows that can be skipped.

    In a run of known duplicates, the first, last and every ``width``-th window already cover all of its words.
    """
    is_interior = (
        known & np.roll(known, 1) & np.roll(known, -1) & (np.roll(position, -1) > 0)
    )
    return is_interior & (position % width > 0)


def _remove_spans_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.large_binary()), starts.to_pylist(), ends.to_pylist())
    fields = [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("kept_text", pa.string()),
    ]
    return pa.array(
        [_remove_spans(text.as_py(), *bounds) for text, *bounds in rows],
        pa.struct(fields),
    )


def _remove_spans(
    text: bytes, starts: list[int], ends: list[int]
) -> tuple[int, int, bytes]:
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    segments = [
        text[start:end]
        for start, end in zip([0, *offsets[ends]], [*offsets[starts], len(text)])
    ]
    return len(offsets) - 1, sum(ends) - sum(starts), b"".join(segments)
