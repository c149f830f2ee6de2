"""Compute the corpus-wide training counts of the n-grams in each block.

Each block pre-aggregates its n-grams, so even the most frequent one takes a single entry per block. The partial counts
are partitioned by hash prefix and summed, and the totals are mapped back to each block. If the number of blocks exceeds
the fan-out limit, pools of blocks merge their partial counts and are aggregated recursively, as if they were blocks.
This tree aggregation keeps each group about the size of one block, regardless of corpus size, without pruning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.lm.blocks import DELETED, SCORED, TokenBlock
from tallyhouse.llm.lm.packing import ByteShuffleCodec

FAN_OUT_BITS = 12

_PARTIAL_COUNTS_SCHEMA = (
    "block bigint, prefix bigint, hashes binary, training binary, deleted binary"
)
_GLOBAL_COUNTS_SCHEMA = (
    "block bigint, prefix bigint, training binary, deleted binary, n_distinct bigint"
)
_COUNT_COLUMNS = ("training", "deleted")


def compute_corpus_counts(
    blocks: DataFrame, n_blocks: int, order: int, fan_out_bits: int = FAN_OUT_BITS
) -> DataFrame:
    """Return the corpus-wide ``training`` and ``deleted`` counts of the n-grams in each ``block`` and hash ``prefix``.

    :func:`concat_block_counts` aligns the counts with :meth:`TokenBlock.grams`. Summing ``n_distinct`` over all rows
    gives the number of distinct n-grams in the training documents.
    """
    prefix_bits = _choose_prefix_bits(n_blocks, fan_out_bits)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            block = TokenBlock(row)
            hashes, ngram_indices = block.grams(order)
            role_masks = (block.roles != SCORED, block.roles == DELETED)
            counts = [
                np.bincount(ngram_indices[mask], minlength=len(hashes))
                for mask in role_masks
            ]
            yield from _partition_by_prefix(
                row["block"][0].as_py(), hashes, counts, prefix_bits
            ).to_batches()

    return _compute_global_counts(
        blocks.mapInArrow(compute_partial_counts, _PARTIAL_COUNTS_SCHEMA),
        n_blocks,
        prefix_bits,
        fan_out_bits,
    )


def concat_block_counts(global_counts: pa.Table) -> list[np.ndarray]:
    """Concatenate one block's global counts into training and deleted count arrays, in ascending hash order."""
    codec, global_counts = ByteShuffleCodec(), global_counts.sort_by("prefix")
    return [
        np.concatenate(codec.unpack_all(global_counts[name])) for name in _COUNT_COLUMNS
    ]


def _compute_global_counts(
    partial_counts: DataFrame, n_blocks: int, prefix_bits: int, fan_out_bits: int
) -> DataFrame:
    n_pools = math.ceil(n_blocks / 2**fan_out_bits)
    if n_pools <= 1:
        return partial_counts.groupBy("prefix").applyInArrow(
            _aggregate_partition_counts, _GLOBAL_COUNTS_SCHEMA
        )

    extra_bits = _choose_prefix_bits(n_pools, fan_out_bits)

    def merge_pool_counts(parts: pa.Table) -> pa.Table:
        hashes, totals, _ = _merge_partial_counts(parts)
        return _partition_by_prefix(
            parts["pool"][0].as_py(), hashes, totals, prefix_bits + extra_bits
        )

    def distribute_counts(parts: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _build_global_counts_table(
            parts,
            _merge_partial_counts(parts)[2],
            concat_block_counts(global_counts),
            sum(global_counts["n_distinct"].to_pylist()),
        )

    pools = partial_counts.withColumn(
        "pool", pmod(xxhash64("block"), lit(n_pools))
    ).groupBy("pool", "prefix")
    parent_counts = _compute_global_counts(
        pools.applyInArrow(merge_pool_counts, _PARTIAL_COUNTS_SCHEMA),
        n_pools,
        prefix_bits + extra_bits,
        fan_out_bits,
    )
    parent_counts = parent_counts.withColumn(
        "pool_prefix", shiftright("prefix", extra_bits)
    )
    return pools.cogroup(parent_counts.groupBy("block", "pool_prefix")).applyInArrow(
        distribute_counts, _GLOBAL_COUNTS_SCHEMA
    )


def _choose_prefix_bits(n_blocks: int, fan_out_bits: int) -> int:
    return min(fan_out_bits, n_blocks.bit_length() + 1)


def _partition_by_prefix(
    block_id: int, hashes: np.ndarray, counts: list[np.ndarray], prefix_bits: int
) -> pa.Table:
    codec = ByteShuffleCodec()
    prefixes = (hashes >> np.uint64(64 - prefix_bits)).view(np.int64)
    starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
    columns = {
        name: [
            codec.pack(values[start:end])
            for start, end in pairwise([*starts, len(hashes)])
        ]
        for name, values in zip(("hashes", *_COUNT_COLUMNS), (hashes, *counts))
    }
    return pa.table(
        {"block": np.full(len(starts), block_id), "prefix": prefixes[starts], **columns}
    )


def _merge_partial_counts(
    parts: pa.Table,
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Return the distinct hashes, their summed counts, and each input row's indices into the distinct hashes."""
    codec = ByteShuffleCodec()
    partial_hashes = codec.unpack_all(parts["hashes"])
    hashes, inverse = np.unique(np.concatenate(partial_hashes), return_inverse=True)
    totals = [
        np.bincount(inverse, np.concatenate(codec.unpack_all(parts[name]))).astype(
            np.uint64
        )
        for name in _COUNT_COLUMNS
    ]
    return (
        hashes,
        totals,
        np.split(
            inverse, lengths_to_offsets([len(part) for part in partial_hashes])[1:-1]
        ),
    )


def _aggregate_partition_counts(parts: pa.Table) -> pa.Table:
    _, totals, indices = _merge_partial_counts(parts)
    return _build_global_counts_table(
        parts, indices, totals, np.count_nonzero(totals[0])
    )


def _build_global_counts_table(
    parts: pa.Table,
    indices: list[np.ndarray],
    totals: list[np.ndarray],
    n_distinct: int,
) -> pa.Table:
    codec = ByteShuffleCodec()
    columns = {
        name: [codec.pack(counts[index]) for index in indices]
        for name, counts in zip(_COUNT_COLUMNS, totals)
    }
    block_ids = parts["block"].to_numpy()
    distinct_counts = np.where(block_ids == block_ids.min(), n_distinct, 0)
    return pa.table(
        {
            "block": parts["block"],
            "prefix": parts["prefix"],
            **columns,
            "n_distinct": distinct_counts,
        }
    )
