"""All-pairs similarity search over fingerprints, using a vantage-point tree sharded by subtree.

The top-level routing tree is built from a sample and affects only load balancing. Each fingerprint is indexed in one
shard and also queried against the shards its search radius overlaps. Each shard builds and searches its own subtree,
so the result is exact. Hamming distances concentrate around 32, which limits pruning: for n fingerprints, the cost per
fingerprint grows roughly as n^0.46.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.simhash.vantage_tree import VantageTree, find_close_pairs

SHARD_SIZE = 100_000
# Number of fingerprints sampled per shard to build the routing tree, capped at MAX_SAMPLE in total.
SAMPLE_PER_SHARD, MAX_SAMPLE = 32, 1 << 22

Pairs = tuple[np.ndarray, np.ndarray]


def find_near_pairs(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return each (``left``, ``right``) pair within Hamming distance ``max_distance`` exactly once.

    The input must be a materialized table of distinct ``simhash`` values.
    """
    return _search_shards(fingerprints_df, max_distance, shard_size, _all_pairs)


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges spanning the same components as :func:`find_near_pairs`, at most one per fingerprint per shard."""
    return _search_shards(fingerprints_df, max_distance, shard_size, _spanning_forest)


def _search_shards(
    fingerprints_df: DataFrame,
    max_distance: int,
    shard_size: int,
    reducer: Callable[[Iterable[Pairs], int], Pairs],
) -> DataFrame:
    if not 0 <= max_distance <= 64:
        raise ValueError("distance must be between 0 and 64 bits.")
    routing_tree = _build_routing_tree(fingerprints_df, shard_size)

    def route_to_shards(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            query_idx, shard, is_primary = routing_tree.reach(
                _simhashes_as_uint64(batch), max_distance
            )
            yield pa.record_batch(
                {
                    "shard": shard,
                    "simhash": batch["simhash"].take(query_idx),
                    "resident": is_primary,
                }
            )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("resident", "descending"), ("simhash", "ascending")])
        points = _simhashes_as_uint64(shard)
        left, right = reducer(
            find_close_pairs(points, shard["resident"].to_numpy().sum(), max_distance),
            len(points),
        )
        return pa.table(
            {"left": points[left].view(np.int64), "right": points[right].view(np.int64)}
        )

    routed_df = fingerprints_df.select("simhash").mapInArrow(
        route_to_shards, "shard bigint, simhash bigint, resident boolean"
    )
    return routed_df.groupBy("shard").applyInArrow(
        search_shard, "left bigint, right bigint"
    )


def _build_routing_tree(fingerprints_df: DataFrame, shard_size: int) -> VantageTree:
    count = fingerprints_df.count()
    num_shards = max(
        math.ceil(count / shard_size),
        fingerprints_df.sparkSession.sparkContext.defaultParallelism,
    )
    fraction = min(num_shards * SAMPLE_PER_SHARD, MAX_SAMPLE, count / 2) / max(count, 1)
    sample = (
        fingerprints_df.select("simhash")
        .sample(fraction, seed=0)
        .limit(MAX_SAMPLE)
        .toArrow()
    )
    return VantageTree.build(np.unique(_simhashes_as_uint64(sample)), SAMPLE_PER_SHARD)


def _simhashes_as_uint64(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["simhash"].to_numpy().view(np.uint64)


def _all_pairs(batches: Iterable[Pairs], _: int) -> Pairs:
    return tuple(np.concatenate(column) for column in zip(*batches))


def _spanning_forest(batches: Iterable[Pairs], size: int) -> Pairs:
    """Link each point to its component's lowest index using union-find, so dense clusters do not emit every pair."""
    root = np.arange(size)
    for left, right in batches:
        while len(unmerged := np.flatnonzero(root[left] != root[right])):
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
    non_roots = np.flatnonzero(root != np.arange(size))
    return non_roots, root[non_roots]
