"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints under the Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges

_LEAF_SIZE, _QUERIES_AT_ONCE = 24, 1024


class VantageTree(NamedTuple):
    """A vantage-point tree stored as parallel arrays indexed by node.

    Node ``n`` routes points within ``radius[n]`` of ``vantage[n]`` to child ``inner[n]`` and the rest to
    ``inner[n] + 1``. Leaves have ``inner`` set to 0. Only the splits are stored, so a tree built from a sample can
    route any fingerprint.
    """

    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> VantageTree:
        """Split distinct points by median distance to a random vantage point, into leaves of at most ``leaf_size``."""
        rng = np.random.default_rng(0)
        groups, nodes = [points], []
        for group in groups:
            if len(group) <= leaf_size:
                nodes.append((0, 0, 0))
                continue
            vantage = group[rng.integers(len(group))]
            distances = np.bitwise_count(group ^ vantage)
            radius = np.abs(
                np.bincount(distances).cumsum()[:-1] - len(group) / 2
            ).argmin()
            nodes.append((vantage, radius, len(groups)))
            groups += [group[distances <= radius], group[distances > radius]]
        return cls(
            *[
                np.array(column, dtype)
                for column, dtype in zip(zip(*nodes), (np.uint64, np.int16, np.int64))
            ]
        )

    def reach(
        self, queries: np.ndarray, max_distance: int, strangers_from: float = np.inf
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the leaves to search for each query, as arrays of query index, leaf and primary-leaf flag.

        A query's primary leaf is the one it is assigned to. By the triangle inequality, a query more than
        ``max_distance`` from a split boundary has no neighbours on the other side, so that branch is pruned. While on
        its primary path, a query only crosses boundaries outwards, so a pair separated by a boundary is found once,
        from its inner point. Queries at index ``strangers_from`` and above are not indexed in the tree, so they have
        no primary path and cross in both directions.
        """
        query_idx = np.arange(len(queries))
        node = np.zeros(len(queries), np.int64)
        is_primary = query_idx < strangers_from
        results = []
        while True:
            is_leaf = self.inner[node] == 0
            results.append((query_idx[is_leaf], node[is_leaf], is_primary[is_leaf]))
            if is_leaf.all():
                return tuple(np.concatenate(column) for column in zip(*results))
            margin = (
                np.bitwise_count(queries[query_idx] ^ self.vantage[node])
                - self.radius[node]
            )
            inner_idx = np.flatnonzero(
                ~is_leaf & (margin <= max_distance * ~is_primary)
            )
            outer_idx = np.flatnonzero(~is_leaf & (margin + max_distance > 0))
            query_idx = np.concatenate([query_idx[inner_idx], query_idx[outer_idx]])
            is_primary = np.concatenate(
                [is_primary[inner_idx], is_primary[outer_idx] & (margin[outer_idx] > 0)]
            )
            node = np.concatenate(
                [self.inner[node[inner_idx]], self.inner[node[outer_idx]] + 1]
            )


def find_close_pairs(
    points: np.ndarray, num_indexed: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for distinct points within ``max_distance`` of each other.

    Only pairs with at least one point among the first ``num_indexed`` are included.
    """
    tree = VantageTree.build(points[:num_indexed], _LEAF_SIZE)
    point_idx, leaves, _ = tree.reach(points[:num_indexed], 0)
    point_idx = point_idx[np.argsort(leaves)]
    sizes = np.bincount(leaves, minlength=len(tree.inner))
    offsets = lengths_to_offsets(sizes)
    leaf_points = points[point_idx]

    for batch_start in range(0, len(points), _QUERIES_AT_ONCE):
        queries = points[batch_start : batch_start + _QUERIES_AT_ONCE]
        query_idx, leaf, is_primary = tree.reach(
            queries, max_distance, strangers_from=num_indexed - batch_start
        )
        candidates = concat_ranges(offsets[leaf], sizes[leaf])
        matches = np.flatnonzero(
            np.bitwise_count(
                np.repeat(queries[query_idx], sizes[leaf]) ^ leaf_points[candidates]
            )
            <= max_distance
        )
        probe_idx = (
            np.searchsorted(lengths_to_offsets(sizes[leaf]), matches, side="right") - 1
        )
        left = query_idx[probe_idx] + batch_start
        right = point_idx[candidates[matches]]
        dedup_mask = ~is_primary[probe_idx] | (left < right)
        yield left[dedup_mask], right[dedup_mask]
