"""Vectorised Viterbi decoding over the lattices of a batch of segments."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges


def find_best_paths(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the edge indices, left to right, of the highest-scoring path through each segment in ``offsets``.

    Edge ``i`` spans positions ``starts[i]`` to ``ends[i]`` of one segment. Ties between edges into a position go to
    the longest. All segments are processed together, so the number of steps is the length of the longest segment.
    """
    depths = np.concatenate([[0], concat_ranges(1, np.diff(offsets))])
    # Map every segment's start to position 0 so that its path is independent of adjacent segments.
    node_ids = np.arange(len(depths))
    node_ids[offsets] = 0
    sources = node_ids[starts]

    best_scores = np.full(len(depths), -np.inf)
    best_scores[0] = 0
    end_depths = depths.astype(np.min_scalar_type(depths.max()))[ends]
    edge_order = np.argsort(end_depths, kind="stable")
    for lo, hi in pairwise(
        np.unique(lengths_to_offsets(np.bincount(end_depths))).tolist()
    ):
        edges = edge_order[lo:hi]
        np.maximum.at(
            best_scores, ends[edges], best_scores[sources[edges]] + scores[edges]
        )

    best_edges = np.flatnonzero(best_scores[sources] + scores == best_scores[ends])
    min_starts = np.full(len(depths), len(depths))
    np.minimum.at(min_starts, ends[best_edges], starts[best_edges])
    best_edges = best_edges[starts[best_edges] == min_starts[ends[best_edges]]]
    backpointers = np.zeros(len(depths), np.int64)
    backpointers[ends[best_edges]] = best_edges

    on_path = np.zeros(len(depths), bool)
    positions = offsets
    while len(positions := positions[positions > 0]):
        on_path[positions] = True
        positions = sources[backpointers[positions]]
    return backpointers[on_path]
