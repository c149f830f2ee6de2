"""Suffix array construction and repeated-substring detection for token streams."""

from __future__ import annotations

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. Tokens must be non-negative.

    Uses prefix doubling as refined by Larsson and Sadakane (2007): each pass sorts only the suffixes still tied.
    """
    size = len(tokens)
    suffix_array = np.arange(size)
    slots = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    keys = tokens
    prefix_length = 1
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[slots] = suffix_array[slots][sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        rank[suffixes] = ranks = np.maximum.accumulate(slots * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots = slots[tied]
        keys = (
            ranks[tied] * (size + 1)
            + rank[np.minimum(suffixes[tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def find_repeated_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset and the distinct page count for each repeated substring of ``length`` tokens.

    ``page_ids`` holds each token's page index, and substrings never cross page boundaries. Suffixes that start with the
    same substring form a contiguous interval of the suffix array with a common prefix of at least ``length`` tokens.
    """
    suffixes = build_suffix_array(tokens)
    suffixes = suffixes[suffixes + length <= len(tokens)]
    suffixes = suffixes[page_ids[suffixes] == page_ids[suffixes + length - 1]]
    matches = np.arange(1, len(suffixes))
    for offset in reversed(range(length)):
        matches = matches[
            tokens[suffixes[matches] + offset] == tokens[suffixes[matches - 1] + offset]
        ]

    is_interval_start = np.diff(matches, prepend=-1) != 1
    starts = suffixes[matches[is_interval_start] - 1]
    interval_ids = np.concatenate(
        [np.arange(len(starts)), np.cumsum(is_interval_start) - 1]
    )
    n_pages = int(page_ids.max(initial=0)) + 1
    pair_keys = np.sort(
        interval_ids * n_pages + page_ids[np.concatenate([starts, suffixes[matches]])]
    )
    return starts, np.bincount(
        pair_keys[np.diff(pair_keys, prepend=-1) != 0] // n_pages, minlength=len(starts)
    )
