"""A double-array trie (Aoe, 1989) with vectorised prefix search from many positions in a text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np

_ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """Maps byte strings to integers. Node ``n`` has child ``base[n] + b`` for byte ``b`` if its ``check`` is ``n``."""

    def __init__(self, entries: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        occupied = bytearray([1] * _ALPHABET_SIZE + [0] * 2 * _ALPHABET_SIZE)
        first_free = _ALPHABET_SIZE
        stack = [(0, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node], keys = entries[keys[0]], keys[1:]
            if not keys:
                continue
            branches = {
                label: list(group) for label, group in groupby(keys, itemgetter(depth))
            }
            first_free = occupied.find(0, first_free)
            base[node] = _allocate_base(occupied, first_free, list(branches))
            for label, group in branches.items():
                check[base[node] + label] = node
                stack.append((base[node] + label, depth + 1, group))
        self.base = _to_dense_array(base, len(occupied), 0)
        self.check = _to_dense_array(check, len(occupied), -1)
        self.value = _to_dense_array(value, len(occupied), -1)

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and values of all keys matching at ``starts``, grouped by ascending key length.

        Matches never cross a position set in ``is_boundary``. The position after the last byte must be set.
        """
        nodes, length = np.zeros(len(starts), np.int32), 0
        while len(starts):
            targets = self.base[nodes] + data[starts + length]
            active = np.flatnonzero(self.check[targets] == nodes)
            starts = starts[active]
            nodes = targets[active]
            length = length + 1
            values = self.value[nodes]
            matches = np.flatnonzero(values >= 0)
            yield starts[matches], starts[matches] + length, values[matches]
            active = np.flatnonzero(~is_boundary[starts + length])
            starts, nodes = starts[active], nodes[active]


def _allocate_base(occupied: bytearray, slot: int, labels: list[int]) -> int:
    """Return the first base that maps all ``labels`` (sorted ascending) to free slots, and mark those occupied."""
    while any(occupied[slot + label - labels[0]] for label in labels):
        slot = occupied.find(0, slot + 1)
    for label in labels:
        occupied[slot + label - labels[0]] = 1
    occupied.extend(bytes(max(0, slot + 3 * _ALPHABET_SIZE - len(occupied))))
    return slot - labels[0]


def _to_dense_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
