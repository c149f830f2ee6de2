"""64-bit hashing of words and sliding windows. All arithmetic is modulo ``2 ** 64``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# Two independent odd multipliers: the first 64 fractional bits of the golden ratio and of sqrt(3).
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xBB67AE8584CAA73B


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(values: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Compute the Rabin-Karp hash of every window of ``width`` values, in time independent of ``width``.

    A window's hash is the polynomial in ``base`` with its values as coefficients. An odd base has a modular inverse,
    so the rolling update can be computed as the difference of two prefix sums.
    """
    if len(values) < width:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * _powers(pow(base, -1, 1 << 64), len(values)), out=prefix_sums[1:]
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * _powers(base, len(values))[
        width - 1 :
    ]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix so that any subset of a hash's bits is uniformly distributed."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(OTHER_BASE)
    return hashes ^ (hashes >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
