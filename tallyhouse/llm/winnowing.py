"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of ``ngram_size`` code points is hashed, and the minimum of each ``window_size`` consecutive hashes is
kept with its position. Two texts that share a passage of ``ngram_size + window_size - 1`` code points are guaranteed
to share a hash, whose positions locate that passage in both; passages shorter than ``ngram_size`` never match. About
``2 / (window_size + 1)`` of the hashes are retained. No shuffle is needed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    lit,
    size,
    try_divide,
)

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    to_code_points,
    to_list_array,
    make_text_udf,
)
from tallyhouse.llm.documents import sanitize_text, with_struct_fields
from tallyhouse.llm.hashing import rolling_hashes, mix_hashes

GRAM, WINDOW = 20, 21


def add_fingerprints(
    docs: DataFrame, ngram_size: int = GRAM, window_size: int = WINDOW
) -> DataFrame:
    """Add the fields of :func:`fingerprint` as columns, replacing any existing columns with those names.

    Rows are processed independently: duplicates and null ids are preserved, and empty input gives empty output.
    """
    return with_struct_fields(
        docs,
        fingerprint("text", ngram_size, window_size),
        ["hashes", "positions", "digest"],
    )


def fingerprint(
    text: str | Column, ngram_size: int = GRAM, window_size: int = WINDOW
) -> Column:
    """Return a struct of the selected ``hashes``, their ``positions`` in code points, and a hex ``digest`` of both.

    Null or empty text has no hashes. Text shorter than ``ngram_size`` is hashed whole, and text with fewer than
    ``window_size`` hashes keeps its minimum. Ties within a window go to the rightmost hash. There is no length limit.
    """
    if ngram_size < 1 or window_size < 1:
        raise ValueError("gram and window must be at least 1.")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        hashes, positions = zip(
            *[winnow(text, ngram_size, window_size) for text in texts.to_pylist()]
        )
        offsets = lengths_to_offsets([len(doc_hashes) for doc_hashes in hashes])
        digests = [
            hashlib.sha256(h.tobytes() + pos.tobytes()).hexdigest()
            for h, pos in zip(hashes, positions)
        ]
        fields = [
            to_list_array(np.concatenate(hashes).view(np.int64), offsets),
            to_list_array(np.concatenate(positions), offsets),
        ]
        return pa.StructArray.from_arrays(
            [*fields, pa.array(digests)], ["hashes", "positions", "digest"]
        )

    return make_text_udf(
        fingerprint_batch, "hashes array<bigint>, positions array<int>, digest string"
    )(sanitize_text(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    num_shared = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(num_shared, size(array_union(left["hashes"], right["hashes"]))),
        lit(1.0),
    )


def winnow(
    text: str, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes of one text and their positions, ordered by position."""
    if not text:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    hashes = hash_ngrams(text, min(ngram_size, len(text)))
    min_positions = _rightmost_minima(hashes, min(window_size, len(hashes)))
    positions = min_positions[
        np.concatenate([[True], min_positions[1:] != min_positions[:-1]])
    ]
    return hashes[positions], positions


def hash_ngrams(text: str, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` code points."""
    return mix_hashes(rolling_hashes(to_code_points(text) + np.uint32(1), ngram_size))


def _rightmost_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return each sliding window's rightmost argmin, by repeatedly merging the minima of two smaller windows."""
    positions = np.arange(len(values), dtype=np.int32)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        left, right = positions[:-step], positions[step:]
        positions = left + (right - left) * (values[step:] <= values[:-step])
        values = np.minimum(values[:-step], values[step:])
        width += step
    return positions
