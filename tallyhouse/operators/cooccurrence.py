"""Item co-occurrence counts, computed as a tiled matrix product.

Enumerating a group's pairs takes space quadratic in its size, and one trade account buys the whole catalogue.
Instead, each group is one row of a binary incidence matrix, and each task accumulates counts in a fixed-size tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor

# Side length of a square tile of counts (32 MB). A task holds one tile and one Arrow batch of groups in memory.
TILE_SIZE = 2048


def count_cooccurrences(
    memberships: DataFrame, num_items: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count the groups (``shared``) that contain each pair ``item < other``, omitting pairs that never co-occur.

    ``memberships`` must have distinct (``group``, ``item``) rows, with ``item`` an index from 0 to ``num_items - 1``.
    """
    size = max(1, min(tile_size, num_items))
    num_bands = math.ceil(num_items / size)

    # Spark serializes nested functions by value, so this package need not be installed on the executors.
    def to_incidence_matrix(offsets: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(offsets), size), dtype=bool)
        matrix[
            np.repeat(np.arange(len(offsets)), offsets.value_lengths()),
            offsets.flatten(),
        ] = True
        return matrix

    def split_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, lengths = np.unique(
                batch["tile"], return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, lengths)

    def count_pairs_by_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile, chunks in groupby(
            split_by_tile(batches), key=lambda chunk: chunk["tile"][0].as_py()
        ):
            counts = np.zeros((size, size), dtype=np.int64)
            for chunk in chunks:
                left = to_incidence_matrix(chunk["offsets"]).T.copy()
                right = to_incidence_matrix(chunk["other_offsets"])
                for item in range(size):
                    counts[item] += right[left[item]].sum(axis=0)
            item_start, other_start = (band * size for band in divmod(tile, num_bands))
            items, others = np.nonzero(np.triu(counts, item_start - other_start + 1))
            pair_counts = counts[items, others]
            yield pa.record_batch(
                {
                    "item": item_start + items,
                    "other": other_start + others,
                    "shared": pair_counts,
                }
            )

    bands = memberships.groupBy("group", floor(col("item") / size).alias("band")).agg(
        collect_list((col("item") % size).cast("int")).alias("offsets")
    )
    if num_bands == 1:
        band_pairs = bands.withColumns(
            {"other_band": col("band"), "other_offsets": col("offsets")}
        )
    else:
        other_bands = bands.toDF("group", "other_band", "other_offsets")
        band_pairs = bands.join(other_bands, "group").filter(
            col("band") <= col("other_band")
        )
    return (
        band_pairs.select(
            (col("band") * num_bands + col("other_band")).alias("tile"),
            "offsets",
            "other_offsets",
        )
        .sortWithinPartitions("tile")
        .mapInArrow(count_pairs_by_tile, "item long, other long, shared long")
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
    )
