"""Salted inner join for keys that are skewed on either or both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.reshape import union_with_label

ROWS_PER_TILE = 20_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int = ROWS_PER_TILE,
) -> DataFrame:
    """Join two DataFrames of distinct rows, limiting each task to about ``rows_per_bucket`` rows per key and side.

    Each side of a skewed key is hashed into as many salt buckets as it needs, and each bucket is joined to every bucket
    on the other side. Unlike AQE skew join handling, this also works on the micro-batches of a stateful stream.
    """
    sides = {"left": left, "right": right}
    bucket_aggs = [
        ceil(count_if(col("_side") == side) / rows_per_bucket).alias(f"_{side}_bands")
        for side in sides
    ]
    bucket_counts = (
        union_with_label(
            "_side", {side: df.select(*keys) for side, df in sides.items()}
        )
        .groupBy(*keys)
        .agg(*bucket_aggs)
    )
    skewed_keys = Lookup(
        bucket_counts.filter(greatest("_left_bands", "_right_bands") > 1), *keys
    )
    if not skewed_keys.size:
        return left.join(right, list(keys))

    def add_salt(this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            greatest(f"_{side}_bands", lit(1)) for side in (this_side, other_side)
        )
        return (
            skewed_keys.attach(sides[this_side])
            .withColumn(
                f"_{this_side}_band",
                pmod(xxhash64(*sides[this_side].columns), num_buckets),
            )
            .withColumn(
                f"_{other_side}_band", explode(sequence(lit(0), num_other_buckets - 1))
            )
            .drop("_left_bands", "_right_bands")
        )

    salt_columns = ["_left_band", "_right_band"]
    return (
        add_salt("left", "right")
        .join(add_salt("right", "left"), [*keys, *salt_columns])
        .drop(*salt_columns)
    )
