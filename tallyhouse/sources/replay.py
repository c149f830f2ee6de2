"""Split an archived feed into replay batches, to rebuild a table or streaming state incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, unix_date

NUM_REPLAY_BATCHES = 3


def split_into_batches(
    df: DataFrame, arrival: Column, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` similarly sized batches in ``arrival`` order (a non-null numeric column)."""
    bounds = (
        df.agg(
            percentile_approx(
                arrival, [i / num_batches for i in range(num_batches)], 100
            )
        ).first()[0]
        or []
    )
    batch_index = sum(((arrival > bound).cast("int") for bound in bounds[1:]), lit(0))
    return [df.filter(batch_index == i) for i in range(num_batches)]


def split_feed_into_batches(
    updates: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split an archived change feed into batches by the date each change was received."""
    return split_into_batches(
        updates, unix_date(col("received_at").cast("date")), num_batches
    )
