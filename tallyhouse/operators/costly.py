"""Helpers for transformations that cost far more per row than Spark's planner assumes, such as text parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on ``condition`` after the columns it references have been computed.

    Predicate pushdown inlines those columns' expressions into a plain filter, once per reference. Exploding an array
    that is either null or a single element selects the same rows and is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a stored table has at least one partition per core. Tables with more partitions are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
