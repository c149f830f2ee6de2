"""First-row, top-N and running-total operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from tallyhouse.sources.scratch import stage

RANGE_ID_COLUMN = "_slice"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``position``.

    Spark also applies the limit before the shuffle, so a task receives at most ``n`` rows per group from each
    input partition. This holds up to ``spark.sql.optimizer.windowGroupLimitThreshold`` rows, by default 1,000.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, with all its columns. Null keys form their own group."""
    return top_n_per_group(df, keys, order, 1).drop("position")


def assign_range_ids(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Split the rows into range partitions of similar size, numbered in sort order in :data:`RANGE_ID_COLUMN`."""
    # Range boundaries are sampled. Materialize the result so that all readers and retried tasks see the same ranges.
    return stage(
        df.repartitionByRange(*keys, *order).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        ),
        "slices",
    )


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total for each name in ``sums``, and the group total as ``<name>_all``.

    The rows are range-partitioned evenly by sort order. Each range sums its own rows and adds the subtotals of the
    preceding ranges, so only one row per range is gathered into a single task. ``order`` must have no ties within a
    group and ``keys`` must not be null; without keys the whole table is one group.
    """
    partitioned = assign_range_ids(df, keys, order)
    range_keys = [*keys, RANGE_ID_COLUMN]

    window = Window.partitionBy(*keys).orderBy(RANGE_ID_COLUMN)
    preceding_ranges = window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*range_keys).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()]
    )
    offsets = subtotals.select(
        *range_keys,
        *[
            coalesce(F.sum(name).over(preceding_ranges), lit(0)).alias(f"{name}_before")
            for name in sums
        ],
        *[F.sum(name).over(all_ranges).alias(f"{name}_all") for name in sums],
    )

    running = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, range_keys).select(
        *df.columns,
        *[
            (col(f"{name}_before") + F.sum(value).over(running)).alias(name)
            for name, value in sums.items()
        ],
        *[f"{name}_all" for name in sums],
    )


def add_row_numbers(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a global row number, starting at 1, as ``position``."""
    return add_running_totals(df, order, {"position": lit(1)}).drop("position_all")


def sort_by_key(df: DataFrame) -> DataFrame:
    """Sort by the first column with nulls last, which is the storage order of keyed tables."""
    return df.orderBy(asc_nulls_last(df.columns[0]))
