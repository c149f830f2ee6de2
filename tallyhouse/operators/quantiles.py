"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, percentile, when

from tallyhouse.operators.ordering import add_running_totals

VALUE_LIMIT_CONF = "spark.tallyhouse.quantileValueLimit"
DEFAULT_VALUE_LIMIT = 1_000_000


def exact_quantiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    max_rows: int,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, with one column per entry of ``fractions``.

    ``frequencies`` holds the ``frequency`` of each ``value`` in a group, possibly across several rows. It must have no
    nulls and at most ``max_rows`` rows. Spark's ``percentile`` keeps a group's distinct values in memory, so it is
    used only if all groups are small. Otherwise the quantiles are selected from a distributed ranking of the values.
    """
    limit = int(
        frequencies.sparkSession.conf.get(VALUE_LIMIT_CONF, str(DEFAULT_VALUE_LIMIT))
    )
    groups_are_small = (
        max_rows <= limit
        or frequencies.groupBy(*keys).count().filter(col("count") > limit).isEmpty()
    )
    return (_quantiles_in_memory if groups_are_small else _quantiles_from_ranks)(
        frequencies, keys, fractions
    )


def _quantiles_in_memory(
    frequencies: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    quantiles = percentile("value", list(fractions.values()), col("frequency"))
    return frequencies.groupBy(*keys).agg(
        *[quantiles[index].alias(name) for index, name in enumerate(fractions)]
    )


def _quantiles_from_ranks(
    frequencies: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    value = col("value")
    last_rank = col("seen") - 1
    value_counts = frequencies.groupBy(*keys, value).agg(
        F.sum("frequency").alias("frequency")
    )
    ranked = add_running_totals(value_counts, [value], {"seen": col("frequency")}, keys)
    quantiles = []
    for name, fraction in fractions.items():
        rank = (col("seen_all") - 1) * fraction
        lower = F.min(when(last_rank >= floor(rank), value))
        upper = F.min(when(last_rank >= ceil(rank), value))
        weight = F.max(rank - floor(rank))
        quantiles.append(
            when(lower == upper, lower)
            .otherwise(lower * (1 - weight) + upper * weight)
            .alias(name)
        )
    return ranked.groupBy(*keys).agg(*quantiles)
