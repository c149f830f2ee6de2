"""Approximate quantiles, heavy hitters, column profiles and distinct buyer counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    substring_index,
    xxhash64,
)

from tallyhouse.cleaning.fields import sentinels_to_null
from tallyhouse.cleaning.orders import purchases
from tallyhouse.operators.reshape import aggregate_metrics

PERCENTS = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# A HyperLogLog sketch with 2**14 buckets takes 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14
HEAVY_HITTER_PERCENT = 1


def estimate_amount_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate quantiles of the non-null amounts in typed orders, per product and overall (null ``product``)."""
    quantiles = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    summaries = (
        orders.dropna(subset=["product", "amount"])
        .rollup("product")
        .agg(
            count("*").alias("num_stated"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
    )
    exploded = summaries.select(
        "product", "num_stated", explode("quantiles").alias("percent", "approx_amount")
    )
    return exploded.select("product", "percent", "num_stated", "approx_amount")


def find_heavy_hitters(
    raw_df: DataFrame,
    columns: Mapping[str, str],
    min_percent: float = HEAVY_HITTER_PERCENT,
) -> DataFrame:
    """Find the values that occur in at least ``min_percent`` of rows. ``columns`` maps each key kind to its column.

    The first pass keeps ``200 / min_percent`` counters per column, which guarantees no false negatives. The second
    pass counts only those candidates.
    """
    keys = sentinels_to_null(
        raw_df.select([col(column).alias(kind) for kind, column in columns.items()])
    )
    candidates = (
        keys.select([xxhash64(kind).alias(kind) for kind in columns])
        .freqItems(list(columns), min_percent / 200)
        .toDF(*columns)
        .unpivot([], None, "kind", "hashes")
        .select("kind", explode("hashes").alias("hash"))
    )
    values = (
        keys.unpivot([], None, "kind", "key_value")
        .dropna()
        .withColumn("hash", xxhash64("key_value"))
    )
    counts = (
        values.join(broadcast(candidates), ["kind", "hash"], "left_semi")
        .groupBy("kind", "key_value")
        .agg(count("*").alias("approx_orders"))
    )
    return counts.filter(
        col("approx_orders") * 100 >= raw_df.agg(count("*")).scalar() * min_percent
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute the non-missing count, maximum length and approximate distinct count of each string column."""
    profiles = {
        name: struct(
            count(name).alias("num_present"),
            F.max(length(name)).alias("max_length"),
            hll_sketch_estimate(hll_sketch_agg(name, SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )
        for name in raw_df.columns
    }
    return aggregate_metrics(
        sentinels_to_null(raw_df), profiles, "column_name", "profile"
    ).select("column_name", "profile.*")


def build_monthly_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the purchase count and a HyperLogLog sketch of buyers for each region and month."""
    buyer_months = purchases(orders).groupBy("customer_id", "order_year_month").count()
    return (
        buyer_months.join(customers, "customer_id")
        .groupBy("region", "order_year_month")
        .agg(
            F.sum("count").alias("num_orders"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into purchase counts and estimated buyers per region by month, by year and overall."""
    month = col("order_year_month")
    return (
        sketches.withColumn(
            "period", explode(array(month, substring_index(month, "-", 1), lit("all")))
        )
        .groupBy("region", "period")
        .agg(
            F.sum("num_orders").alias("num_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )
