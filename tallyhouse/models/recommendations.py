"""Recommend products that a customer has not purchased yet but is likely to.

The model assumes that a customer picks a category by personal preference, then a product within it by popularity.
Preferences follow a Dirichlet distribution centred on the market shares, with the concentration estimated from how
often a customer's products share a category. A product's score is its popularity times the customer's estimated
affinity for its category.

All customers therefore rank the products within a category identically. A customer's top products must be the
highest-ranked unpurchased ones in a ranking group (the ``shelf`` column): either a category they have purchased from,
or all products. Restricting the candidates to those gives exactly the same result as scoring the full cross join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    bool_or,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from tallyhouse.cleaning.orders import purchases
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import add_running_totals, top_n_per_group
from tallyhouse.products.catalogue import get_primary_categories
from tallyhouse.sources.scratch import stage

NUM_RECOMMENDATIONS = 5

# Approximate upper bound on the candidates scored and ranked per task, regardless of the number of customers.
CANDIDATES_PER_TASK = 1_000_000

_ALL_PRODUCTS = "all products"


def recommend(
    orders: DataFrame,
    products: DataFrame,
    cutoff: Column,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top new products for each customer who purchased before the cutoff, with a ``bought_later`` flag."""
    is_earlier = col("order_date") < cutoff
    bought = purchases(orders).groupBy("customer_id", "product")
    bought = bought.agg(
        bool_or(is_earlier).alias("bought_earlier"),
        bool_or(~is_earlier).alias("bought_later"),
    )
    group_key = concat_ws(" ", lit("category"), "category").alias("shelf")
    product_groups = get_primary_categories(products).select("product", group_key)
    history = stage(
        Lookup(product_groups, "product").attach(bought, "inner"), "purchase-history"
    )

    purchased = history.filter("bought_earlier").select(
        "customer_id", "product", "shelf"
    )
    group_purchases = purchased.withColumn(
        "shelf", explode(array("shelf", lit(_ALL_PRODUCTS)))
    )
    rankings = stage(_rank_within_groups(group_purchases), "shelves")
    top_ranks = _find_unpurchased_ranks(
        group_purchases, rankings, count, _estimate_scoring_partitions(purchased, count)
    )
    candidates = Lookup(rankings, "shelf", "rank").attach(top_ranks, "inner")

    affinity = when(col("shelf") == _ALL_PRODUCTS, 0).otherwise(
        col("num_owned") / col("market_share")
    )
    score = col("buyers") * (1 + estimate_preference_weight(purchased) * affinity)
    scored = candidates.groupBy("customer_id", "product").agg(
        F.max(score).alias("score")
    )
    top_products = top_n_per_group(
        scored, ["customer_id"], [desc("score"), col("product")], count
    )
    return (
        top_products.join(
            history.filter("NOT bought_earlier"), ["customer_id", "product"], "left"
        )
        .select("customer_id", "position", "product", "bought_later")
        .fillna({"bought_later": False})
    )


def estimate_preference_weight(purchased: DataFrame) -> float:
    """Estimate the inverse Dirichlet concentration: the weight of one purchase in a customer's preferences."""
    count = col("count")
    per_group = purchased.groupBy("customer_id", "shelf").count()
    match_rate = try_divide(
        F.sum(count * (count - 1.0)), F.sum(count) * (F.sum(count) - 1.0)
    ).alias("same_shelf")
    baseline = (
        per_group.groupBy("shelf")
        .agg(F.sum(count).alias("count"))
        .agg(match_rate)
        .scalar()
    )
    observed, expected = (
        per_group.groupBy("customer_id")
        .agg(match_rate)
        .agg(avg("same_shelf"), baseline)
        .first()
    )
    return (
        max(observed - expected, 0.0) / max(1 - observed, 0.01)
        if observed is not None
        else 0.0
    )


def _rank_within_groups(group_purchases: DataFrame) -> DataFrame:
    popularity = group_purchases.groupBy("shelf", "product").agg(
        F.count("*").alias("buyers")
    )
    sums = {"rank": lit(1), "purchases": col("buyers")}
    ranked = add_running_totals(
        popularity, [desc("buyers"), col("product")], sums, ["shelf"]
    )
    market_share = col("purchases_all") / ranked.agg(F.max("purchases_all")).scalar()
    return ranked.select(
        "shelf", "product", "buyers", "rank", market_share.alias("market_share")
    )


def _estimate_scoring_partitions(purchased: DataFrame, count: int) -> int:
    """Size partitions by candidate count. Spark would use input size, but a purchase can yield two candidate lists."""
    max_candidates = purchased.count() * 2 * count
    return max(
        purchased.sparkSession.sparkContext.defaultParallelism,
        math.ceil(max_candidates / CANDIDATES_PER_TASK),
    )


def _find_unpurchased_ranks(
    group_purchases: DataFrame, rankings: DataFrame, count: int, partitions: int
) -> DataFrame:
    """Return the top ``count`` unpurchased ranks per customer and group. The catalogue size bounds the arrays."""
    unpurchased = F.slice(
        array_except(sequence(lit(1), col("num_owned") + count), "owned"), 1, count
    )
    return (
        Lookup(rankings, "shelf", "product")
        .attach(group_purchases)
        .repartition(partitions, "customer_id")
        .groupBy("customer_id", "shelf")
        .agg(collect_list("rank").alias("owned"), F.count("*").alias("num_owned"))
        .select("customer_id", "shelf", "num_owned", explode(unpurchased).alias("rank"))
    )
