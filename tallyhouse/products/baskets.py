"""Market basket analysis. A customer's basket holds each catalogue product at most once, which bounds its size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    sort_array,
    struct,
)

from tallyhouse.cleaning.orders import completed
from tallyhouse.operators.cooccurrence import count_cooccurrences
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import add_row_numbers, top_n_per_group
from tallyhouse.products.catalogue import get_product_names
from tallyhouse.reports.standard import TOP_N
from tallyhouse.sources.scratch import stage

MIN_SUPPORT = Fraction(1, 100)
MIN_BUYERS = 10


def products_bought(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct (customer, catalogue product) pairs from completed orders."""
    sales = completed(orders).select("customer_id", "product").dropna()
    return stage(
        Lookup(get_product_names(products), "product").matching(sales).distinct(),
        "products-bought",
    )


def compute_product_affinity(purchases: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """For each product, return the ``top_n`` other products by number of shared buyers, with their ``lift``."""
    items = _index_products(purchases)
    pairs = count_cooccurrences(_build_memberships(purchases, items), items.count())
    both_directions = array(
        struct("item", "other"),
        struct(col("other").alias("item"), col("item").alias("other")),
    )
    directed_pairs = pairs.select(
        inline(both_directions), col("shared").alias("shared_buyers")
    )
    top_pairs = top_n_per_group(
        directed_pairs, ["item"], [desc("shared_buyers"), col("other")], top_n
    )

    num_customers = purchases.agg(count_distinct("customer_id")).scalar()
    lift = col("shared_buyers") / col("buyers") * num_customers / col("other_buyers")
    return (
        top_pairs.join(items, "item")
        .join(items.toDF("other", "other_product", "other_buyers"), "other")
        .select(
            "product", "position", "other_product", "shared_buyers", lift.alias("lift")
        )
    )


def find_frequent_product_sets(
    purchases: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_buyers: int = MIN_BUYERS,
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_support`` (a fraction) and ``min_buyers``."""
    num_customers = purchases.select("customer_id").distinct().count()
    threshold = max(min_buyers, math.ceil(min_support * num_customers))
    items = _index_products(purchases, threshold)
    itemsets = find_frequent_itemsets(
        _build_memberships(purchases, items), items.count(), threshold
    )
    return (
        Lookup(items, "item")
        .attach(itemsets.withColumn("item", explode("items")))
        .groupBy("items", col("shared").alias("num_buyers"))
        .agg(sort_array(collect_list("product")).alias("product_set"))
        .select(
            "product_set",
            "num_buyers",
            (col("num_buyers") / num_customers).alias("support"),
        )
    )


def _index_products(purchases: DataFrame, min_buyers: int = 1) -> DataFrame:
    """Count ``buyers`` per product and assign a zero-based index in name order, so ``item`` breaks ties by name."""
    products = (
        purchases.groupBy("product")
        .agg(count("*").alias("buyers"))
        .filter(col("buyers") >= min_buyers)
    )
    indexed_products = add_row_numbers(products, [col("product")])
    return stage(
        indexed_products.select(
            (col("position") - 1).alias("item"), "product", "buyers"
        ),
        "items",
    )


def _build_memberships(purchases: DataFrame, items: DataFrame) -> DataFrame:
    return (
        Lookup(items, "product")
        .attach(purchases, "inner")
        .select(col("customer_id").alias("group"), "item")
    )
