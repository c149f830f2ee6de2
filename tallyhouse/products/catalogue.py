"""Catalogue data quality checks, and fuzzy matching of unmatched order products to catalogue names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, mode, when

from tallyhouse.cleaning.medians import Medians
from tallyhouse.cleaning.orders import completed
from tallyhouse.functions.amounts import is_finite, sum_or_zero
from tallyhouse.functions.text import normalize_for_comparison
from tallyhouse.operators.costly import ensure_min_partitions
from tallyhouse.operators.edit_distance import edit_distance_join
from tallyhouse.operators.lookup import find_unmatched_keys
from tallyhouse.operators.ordering import first_per_group
from tallyhouse.sources.scratch import stage

MAX_EDIT_DISTANCE = 2


def get_product_names(products: DataFrame) -> DataFrame:
    """Return the distinct catalogue names as ``product``."""
    return products.select(col("product_name").alias("product")).dropna().distinct()


def get_primary_categories(products: DataFrame) -> DataFrame:
    """Return each distinct catalogue name as ``product``, with its most frequent ``category``."""
    by_product = products.dropna(subset="product_name").groupBy(
        col("product_name").alias("product")
    )
    return by_product.agg(mode("category", deterministic=True).alias("category"))


def unlisted_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product names in ``orders`` that have no match in ``products``, with their order counts."""
    order_counts = (
        orders.dropna(subset="product")
        .groupBy("product")
        .agg(count("*").alias("num_orders"))
    )
    return find_unmatched_keys(order_counts, get_product_names(products))


def audit_catalogue(
    orders: DataFrame, products: DataFrame, medians: Medians
) -> DataFrame:
    """Return listing and category counts, sales, and the ratio of median amount to lowest list price per catalogue name."""
    price = col("unit_price")
    listings = (
        products.dropna(subset="product_name")
        .groupBy(col("product_name").alias("product"))
        .agg(
            count("*").alias("num_listings"),
            count_distinct("category").alias("num_categories"),
            F.min(when(is_finite(price) & (price > 0), price)).alias("unit_price"),
        )
    )
    sales = (
        completed(orders)
        .groupBy("product")
        .agg(
            count("*").alias("num_completed"),
            sum_or_zero("amount").alias("total_revenue"),
            F.max("order_date").alias("last_sold"),
        )
    )
    return (
        listings.join(sales, "product", "left")
        .fillna({"num_completed": 0, "total_revenue": 0.0})
        .join(medians.by_product.rows, "product", "left")
        .withColumn("price_ratio", col("median_amount") / price)
        .drop("median_amount")
        .withColumnRenamed("product", "product_name")
    )


def suggest_names(
    orders: DataFrame, products: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Suggest the closest catalogue name within ``max_distance`` edits per unlisted product, ignoring case and padding."""
    unlisted = stage(unlisted_products(orders, products), "unlisted-products")
    unlisted_names = ensure_min_partitions(unlisted).select(
        "product", normalize_for_comparison(col("product")).alias("text")
    )
    catalogue_names = (
        get_product_names(products)
        .toDF("suggested_name")
        .withColumn("name", normalize_for_comparison(col("suggested_name")))
    )
    candidates = edit_distance_join(
        unlisted_names, "text", catalogue_names, "name", max_distance
    ).drop("text", "name")
    best_matches = first_per_group(
        candidates, ["product"], [col("distance"), col("suggested_name")]
    )
    return unlisted.join(best_matches, "product", "left")
