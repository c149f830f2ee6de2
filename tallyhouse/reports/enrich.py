"""Enrich orders with customer details and catalogue listings.

Join keys use exact, null-safe equality. The catalogue is not deduplicated, so an order counts once per listing of
its product. The reports carry that number as a weight in the ``copies`` column to avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.operators.lookup import HotKeys, Lookup


def enrich_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join orders to customers and products, giving one row per matching listing. Unmatched orders are kept."""
    return join_products(
        join_customers(orders, customers), products, HotKeys(orders, "product")
    )


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join orders to customers. Customer columns are null for unmatched orders."""
    return Lookup.staged(customers, "customer_id").attach(orders)


def join_products(
    orders: DataFrame, products: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join each order to every listing of its product. Catalogue columns are null for unmatched orders."""
    return Lookup(
        products.withColumn("product", col("product_name")), "product"
    ).attach(orders, hot=hot_keys)


def with_customer_details(by_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``name`` and ``region`` to rows that are already aggregated by customer, and so have no hot keys."""
    details = customers.select(col("customer_id").alias("known_id"), "name", "region")
    return by_customer.join(
        details, col("customer_id").eqNullSafe(col("known_id")), "left"
    ).drop("known_id")


def count_listings(products: DataFrame, *extra_keys: str) -> DataFrame:
    """Count listings as ``copies``, grouped by ``product`` name and any additional catalogue columns."""
    return products.groupBy(col("product_name").alias("product"), *extra_keys).agg(
        count("*").alias("copies")
    )


def with_listing_counts(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``copies``, the order's weight in reports: its product's listing count, or 1 if unlisted."""
    duplicate_listings = count_listings(products).filter(col("copies") > 1)
    return Lookup(duplicate_listings, "product").attach(orders).fillna({"copies": 1})


def with_categories(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order and product ``category`` (null if none), with the ``copies`` in that category."""
    return (
        Lookup(count_listings(products, "category"), "product")
        .attach(orders)
        .fillna({"copies": 1})
    )
