"""Entry points that run the product analyses on a folder of sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dataset import SalesData
from tallyhouse.products import baskets, catalogue


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the catalogue for duplicate or conflicting listings, unsold products and amounts far from the list price."""
    data = SalesData(spark, data_dir)
    return catalogue.audit_catalogue(data.orders, data.products, data.medians)


def product_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalogue name within an edit distance of two for each unmatched product."""
    data = SalesData(spark, data_dir)
    return catalogue.suggest_names(data.typed_orders, data.products)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten other products most often bought by the same customers."""
    data = SalesData(spark, data_dir)
    return baskets.compute_product_affinity(
        baskets.products_bought(data.typed_orders, data.products)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bundle candidates: all product sets with at least 1% support and at least ten buyers."""
    data = SalesData(spark, data_dir)
    return baskets.find_frequent_product_sets(
        baskets.products_bought(data.typed_orders, data.products)
    )
