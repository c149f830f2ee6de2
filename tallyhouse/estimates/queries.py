"""Approximate queries that run on a directory of sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dataset import SalesData
from tallyhouse.estimates import sketches
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.sources.parquet_files import store_parquet
from tallyhouse.sources.scratch import new_scratch_path


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of non-imputed amounts, per product and overall (rank error <= 0.05%)."""
    return sketches.estimate_amount_quantiles(SalesData(spark, data_dir).typed_orders)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that appear in at least 1% of raw orders, without counting every key."""
    return sketches.find_heavy_hitters(
        SalesData(spark, data_dir).raw_orders,
        {"customer": "customer_id", "product": "product"},
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw inputs: non-missing count, maximum length and approximate distinct count per column."""
    data = SalesData(spark, data_dir)
    tables = {"customers": data.raw_customers, "orders": data.raw_orders}
    return union_with_label(
        "dataset",
        {name: sketches.profile_columns(raw_df) for name, raw_df in tables.items()},
    )


def approx_regional_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per region by month, by year and overall, from persisted monthly sketches."""
    data = SalesData(spark, data_dir)
    monthly_sketches = sketches.build_monthly_buyer_sketches(
        data.typed_orders, data.customers
    )
    return sketches.estimate_buyers_by_period(
        store_parquet(monthly_sketches, new_scratch_path(spark, "buyer-sketches"))
    )
