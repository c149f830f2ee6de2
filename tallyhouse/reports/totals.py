"""Order totals by month, customer and product, used as inputs to the reports.

Orders are pre-aggregated before the customer and category joins, so only partial aggregates are shuffled. This also
avoids join skew: an account that places a third of all orders is reduced to one row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, grouping, when

from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.status import COMPLETED, has_status
from tallyhouse.reports.enrich import with_listing_counts
from tallyhouse.sources.parquet_files import read_parquet
from tallyhouse.sources.scratch import new_scratch_path, stage


class SalesTotals(NamedTuple):
    by_month: DataFrame
    by_customer: DataFrame
    by_product: DataFrame


def compute_totals_by(key: str, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate cleaned orders of every status to one row per value of ``key``, including null.

    ``order_rows`` and ``last_order_date`` cover all orders. ``completed_orders``, ``priced_orders`` (non-null
    amount), ``completed_amount`` and ``last_completed_date`` cover completed orders. The rest are weighted by
    listing count: ``joined_rows`` for any status, and ``sales``, ``numbered_sales`` (non-null order id) and
    ``revenue`` for completed orders.
    """
    return (
        with_listing_counts(orders, products).groupBy(key).agg(*_sales_aggregations())
    )


def customer_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return totals by customer, staged because both the spend and the churn cutoff are computed from them."""
    return stage(compute_totals_by("customer_id", orders, products), "customer-totals")


def sales_totals(orders: DataFrame, products: DataFrame) -> SalesTotals:
    """Compute totals by month, customer and product in a single scan of the orders."""
    keys = ["order_year_month", "customer_id", "product"]
    grouped_by = coalesce(*[when(grouping(key) == 0, key) for key in keys]).alias(
        "grouped_by"
    )
    aggregated = (
        with_listing_counts(orders, products)
        .groupingSets([[key] for key in keys], *keys)
        .agg(grouped_by, *_sales_aggregations())
    )
    path = new_scratch_path(orders.sparkSession, "sales-totals")
    aggregated.write.partitionBy("grouped_by").parquet(path)
    totals = read_parquet(orders.sparkSession, [path], aggregated.schema)
    measures = totals.drop("grouped_by", *keys).columns
    return SalesTotals(
        *[
            totals.filter(col("grouped_by") == key).select(key, *measures)
            for key in keys
        ]
    )


def _sales_aggregations() -> list[Column]:
    is_completed = has_status(COMPLETED)
    return [
        count("*").alias("order_rows"),
        F.max("order_date").alias("last_order_date"),
        count_if(is_completed).alias("completed_orders"),
        count(when(is_completed, col("amount"))).alias("priced_orders"),
        sum_or_zero("amount", is_completed).alias("completed_amount"),
        F.max(when(is_completed, col("order_date"))).alias("last_completed_date"),
        F.sum("copies").alias("joined_rows"),
        sum_or_zero("copies", is_completed).alias("sales"),
        sum_or_zero("copies", is_completed & col("order_id").isNotNull()).alias(
            "numbered_sales"
        ),
        sum_or_zero(col("amount") * col("copies"), is_completed).alias("revenue"),
    ]
