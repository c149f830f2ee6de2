"""Drill-downs that supplement the four standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    grouping,
    lit,
    try_divide,
    when,
)

from tallyhouse.cleaning.orders import completed
from tallyhouse.functions.amounts import round_money, sum_or_zero
from tallyhouse.functions.status import REFUNDED, STATUS_ALIASES, has_status
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.reports.enrich import with_categories, with_customer_details
from tallyhouse.reports.standard import TOP_N, category_sales
from tallyhouse.sources.scratch import stage

# Bit flags set in ``rolled_up`` when a row aggregates over the corresponding dimension.
ALL_MONTHS, ALL_REGIONS, ALL_CATEGORIES = 4, 2, 1


def build_revenue_cube(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of completed orders, exact distinct buyers and revenue over month, region and category.

    Null values form their own group; ``rolled_up`` distinguishes them from subtotals. Each customer has one region,
    so buyer counts are additive across regions and only four of the eight grouping sets need a distinct count.
    """
    month_column = "order_year_month"
    pre_aggregated = (
        with_categories(completed(orders), products)
        .groupBy("customer_id", month_column, "category")
        .agg(
            F.sum("copies").alias("sales"),
            sum_or_zero(col("amount") * col("copies")).alias("revenue"),
        )
    )
    grouping_sets = [
        ["region", month_column, "category"],
        ["region", month_column],
        ["region", "category"],
        ["region"],
    ]
    by_region = (
        with_customer_details(pre_aggregated, customers)
        .groupingSets(grouping_sets, "region", month_column, "category")
        .agg(
            (
                grouping(month_column) * ALL_MONTHS
                + grouping("category") * ALL_CATEGORIES
            ).alias("rolled_up"),
            F.sum("sales").alias("num_orders"),
            count_distinct("customer_id").alias("num_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    region_level = col("region_level")
    return (
        by_region.withColumn("region_level", explode(lit([0, ALL_REGIONS])))
        .groupBy(
            (col("rolled_up") + region_level).alias("rolled_up"),
            month_column,
            when(region_level == 0, col("region")).alias("region"),
            "category",
        )
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("num_orders", "num_customers", "total_revenue")
            ]
        )
    )


def get_top_products(
    by_product: DataFrame, products: DataFrame, count: int = TOP_N
) -> DataFrame:
    """Return the top ``count`` products by revenue per category, with revenue share. Null names are not ranked."""
    sales = stage(category_sales(by_product, products), "category-sales")
    sort_order = [round_money("revenue").desc(), col("product_name")]
    top_products = top_n_per_group(
        sales.dropna(subset="product_name"), ["category"], sort_order, count
    )
    return top_products.join(
        sales.groupBy("category").agg(F.sum("revenue").alias("category_revenue")),
        "category",
    ).select(
        "category",
        "position",
        "product_name",
        col("sales").alias("num_orders"),
        col("revenue").alias("total_revenue"),
        try_divide("revenue", "category_revenue").alias("revenue_share"),
    )


def compute_status_mix(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count orders by status for each category and month, with the refunded amount and refund rate."""
    status_counts = (
        with_categories(orders, products)
        .groupBy("category", "order_year_month")
        .agg(
            F.sum("copies").alias("num_orders"),
            *[
                sum_or_zero("copies", has_status(status)).alias(f"num_{status}")
                for status in STATUS_ALIASES
            ],
            sum_or_zero("copies", col("status").isNull()).alias("num_unknown"),
            sum_or_zero(col("amount") * col("copies"), has_status(REFUNDED)).alias(
                "refunded_amount"
            ),
        )
    )
    num_refunded = col("num_refunded")
    return status_counts.withColumn(
        "refund_rate", try_divide(num_refunded, num_refunded + col("num_completed"))
    )
