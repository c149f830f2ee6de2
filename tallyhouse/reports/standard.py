"""The four standard reports used by the dashboard.

Each covers completed orders and excludes only those missing its own grouping key, so their revenue totals can differ.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tallyhouse.functions.amounts import round_money
from tallyhouse.operators.ordering import sort_by_key
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.reports.churn_rule import CHURN_DAYS, churn_cutoff, flag_churned
from tallyhouse.reports.enrich import count_listings, with_customer_details
from tallyhouse.reports.totals import SalesTotals
from tallyhouse.schemas import REPORTS

TOP_N = 10


def build_reports(
    totals: SalesTotals, customers: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Build the four reports, keyed by name and sorted for output."""
    return {
        "monthly_revenue": sort_by_key(monthly_revenue(totals.by_month)),
        "top_customers": top_customers(totals.by_customer, customers),
        "category_performance": sort_by_key(
            category_performance(totals.by_product, products)
        ),
        "regional_analysis": sort_by_key(
            regional_analysis(totals.by_customer, customers)
        ),
    }


def monthly_revenue(by_month: DataFrame) -> DataFrame:
    """Return the revenue for each month with a completed order."""
    months_with_sales = by_month.dropna(subset="last_completed_date")
    return months_with_sales.select(
        "order_year_month", col("revenue").alias("total_revenue")
    )


def top_customers(
    by_customer: DataFrame,
    customers: DataFrame,
    count: int = TOP_N,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Return the top ``count`` customers in descending order of spend, with a churn flag."""
    cutoff = churn_cutoff(by_customer, "last_order_date", churn_days)
    flagged = flag_churned(customer_spend(by_customer, customers), cutoff)
    return get_top_spenders(flagged.select(*REPORTS["top_customers"].names), count)


def customer_spend(by_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order count, total spend and last purchase date for each buyer with an id and a name."""
    valid_customers = customers.select("customer_id", "name", "region").dropna()
    return valid_customers.join(
        by_customer.filter(col("sales") > 0), "customer_id"
    ).select(
        *valid_customers.columns,
        col("sales").alias("num_orders"),
        col("revenue").alias("total_spend"),
        "last_completed_date",
    )


def spend_desc_order() -> list[Column]:
    """Return sort expressions for descending spend, with customer id as a deterministic tiebreaker."""
    return [round_money("total_spend").desc(), col("customer_id").asc()]


def get_top_spenders(spend: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the top ``count`` rows by spend. Ties at the limit do not add extra rows."""
    return spend.orderBy(*spend_desc_order()).limit(count)


def category_performance(by_product: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue, average order value and the count of orders with an amount for each category with sales."""
    revenue = F.sum("revenue")
    num_orders = F.sum("priced_sales")
    return (
        category_sales(by_product, products)
        .groupBy("category")
        .agg(
            revenue.alias("total_revenue"),
            try_divide(revenue, num_orders).alias("avg_order_value"),
            num_orders.alias("num_orders"),
        )
    )


def category_sales(by_product: DataFrame, products: DataFrame) -> DataFrame:
    """Return order counts and revenue per category for each product with sales, weighted by listing count."""
    listing_counts = count_listings(products, "category").dropna(subset="category")
    product_categories = listing_counts.withColumnRenamed("product", "product_name")
    products_with_sales = by_product.filter(col("completed_orders") > 0)
    return products_with_sales.join(
        product_categories, col("product").eqNullSafe(col("product_name"))
    ).select(
        "category",
        "product_name",
        (col("completed_orders") * col("copies")).alias("sales"),
        (col("priced_orders") * col("copies")).alias("priced_sales"),
        (col("completed_amount") * col("copies")).alias("revenue"),
    )


def regional_analysis(by_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Return buyer count, count of orders with an id, revenue and revenue per buyer for each region with sales."""
    buyers = with_customer_details(
        by_customer.filter(col("sales") > 0), customers
    ).dropna(subset="region")
    return merge_regional_metrics(
        compute_regional_metrics(buyers, col("customer_id").isNotNull())
    )


def compute_regional_metrics(
    buyers: DataFrame, counts_as_customer: Column
) -> DataFrame:
    """Return partial regional metrics per buyer. Rows matching ``counts_as_customer`` add 1 to ``num_customers``."""
    return buyers.select(
        "region",
        counts_as_customer.cast("long").alias("num_customers"),
        col("numbered_sales").alias("num_orders"),
        col("revenue").alias("total_revenue"),
    )


def merge_regional_metrics(partial_metrics: DataFrame) -> DataFrame:
    """Aggregate partial metrics, which may include rows from a previous report, into the regional report."""
    aggregations = [
        F.sum(name).alias(name)
        for name in ("num_customers", "num_orders", "total_revenue")
    ]
    by_region = partial_metrics.groupBy("region").agg(*aggregations)
    return by_region.withColumn(
        "avg_revenue_per_customer", try_divide("total_revenue", "num_customers")
    )


def report_figures(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports' numeric and boolean columns to ``report``, ``row_key``, ``metric``, ``metric_value``."""
    return union_with_label(
        "report", {name: _unpivot_metrics(report) for name, report in reports.items()}
    )


def _unpivot_metrics(report: DataFrame) -> DataFrame:
    metrics = [
        col(name).cast("double") for name, dtype in report.dtypes if dtype != "string"
    ]
    keyed = report.select(col(report.columns[0]).alias("row_key"), *metrics)
    return keyed.unpivot("row_key", None, "metric", "metric_value")
