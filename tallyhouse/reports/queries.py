"""Join and report queries. Each runs on a directory of sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.orders import completed
from tallyhouse.dataset import SalesData
from tallyhouse.reports import breakdowns, churn_rule, enrich, standard, trends
from tallyhouse.reports.totals import customer_totals, compute_totals_by


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join cleaned orders to their customer details."""
    data = SalesData(spark, data_dir)
    return enrich.join_customers(data.orders, data.customers)


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join cleaned orders to every catalogue listing of their product."""
    data = SalesData(spark, data_dir)
    return enrich.join_products(data.orders, data.products)


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned orders with customer and catalogue details, as a wide table for ad hoc analysis."""
    data = SalesData(spark, data_dir)
    return enrich.enrich_orders(data.orders, data.customers, data.products)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed revenue per calendar month."""
    data = SalesData(spark, data_dir)
    return standard.monthly_revenue(
        compute_totals_by("order_year_month", completed(data.orders), data.products)
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend, flagged as churned after 90 days without a completed order."""
    data = SalesData(spark, data_dir)
    return standard.top_customers(
        customer_totals(data.orders, data.products), data.customers
    )


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend, with order counts. Faster than ``top_customers`` as it needs no dates."""
    data = SalesData(spark, data_dir)
    spend = standard.customer_spend(
        compute_totals_by("customer_id", completed(data.orders), data.products),
        data.customers,
    )
    return standard.get_top_spenders(spend.drop("last_completed_date"))


def churn_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order date of any status and the inclusive cutoff for recent purchases, 90 days earlier."""
    return churn_rule.churn_cutoff(SalesData(spark, data_dir).typed_orders)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed revenue, average order value and order count per product category."""
    data = SalesData(spark, data_dir)
    return standard.category_performance(
        compute_totals_by("product", completed(data.orders), data.products),
        data.products,
    )


def regional_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer count, order count, completed revenue and revenue per buyer for each customer region."""
    data = SalesData(spark, data_dir)
    return standard.regional_analysis(
        compute_totals_by("customer_id", completed(data.orders), data.products),
        data.customers,
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue with a running total and month-over-month and year-over-year ratios."""
    return trends.compute_revenue_growth(monthly_revenue(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily completed revenue per region, with trailing 30-day revenue and distinct buyers."""
    data = SalesData(spark, data_dir)
    return trends.compute_daily_trend(data.orders, data.customers, data.products)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers and revenue by month, region and category with all subtotals, for cross-filtered views."""
    data = SalesData(spark, data_dir)
    return breakdowns.build_revenue_cube(data.orders, data.customers, data.products)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    data = SalesData(spark, data_dir)
    return breakdowns.get_top_products(
        compute_totals_by("product", completed(data.orders), data.products),
        data.products,
    )


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status for each category and month.

    Includes the pending, cancelled and refunded orders that the revenue reports exclude.
    """
    data = SalesData(spark, data_dir)
    return breakdowns.compute_status_mix(data.orders, data.products)
