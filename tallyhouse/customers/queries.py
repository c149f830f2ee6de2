"""Customer analytics queries, each run on a directory of sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.orders import completed
from tallyhouse.customers import churn, cohorts, identity, matching, value
from tallyhouse.dataset import SalesData
from tallyhouse.reports import standard
from tallyhouse.reports.totals import customer_totals, compute_totals_by


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named buyer's completed spend, overall rank and cumulative share of revenue."""
    data = SalesData(spark, data_dir)
    spend = standard.customer_spend(
        compute_totals_by("customer_id", completed(data.orders), data.products),
        data.customers,
    )
    return value.rank_by_spend(spend.drop("last_completed_date"))


def flag_churned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named buyer's spend and churn flag, for targeting win-back campaigns."""
    data = SalesData(spark, data_dir)
    return value.get_spend_with_churn_flags(
        customer_totals(data.orders, data.products), data.customers
    )


def top_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend in each region, with churn flags."""
    data = SalesData(spark, data_dir)
    return value.get_top_per_region(
        customer_totals(data.orders, data.products), data.customers
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return value.compute_rfm_scores(SalesData(spark, data_dir).orders)


def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each buyer, registered or not, has gone 90 days without a completed order."""
    return churn.compute_churn_flags(SalesData(spark, data_dir).typed_orders)


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyers with a completed order in the last 90 days of the data."""
    return churn.get_active_customers(SalesData(spark, data_dir).typed_orders)


def churn_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered customers, buyers and churned buyers per region, with the churned buyers' total spend."""
    data = SalesData(spark, data_dir)
    return churn.compute_churn_by_region(data.orders, data.customers)


def churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, churned, newly churned and reactivated buyers at the end of each month."""
    return churn.compute_churn_history(SalesData(spark, data_dir).typed_orders)


def customer_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's activity periods, split on gaps of more than 90 days between purchases."""
    return churn.compute_activity_periods(SalesData(spark, data_dir).orders)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each signup cohort."""
    data = SalesData(spark, data_dir)
    return cohorts.compute_cohort_retention(data.orders, data.customers)


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signup-to-purchase conversions and median days to convert, by region and signup month."""
    data = SalesData(spark, data_dir)
    return cohorts.compute_signup_conversion(data.typed_orders, data.customers)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer ID to an identity group by transitively linking shared email addresses."""
    return identity.build_identity_groups(SalesData(spark, data_dir).raw_customers)


def merged_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and churn for customers with multiple IDs, who may falsely appear churned under a single ID."""
    data = SalesData(spark, data_dir)
    return identity.aggregate_spend_by_group(
        identity.find_linked_ids(data.raw_customers), data.orders
    )


def fuzzy_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by fuzzy matching names and emails, with the rule that matched each ID."""
    return matching.match_customers(SalesData(spark, data_dir).raw_customers)
