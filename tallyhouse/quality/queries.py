"""Data quality queries. Each runs on a directory of sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.fields import sentinels_to_null
from tallyhouse.cleaning.orders import completed
from tallyhouse.dataset import SalesData
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.quality import amounts, counters, defects, duplicates, joins
from tallyhouse.reports.totals import sales_totals
from tallyhouse.sources.scratch import new_scratch_path


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in every customer and order column, before and after cleaning."""
    data = SalesData(spark, data_dir)
    customer_profile = counters.profile_nulls(data.raw_customers, data.customers)
    order_profile = counters.profile_order_nulls(data.raw_orders)
    return union_with_label(
        "dataset", {"customers": customer_profile, "orders": order_profile}
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows cleaning keeps, drops and deduplicates, and the emails, regions and amounts it flags or fills."""
    data = SalesData(spark, data_dir)
    customer_counters = counters.customer_counters(data.raw_customers.count())
    customer_summary = counters.summarize_counters(
        counters.clean_customers_with_flags(data.raw_customers), customer_counters
    )
    order_summary = counters.summarize_counters(
        data.raw_orders, counters.order_counters()
    )
    return union_with_label(
        "dataset", {"customers": customer_summary, "orders": order_summary}
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format and parsed value of each distinct order and signup date string, or nulls if unparseable."""
    data = SalesData(spark, data_dir)
    return defects.profile_date_values(data.raw_orders, data.raw_customers)


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw order status to its normalized status, or null if it is not a known alias."""
    return defects.profile_status_values(SalesData(spark, data_dir).raw_orders)


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of the raw orders that cleaning drops or repairs, with the reasons."""
    return defects.quarantine_orders(
        SalesData(spark, data_dir).raw_orders, new_scratch_path(spark, "quarantine")
    )


def product_amount_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's exact median amount, used for imputation, and its number of observed amounts."""
    return amounts.profile_amounts(SalesData(spark, data_dir).raw_orders)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amount is an outlier for the product, such as bulk orders and misplaced decimal points."""
    return amounts.find_amount_outliers(SalesData(spark, data_dir).typed_orders)


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's completed revenue into observed and median-imputed amounts."""
    data = SalesData(spark, data_dir)
    return amounts.compute_imputation_impact(data.typed_orders, data.medians)


def duplicate_customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicated customer ids and summarize the conflicting values that deduplication discards."""
    return duplicates.find_duplicate_customers(SalesData(spark, data_dir).raw_customers)


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids that are still duplicated after cleaning, with the revenue they double-count."""
    return duplicates.find_duplicate_orders(SalesData(spark, data_dir).orders)


def email_domain_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and shared customer emails by domain to assess whether customers can be contacted."""
    return duplicates.profile_email_domains(SalesData(spark, data_dir).customers)


def unmatched_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with no matching customer or product, and check the joins for fan-out."""
    data = SalesData(spark, data_dir)
    return joins.audit_joins(
        joins.count_orders_per_key(data.typed_orders), data.customers, data.products
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids and product names referenced by orders but missing from the master tables."""
    data = SalesData(spark, data_dir)
    return joins.find_orphan_keys(
        data.orders,
        sentinels_to_null(data.raw_customers, ["customer_id"]),
        data.products,
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile report totals by showing the revenue that each includes, excludes or double-counts."""
    data = SalesData(spark, data_dir)
    return joins.reconcile_reports(
        sales_totals(completed(data.orders), data.products),
        data.customers,
        data.products,
    )
