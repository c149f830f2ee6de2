"""Queries that replay a sales dataset's change feeds into tables in a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.changes.backfill import MonthPartitionedOrders, summarize_backfill
from tallyhouse.changes.region_history import (
    RegionHistory,
    build_region_periods,
    compute_revenue_by_historical_region,
)
from tallyhouse.changes.report_refresh import VersionedReports, compare_report_versions
from tallyhouse.changes.restatement import restate_revenue
from tallyhouse.changes.upserts import (
    CustomerTable,
    OrderTable,
    apply_changes,
    classify_changes,
    latest_changes,
)
from tallyhouse.cleaning.orders import clean_orders
from tallyhouse.dataset import SalesData
from tallyhouse.sources.replay import split_feed_into_batches
from tallyhouse.sources.scratch import new_scratch_path, stage


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed in batches, and return the clean customers with their change type."""
    data = SalesData(spark, data_dir)
    table = CustomerTable(spark, new_scratch_path(spark, "customers"))
    table.initialize(data.customers)
    before = table.read()
    for batch in split_feed_into_batches(data.customer_updates):
        table.merge(batch)
    return classify_changes(before, table.read(), "customer_id")


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed in batches, and return the raw orders with each updated order at its latest version."""
    data = SalesData(spark, data_dir)
    table = OrderTable(spark, new_scratch_path(spark, "orders"))
    table.initialize(data.raw_orders)
    for batch in split_feed_into_batches(data.order_updates):
        table.merge(batch)
    return table.read()


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every metric in the four stored reports before and after applying both change feeds."""
    data = SalesData(spark, data_dir)
    reports = VersionedReports(
        spark, new_scratch_path(spark, "refreshed-reports"), data.products
    )
    initial_version = reports.initialize(data.customers, data.raw_orders)
    return compare_report_versions(
        initial_version, reports.refresh(data.customer_updates, data.order_updates)
    )


def month_partition_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the order feed, and return each month's order counts before and after, and whether it was rewritten."""
    data = SalesData(spark, data_dir)
    table = MonthPartitionedOrders(spark, new_scratch_path(spark, "orders-by-month"))
    table.initialize(data.orders)
    month_stats = table.backfill(clean_orders(data.order_updates, data.medians))
    return summarize_backfill(month_stats, table.read())


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly completed revenue as of each delivery date of the order feed."""
    data = SalesData(spark, data_dir)
    return restate_revenue(data.orders, data.order_updates, data.medians)


def customer_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer feed in batches, and return each customer's region validity periods."""
    data = SalesData(spark, data_dir)
    history = RegionHistory(spark, new_scratch_path(spark, "region-history"))
    history.initialize(data.customers)
    for batch in split_feed_into_batches(data.customer_updates):
        history.merge(batch)
    return history.read()


def regional_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by customer region as of the order date, so region changes do not alter past revenue."""
    data = SalesData(spark, data_dir)
    latest_updates = stage(
        latest_changes(clean_orders(data.order_updates, data.medians)), "latest-changes"
    )
    periods = build_region_periods(data.customers, data.customer_updates)
    return compute_revenue_by_historical_region(
        apply_changes(data.orders, latest_updates), periods
    )
