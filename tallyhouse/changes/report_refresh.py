"""Refresh the four reports from the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.changes.upserts import CustomerTable, OrderTable
from tallyhouse.cleaning.orders import clean_orders
from tallyhouse.reports.standard import build_reports, report_figures
from tallyhouse.reports.totals import sales_totals
from tallyhouse.session import run_concurrently
from tallyhouse.sources.report_store import ReportStore


class VersionedReports:
    """Customer and order tables, and versioned snapshots of the four reports derived from them.

    The tables are updated incrementally. The reports are fully recomputed, because one corrected amount can shift a
    median and change imputed amounts in every month. A version becomes visible only once all four reports are written.
    """

    def __init__(self, spark: SparkSession, path: str, products: DataFrame):
        self.spark = spark
        self.products = products
        self.customers = CustomerTable(spark, f"{path}/customers")
        self.orders = OrderTable(spark, f"{path}/orders")
        self._reports = ReportStore(spark, f"{path}/reports")

    def initialize(self, customers: DataFrame, raw_orders: DataFrame) -> ReportStore:
        """Load the initial clean customers and raw orders, and publish the first report version if none exists."""
        load_tasks = [
            lambda: self.customers.initialize(customers),
            lambda: self.orders.initialize(raw_orders),
        ]
        run_concurrently(self.spark, load_tasks)
        return self.current() if self._reports.editions.current() else self._publish()

    def refresh(
        self, customer_updates: DataFrame, order_updates: DataFrame
    ) -> ReportStore:
        """Merge a batch from each feed and publish the next report version."""
        merge_tasks = [
            lambda: self.customers.merge(customer_updates),
            lambda: self.orders.merge(order_updates),
        ]
        run_concurrently(self.spark, merge_tasks)
        return self._publish()

    def current(self) -> ReportStore:
        """Return the latest complete report version."""
        return self._reports.fixed()

    def _publish(self) -> ReportStore:
        totals = sales_totals(clean_orders(self.orders.read()), self.products)
        self._reports.save(build_reports(totals, self.customers.read(), self.products))
        return self.current()


def compare_report_versions(
    old_version: ReportStore, new_version: ReportStore
) -> DataFrame:
    """Return the ``old_value`` and ``new_value`` of every metric in either version; null where a version lacks it."""
    old_metrics = report_figures(old_version.load_all()).withColumnRenamed(
        "metric_value", "old_value"
    )
    new_metrics = report_figures(new_version.load_all()).withColumnRenamed(
        "metric_value", "new_value"
    )
    return (
        old_metrics.unionByName(new_metrics, allowMissingColumns=True)
        .groupBy("report", "row_key", "metric")
        .agg(
            F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")
        )
    )
