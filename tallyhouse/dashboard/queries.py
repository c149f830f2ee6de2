"""Queries for dashboard views and requests, each run on a directory of sales tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.orders import completed
from tallyhouse.dashboard import requests, views
from tallyhouse.dataset import SalesData
from tallyhouse.reports.queries import monthly_revenue, top_customers
from tallyhouse.reports.standard import customer_spend
from tallyhouse.reports.totals import compute_totals_by
from tallyhouse.schemas import REPORTS
from tallyhouse.sources.report_store import ReportStore
from tallyhouse.sources.scratch import new_scratch_path


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total revenue, buyers, orders, categories and the month range from the stored reports."""
    store = _store_reports(SalesData(spark, data_dir), views.HEADLINE_REPORTS)
    return views.compute_headline_totals(store.load_all(views.HEADLINE_REPORTS))


def revenue_month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last month with revenue from completed orders."""
    return views.get_month_bounds(monthly_revenue(spark, data_dir))


def sort_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten customers by name, region, spend and churn flag, each ascending and descending."""
    return views.rank_by_all_sort_orders(top_customers(spark, data_dir))


def report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the stored reports can answer each dashboard request, and the result's row count."""
    data = SalesData(spark, data_dir)
    return requests.resolve_requests(
        data.report_requests, _store_reports(data).load_all()
    )


def dashboard_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result rows for each dashboard request, using only the stored reports."""
    data = SalesData(spark, data_dir)
    return requests.answer_requests(data.report_requests, _store_reports(data).folder)


def revenue_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for each monthly revenue request, filtered by its optional start and end months."""
    return requests.answer_month_ranges(
        SalesData(spark, data_dir).report_requests, monthly_revenue(spark, data_dir)
    )


def search_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches among the top ten customers for each name search request."""
    return requests.answer_searches(
        SalesData(spark, data_dir).report_requests, top_customers(spark, data_dir)
    )


def search_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard's name searches against all paying customers instead of only the top ten."""
    data = SalesData(spark, data_dir)
    spend = customer_spend(
        compute_totals_by("customer_id", completed(data.orders), data.products),
        data.customers,
    )
    return requests.search_paying_customers(data.report_requests, spend)


def _store_reports(
    data: SalesData, report_names: Iterable[str] = tuple(REPORTS)
) -> ReportStore:
    store = ReportStore(data.spark, new_scratch_path(data.spark, "reports"))
    store.save({name: data.reports[name] for name in report_names})
    return store
