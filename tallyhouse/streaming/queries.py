"""Entry points that run the streaming jobs on a directory of sales tables.

Each function replays the archived feed in several batches and returns the job's final stored result. The job stops
after each batch and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.medians import Medians
from tallyhouse.dataset import SalesData
from tallyhouse.sources.replay import split_into_batches, split_feed_into_batches
from tallyhouse.sources.scratch import new_scratch_path, stage
from tallyhouse.streaming.clean_feeds import CleanOrderFeed, LatestCustomers
from tallyhouse.streaming.live_customers import (
    LiveCustomerReport,
    LiveRegionalAnalysis,
    LiveTopCustomers,
)
from tallyhouse.streaming.live_revenue import LiveMonthlyRevenue
from tallyhouse.streaming.order_lifecycle import RefundMatches, StalledOrders
from tallyhouse.streaming.windows import CategoryWindows, FeedQuality


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated order updates, imputing amounts with the medians of the order export."""
    data = SalesData(spark, data_dir)
    job = CleanOrderFeed(
        spark, new_scratch_path(spark, "clean-order-feed"), _load_medians(data)
    )
    return job.replay(split_feed_into_batches(data.order_updates))


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each customer in the customer feed."""
    job = LatestCustomers(spark, new_scratch_path(spark, "latest-customers"))
    return job.replay(
        split_feed_into_batches(SalesData(spark, data_dir).customer_updates)
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly completed revenue, seeded from the cleaned orders and updated from the order feed."""
    data = SalesData(spark, data_dir)
    job = LiveMonthlyRevenue(
        spark, new_scratch_path(spark, "live-monthly-revenue"), _load_medians(data)
    )
    job.initialize(data.orders)
    return job.replay(split_feed_into_batches(data.order_updates))


def stream_regional_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional report, computed incrementally from a stream of raw orders."""
    return _replay_raw_orders(LiveRegionalAnalysis, SalesData(spark, data_dir))


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers and their churn flags, computed incrementally from a stream of raw orders."""
    return _replay_raw_orders(LiveTopCustomers, SalesData(spark, data_dir))


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed order value per category in sliding seven-day windows, counting late updates separately."""
    data = SalesData(spark, data_dir)
    job = CategoryWindows(
        spark,
        new_scratch_path(spark, "category-windows"),
        data.products,
        _load_medians(data),
    )
    return job.replay(split_feed_into_batches(data.order_updates))


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly delivery counts, defect counts and maximum delay for the order feed."""
    job = FeedQuality(spark, new_scratch_path(spark, "feed-quality"))
    return job.replay(split_feed_into_batches(SalesData(spark, data_dir).order_updates))


def stream_refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund in the order feed to the completions that it reverses."""
    data = SalesData(spark, data_dir)
    job = RefundMatches(
        spark, new_scratch_path(spark, "refund-matches"), _load_medians(data)
    )
    return job.replay(split_feed_into_batches(data.order_updates))


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders in the feed that stayed pending for over seven days, delaying revenue."""
    job = StalledOrders(spark, new_scratch_path(spark, "stalled-orders"))
    return job.replay(split_feed_into_batches(SalesData(spark, data_dir).order_updates))


def _load_medians(data: SalesData) -> Medians:
    path = new_scratch_path(data.spark, "stored-medians")
    data.medians.save(path)
    return Medians.load(data.spark, path)


def _replay_raw_orders(
    report_cls: type[LiveCustomerReport], data: SalesData
) -> DataFrame:
    folder = new_scratch_path(data.spark, report_cls.report_name)
    job = report_cls(
        data.spark,
        folder,
        stage(data.customers, "customers"),
        data.products,
        _load_medians(data),
    )
    # The export has no arrival timestamps, so each batch contains a mix of order dates.
    return job.replay(split_into_batches(data.raw_orders, F.hash("order_id")))
