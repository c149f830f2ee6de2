"""Run merges and streaming jobs by name, persisting their state in a directory between runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.changes.region_history import RegionHistory
from tallyhouse.changes.upserts import CustomerTable, OrderTable
from tallyhouse.cleaning.medians import Medians
from tallyhouse.dataset import SalesData
from tallyhouse.intake.loader import OrderFileLoader
from tallyhouse.sources.batch_tables import BatchLog
from tallyhouse.sources.parquet_files import read_parquet
from tallyhouse.streaming.clean_feeds import CleanOrderFeed, LatestCustomers
from tallyhouse.streaming.live_customers import LiveRegionalAnalysis, LiveTopCustomers
from tallyhouse.streaming.live_revenue import LiveMonthlyRevenue
from tallyhouse.streaming.order_lifecycle import RefundMatches, StalledOrders
from tallyhouse.streaming.windows import CategoryWindows, FeedQuality

MERGE_TARGETS = ("customers", "orders", "region_history", "order_files")

# Maps each streaming job name to its class and required static inputs.
STREAMING_JOBS = {
    "clean_orders": (CleanOrderFeed, ["medians"]),
    "latest_customers": (LatestCustomers, []),
    "monthly_revenue": (LiveMonthlyRevenue, ["medians"]),
    "regional_analysis": (LiveRegionalAnalysis, ["customers", "products", "medians"]),
    "top_customers": (LiveTopCustomers, ["customers", "products", "medians"]),
    "category_windows": (CategoryWindows, ["products", "medians"]),
    "feed_quality": (FeedQuality, []),
    "refund_matches": (RefundMatches, ["medians"]),
    "stalled_orders": (StalledOrders, []),
}


def merge(name: str, data: SalesData, batch_path: str, state_dir: str) -> DataFrame:
    """Merge a Parquet batch into one of :data:`MERGE_TARGETS`, initialized from ``data``, and return the table."""
    read_batch = partial(read_parquet, data.spark, [batch_path])
    if name == "order_files":
        loader = OrderFileLoader(data.spark, state_dir)
        loader.load(read_batch(schemas.ORDER_FILES))
        return loader.orders()
    table_classes = {
        "customers": CustomerTable,
        "orders": OrderTable,
        "region_history": RegionHistory,
    }
    table = table_classes[name](data.spark, state_dir)
    table.initialize(data.raw_orders if name == "orders" else data.customers)
    table.merge(
        read_batch(
            schemas.ORDER_UPDATES if name == "orders" else schemas.CUSTOMER_UPDATES
        )
    )
    return table.read()


def catch_up(name: str, data: SalesData, input_dir: str, state_dir: str) -> DataFrame:
    """Run one of :data:`STREAMING_JOBS` on the new files in ``input_dir`` and return its stored result."""
    job_class, input_attrs = STREAMING_JOBS[name]
    inputs = [
        (
            _get_initial_medians(data, state_dir)
            if attr == "medians"
            else getattr(data, attr)
        )
        for attr in input_attrs
    ]
    job = job_class(data.spark, state_dir, *inputs)
    if isinstance(job, LiveMonthlyRevenue) and not job.report.batches.current():
        job.initialize(data.orders)
    job.catch_up(input_dir)
    return job.read()


def _get_initial_medians(data: SalesData, state_dir: str) -> Medians:
    """Return the medians persisted on the job's first run, so that all batches are imputed consistently."""
    batch_log = BatchLog(data.spark, f"{state_dir}/medians")
    batch_log.commit(0, lambda batch_dir: data.medians.save(batch_dir, "overwrite"))
    return Medians.load(data.spark, batch_log.folder(0))
