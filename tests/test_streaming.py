"""Tests for every streaming job with out-of-order events, redeliveries in later batches and a mid-batch crash."""

import random

import pytest

from tallyhouse import schemas
from tallyhouse.dataset import SalesData
from tallyhouse.plain_sql import get_sql_for_query
from tallyhouse.quality.defects import is_missing_both_ids
from tallyhouse.streaming.clean_feeds import CleanOrderFeed, LatestCustomers
from tallyhouse.streaming.job import STATE_STORE_CONFIG, deduplicate_within_batches
from tallyhouse.streaming.live_customers import LiveRegionalAnalysis, LiveTopCustomers
from tallyhouse.streaming.live_revenue import LiveMonthlyRevenue
from tallyhouse.streaming.order_lifecycle import RefundMatches, StalledOrders
from tallyhouse.streaming.windows import CategoryWindows, FeedQuality
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.datasets import (
    TABLE_SCHEMAS,
    make_dirty_skewed_tables,
    create_dataframe,
    write_tables,
)
from tests.stops import stopped_before_commit_of

# Query name -> (job class, static tables the job needs, table whose commit the simulated crash prevents).
JOBS = {
    "stream_clean_orders": (CleanOrderFeed, ["medians"], "quarantine"),
    "stream_latest_customers": (LatestCustomers, [], "customers"),
    "stream_monthly_revenue": (LiveMonthlyRevenue, ["medians"], "subtotals"),
    "stream_regional_analysis": (
        LiveRegionalAnalysis,
        ["customers", "products", "medians"],
        "report",
    ),
    "stream_top_customers": (
        LiveTopCustomers,
        ["customers", "products", "medians"],
        "report",
    ),
    "stream_category_windows": (CategoryWindows, ["products", "medians"], "windows"),
    "stream_feed_quality": (FeedQuality, [], "hours"),
    "stream_refund_matches": (RefundMatches, ["medians"], "matches"),
    "stream_stalled_orders": (StalledOrders, [], "waits"),
}


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return SalesData(spark, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_resumes_after_crash(spark, data, tmp_path, name):
    job_class, static_tables, failing_table = JOBS[name]
    input_dir = str(tmp_path / "inbox")
    (events,) = [
        rows
        for table, rows in make_dirty_skewed_tables().items()
        if TABLE_SCHEMAS[table] == job_class.source_schema
    ]
    random.Random(6).shuffle(events)

    def create_job():
        job = job_class(
            spark,
            str(tmp_path / "job"),
            *[getattr(data, table) for table in static_tables],
        )
        if job_class is LiveMonthlyRevenue:
            job.initialize(data.orders)
        return job

    def write_batch(rows):
        create_dataframe(spark, rows, job_class.source_schema).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)

    write_batch(events[0::3])
    create_job().catch_up(input_dir)
    write_batch(events[1::3])
    with stopped_before_commit_of(failing_table):
        create_job().catch_up(input_dir)
    write_batch(events[2::3])
    create_job().catch_up(input_dir)
    assert_matches_sql(create_job().read(), data.folder, get_sql_for_query(name))


def test_updates_without_ids_are_quarantined_once_and_session_config_is_restored(
    spark, data, tmp_path
):
    job = CleanOrderFeed(spark, str(tmp_path), data.medians)
    job.replay([data.order_updates, data.order_updates])
    updates_without_ids = data.order_updates.filter(is_missing_both_ids()).distinct()
    assert (
        updates_without_ids.schema == schemas.ORDER_UPDATES
        and not updates_without_ids.isEmpty()
    )
    assert_same_rows(job.quarantine.read(), updates_without_ids)
    assert [spark.conf.get(key, None) for key in STATE_STORE_CONFIG] == [None] * len(
        STATE_STORE_CONFIG
    )


def test_top_customers_report_updates_customers_absent_from_batch(spark, tmp_path):
    ids = [f"C{i:02}" for i in range(1, 12)]
    orders = [
        ("O", customer, "Wok", customer[1:], "2024-01-01", "done") for customer in ids
    ]
    customers = [(customer, "Made Up", None, None, None) for customer in ids]
    data = SalesData(
        spark,
        write_tables(tmp_path / "data", orders_raw=orders, customers_raw=customers),
    )
    job = LiveTopCustomers(
        spark, str(tmp_path / "job"), data.customers, data.products, data.medians
    )

    def replay_and_get_churn_flags(batch):
        return dict(
            collect_rows(
                job.replay([create_dataframe(spark, batch, schemas.RAW_ORDERS)]).select(
                    "customer_id", "churned"
                )
            )
        )

    assert replay_and_get_churn_flags(orders) == dict.fromkeys(ids[1:], False)
    assert replay_and_get_churn_flags(
        [("O", "C11", "Wok", "-11", None, "done")]
    ) == dict.fromkeys(ids[:-1], False)
    assert replay_and_get_churn_flags(
        [("O", None, None, None, "2024-04-01", "cancel")]
    ) == dict.fromkeys(ids[:-1], True)


def test_duplicates_are_removed_per_partition_before_shuffle(spark):
    events = spark.range(0, 30_000, 1, 3).selectExpr(
        "if(id % 3 = 0, -1, id) AS update_id"
    )
    counts = deduplicate_within_batches(events).selectExpr(
        "count_if(update_id < 0)", "count_if(update_id > 0)"
    )
    assert collect_rows(counts) == [(3, 20_000)]
