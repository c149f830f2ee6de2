"""Tests that merging change batches is order-independent, idempotent and recoverable after failures."""

import pytest
from pyspark.sql.functions import col

from tallyhouse.changes.backfill import MonthPartitionedOrders, summarize_backfill
from tallyhouse.changes.region_history import RegionHistory
from tallyhouse.changes.upserts import CustomerTable, OrderTable, classify_changes
from tallyhouse.cleaning.orders import clean_orders
from tallyhouse.dataset import SalesData
from tallyhouse.functions.text import is_missing
from tallyhouse.plain_sql import load_sql
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.datasets import FEED_START, write_tables
from tests.stops import stopped_before_commit_of


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return SalesData(spark, awkward_dir)


def merge_with_failure_and_replay(table, updates_df, last_table_written):
    """Merge two batches whose changes interleave in time, retrying one after a failure and replaying the other."""
    is_even = col("update_id") % 2 == 0
    table.merge(updates_df.filter(is_even))
    with stopped_before_commit_of(last_table_written):
        table.merge(updates_df.filter(~is_even))
    table.merge(updates_df.filter(~is_even))
    table.merge(updates_df.filter(is_even))


def test_customer_upsert_matches_sql(spark, data, tmp_path):
    table = CustomerTable(spark, str(tmp_path / "customers"))
    table.initialize(data.customers)
    merge_with_failure_and_replay(table, data.customer_updates, "customers")
    changes_df = classify_changes(data.customers, table.read(), "customer_id")
    assert_matches_sql(changes_df, data.folder, load_sql("upsert_customers"))


def test_order_upsert_matches_sql_and_quarantines_missing_ids(spark, data, tmp_path):
    table = OrderTable(spark, str(tmp_path))
    table.initialize(data.raw_orders)
    merge_with_failure_and_replay(table, data.order_updates, "orders")
    table.initialize(data.raw_orders)
    assert_matches_sql(table.read(), data.folder, load_sql("upsert_orders"))
    assert_same_rows(
        table.quarantined(),
        data.order_updates.filter(is_missing(col("order_id"))).distinct(),
    )
    assert (
        spark.read.schema(data.raw_orders.schema)
        .parquet(str(tmp_path / "orders/batch=3"))
        .isEmpty()
    )


def test_initial_load_does_not_sort_or_shuffle_orders(spark, tmp_path):
    orders = [(f"O{i}", None, None, None, None, None) for i in range(9, 0, -1)]
    table = OrderTable(spark, str(tmp_path / "stored"))
    table._table.rows_per_bucket = 5
    raw_df = SalesData(spark, write_tables(tmp_path, orders_raw=orders)).raw_orders
    with stopped_before_commit_of("orders"):
        table.initialize(raw_df)
    table.initialize(raw_df)
    assert collect_rows(table.read().drop("update_id")) == orders


def test_region_history_matches_sql(spark, data, tmp_path):
    history = RegionHistory(spark, str(tmp_path))
    history.initialize(data.customers)
    merge_with_failure_and_replay(history, data.customer_updates, "periods")
    assert_matches_sql(history.read(), data.folder, load_sql("customer_region_history"))


def test_backfill_clears_emptied_partitions_and_skips_unaffected_ones(spark, tmp_path):
    def make_order(order_id, order_date):
        return order_id, "C1", "Wok", "10", order_date, "done"

    initial_orders = [
        make_order("stays", "2024-01-01"),
        make_order("moves", "2024-02-01"),
        make_order("gets a date", None),
    ]
    changed_orders = [
        make_order("moves", "2024-03-01"),
        make_order("gets a date", "2024-03-02"),
    ]
    updates = [
        (update_id, FEED_START, FEED_START, *row)
        for update_id, row in enumerate(changed_orders)
    ]
    data = SalesData(
        spark,
        write_tables(
            tmp_path / "data", orders_raw=initial_orders, order_updates=updates
        ),
    )
    table = MonthPartitionedOrders(spark, str(tmp_path / "orders"))
    table.initialize(data.orders)

    def get_january_file_mtimes():
        files = (tmp_path / "orders/order_year_month=2024-01").iterdir()
        return {(file.name, file.stat().st_mtime_ns) for file in files}

    original_mtimes = get_january_file_mtimes()
    months = table.backfill(clean_orders(data.order_updates, data.medians))
    assert_same_rows(
        summarize_backfill(months, table.read()),
        [
            ("2024-01", 1, 1, 10.0, False),
            ("2024-02", 1, 0, 0.0, True),
            ("2024-03", 0, 2, 20.0, True),
            (None, 1, 0, 0.0, True),
        ],
    )
    first_run_rows = collect_rows(table.read())
    table.backfill(clean_orders(data.order_updates, data.medians))
    assert_same_rows(table.read(), first_run_rows)
    assert get_january_file_mtimes() == original_mtimes
