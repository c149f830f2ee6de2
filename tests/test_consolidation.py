"""Tests for the shuffle volume and output of order consolidation."""

from pyspark.sql.functions import col, lit

from tallyhouse.changes.upserts import apply_changes
from tallyhouse.dataset import SalesData
from tallyhouse.operators.lookup import BROADCAST_LIMIT_CONF
from tallyhouse.plans.consolidation import CONSOLIDATED_ORDERS, consolidate_orders
from tallyhouse.session import defaults
from tallyhouse.sources.csv_files import read_csv
from tests.compare import assert_same_rows, count_shuffled_rows


def test_unchanged_orders_are_not_shuffled_when_updates_exceed_broadcast_limit(spark):
    orders_df = spark.range(20_000).select(
        col("id").alias("order_id"), lit("old").alias("status")
    )
    updates_df = orders_df.filter("order_id % 50 = 0").withColumn("status", lit("new"))
    with defaults(spark, {BROADCAST_LIMIT_CONF: "5000"}):
        merged_df = apply_changes(orders_df, updates_df)
    assert count_shuffled_rows(merged_df) < 5000
    assert_same_rows(
        merged_df,
        [(order_id, "old" if order_id % 50 else "new") for order_id in range(20_000)],
    )


def test_compressed_output_matches_uncompressed(spark, awkward_dir, tmp_path):
    data = SalesData(spark, awkward_dir)
    sources = data.raw_orders, data.order_updates, data.order_files, data.web_orders
    consolidate_orders(*sources, f"{tmp_path}/plain")
    consolidate_orders(*sources, f"{tmp_path}/small", compressed=True)
    assert {part.suffix for part in tmp_path.glob("small/orders_clean/part-*")} == {
        ".gz"
    }
    output_dfs = [
        read_csv(spark, f"{tmp_path}/{name}/orders_clean", CONSOLIDATED_ORDERS)
        for name in ("small", "plain")
    ]
    assert_same_rows(*output_dfs)
