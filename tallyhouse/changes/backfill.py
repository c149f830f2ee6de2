"""Clean orders partitioned by month, so that late-arriving updates rewrite only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from tallyhouse.changes.upserts import apply_changes, latest_changes
from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.status import COMPLETED, has_status
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.reshape import create_empty_df, union_all
from tallyhouse.schemas import CLEAN_ORDERS
from tallyhouse.sources.scratch import stage

MONTH_COLUMN = "order_year_month"


class MonthPartitionedOrders:
    """A plain Parquet table partitioned by month. Orders without a date go in the null partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = path

    def initialize(self, orders: DataFrame) -> None:
        """Create the table from clean orders."""
        orders.hint("rebalance", MONTH_COLUMN).write.partitionBy(MONTH_COLUMN).parquet(
            self.folder
        )

    def read(self) -> DataFrame:
        """Read the stored orders. Filtering by month enables partition pruning."""
        return self.spark.read.schema(CLEAN_ORDERS).parquet(self.folder)

    def backfill(self, clean_updates: DataFrame) -> DataFrame:
        """Upsert each order's latest update. The write is idempotent.

        Returns one row per month, with its ``orders_before`` count and a ``rewritten`` flag.
        """
        existing = self.read()
        latest_updates = stage(latest_changes(clean_updates), "latest-changes")
        month_stats = stage(_find_affected_months(existing, latest_updates), "months")
        # Safe to collect: at most one row per calendar month.
        remaining_counts = dict(
            month_stats.filter("rewritten")
            .select(MONTH_COLUMN, "orders_left")
            .collect()
        )

        is_affected = col(MONTH_COLUMN).isin(
            [month for month in remaining_counts if month is not None]
        )
        if None in remaining_counts:
            is_affected |= col(MONTH_COLUMN).isNull()
        writer = (
            apply_changes(existing.filter(is_affected), latest_updates)
            .hint("rebalance", MONTH_COLUMN)
            .write
        )
        writer.partitionBy(MONTH_COLUMN).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.folder)
        for month, count in remaining_counts.items():
            if count == 0:
                self._replace_with_no_rows(month)
        return month_stats.drop("orders_left")

    def _replace_with_no_rows(self, month: str | None) -> None:
        """Truncate a partition. Dynamic overwrite skips partitions with no new rows, which would leave stale data."""
        existing = self.read()
        self.spark.sql(
            f"INSERT OVERWRITE {{stored}} PARTITION ({MONTH_COLUMN} = :month) SELECT * FROM {{nothing}}",
            args={"month": month},
            stored=existing,
            nothing=create_empty_df(self.spark, existing.drop(MONTH_COLUMN).schema),
        )


def summarize_backfill(month_stats: DataFrame, orders: DataFrame) -> DataFrame:
    """Add monthly counts and completed revenue of ``orders`` to a :meth:`MonthPartitionedOrders.backfill` result."""
    totals_after = orders.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("orders_after"),
        sum_or_zero("amount", has_status(COMPLETED)).alias("completed_revenue"),
    )
    metrics = [
        sum_or_zero(name).alias(name)
        for name in ("orders_before", "orders_after", "completed_revenue")
    ]
    return (
        union_all([month_stats, totals_after])
        .groupBy(MONTH_COLUMN)
        .agg(*metrics, bool_or("rewritten").alias("rewritten"))
    )


def _find_affected_months(existing: DataFrame, updates: DataFrame) -> DataFrame:
    delta = col("change")
    flagged = Lookup(
        updates.select("order_id", lit(-1).alias("change")), "order_id"
    ).attach(existing)
    deltas = (
        flagged.select(MONTH_COLUMN, delta)
        .fillna({"change": 0})
        .union(updates.select(MONTH_COLUMN, lit(1)))
    )
    return deltas.groupBy(MONTH_COLUMN).agg(
        count_if(delta <= 0).alias("orders_before"),
        count_if(delta >= 0).alias("orders_left"),
        bool_or(delta != 0).alias("rewritten"),
    )
