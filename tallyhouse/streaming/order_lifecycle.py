"""Order lifecycle jobs: matching refunds to completed sales and detecting stalled orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    lit,
    unix_date,
    when,
)

from tallyhouse.cleaning.fields import sentinels_to_null
from tallyhouse.cleaning.medians import Medians, fill_amounts
from tallyhouse.cleaning.orders import normalize_statuses, typed_orders
from tallyhouse.functions.dates import seconds_between
from tallyhouse.functions.status import COMPLETED, PENDING, REFUNDED, has_status
from tallyhouse.operators.lookup import Lookup, build_key_lookup
from tallyhouse.operators.tiles import salted_join
from tallyhouse.schemas import (
    COUNT,
    FLAG,
    MOMENT,
    NUMBER,
    ORDER_UPDATES,
    TEXT,
    make_schema,
)
from tallyhouse.sources.batch_tables import BatchTable, BucketedLog, UpsertTable
from tallyhouse.sources.scratch import cached
from tallyhouse.streaming.job import (
    StreamingJob,
    deduplicate_updates,
    update_running_max,
)

REFUND_PERIOD = timedelta(days=30)
STALL_THRESHOLD = timedelta(days=7)

REFUND_MATCHES_SCHEMA = make_schema(
    refund_update_id=COUNT,
    completed_update_id=COUNT,
    order_id=TEXT,
    completed_amount=NUMBER,
    seconds_to_refund=COUNT,
)
SETTLEMENTS_SCHEMA = make_schema(
    order_id=TEXT, update_id=COUNT, changed_at=MOMENT, is_refund=FLAG, amount=NUMBER
)
STATUS_CHANGES_SCHEMA = make_schema(order_id=TEXT, changed_at=MOMENT, is_pending=FLAG)
PENDING_PERIODS_SCHEMA = make_schema(
    order_id=TEXT, pending_since=MOMENT, settled_at=MOMENT
)


class RefundMatches(StreamingJob):
    """Matches each refund to the order's completions in the preceding 30 days, regardless of arrival order.

    Both event types are logged by order ID. Each batch reads the history of its own orders and emits the new matches.
    """

    source_schema = ORDER_UPDATES

    def __init__(self, spark: SparkSession, folder: str, medians: Medians):
        super().__init__(spark, folder)
        self.medians = medians
        self.settlements = BucketedLog(
            spark, f"{folder}/settlements", SETTLEMENTS_SCHEMA, "order_id"
        )
        self.matches = BatchTable(
            spark, f"{folder}/matches", REFUND_MATCHES_SCHEMA, compact_after=None
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        updates = (
            typed_orders(stream_df)
            .dropna(subset="order_id")
            .filter(col("status").isin(COMPLETED, REFUNDED))
        )
        return deduplicate_updates(
            updates.select(
                "order_id", "update_id", "changed_at", "status", "product", "amount"
            )
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        imputed_df = fill_amounts(batch_df, self.medians)
        return imputed_df.withColumn("is_refund", has_status(REFUNDED)).select(
            *SETTLEMENTS_SCHEMA.names
        )

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        self.settlements.add(batch_number, batch_df)
        previous_settlements = self.settlements.read(
            before=batch_number, only=build_key_lookup(batch_df, "order_id")
        )
        history = previous_settlements.withColumn("is_new", lit(False)).union(
            batch_df.withColumn("is_new", lit(True))
        )
        with cached(history):
            self.matches.add(batch_number, _find_new_matches(history))

    def read(self) -> DataFrame:
        return self.matches.read()


class StalledOrders(StreamingJob):
    """Detects orders that stayed pending for over seven days, measured in event time.

    A late update can backdate the start of a pending period or close it, so every status change is logged by order ID.
    Each batch recomputes and upserts pending periods for its own orders only. Periods are checked against the latest
    stored event time on read, so an open period can become overdue without being rewritten.
    """

    source_schema = ORDER_UPDATES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.changes = BucketedLog(
            spark, f"{folder}/changes", STATUS_CHANGES_SCHEMA, "order_id"
        )
        self.waits = UpsertTable(
            spark, f"{folder}/waits", PENDING_PERIODS_SCHEMA, "order_id"
        )
        self.feed_time = BatchTable(
            spark, f"{folder}/feed_time", make_schema(changed_at=MOMENT)
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        updates = normalize_statuses(sentinels_to_null(batch_df, ["order_id"]))
        return updates.select(
            "order_id", "changed_at", has_status(PENDING).alias("is_pending")
        ).distinct()

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        changes = batch_df.dropna()
        self.changes.add(batch_number, changes)
        with cached(
            self.changes.read(only=build_key_lookup(changes, "order_id"))
        ) as history, cached(_compute_pending_periods(history)) as pending_periods:
            self.waits.add(batch_number, pending_periods)
        update_running_max(self.feed_time, batch_number, batch_df)

    def read(self) -> DataFrame:
        return self.waits.read().filter(
            _is_overdue_at(coalesce("settled_at", self.feed_time.read().scalar()))
        )


def _find_new_matches(history: DataFrame) -> DataFrame:
    """Return matches with at least one new side. A refund joins only to its own 30-day bin and the previous one."""
    period = floor(unix_date(col("changed_at").cast("date")) / REFUND_PERIOD.days)
    completions = history.filter(~col("is_refund")).select(
        "order_id",
        period.alias("period"),
        col("is_new").alias("completion_is_new"),
        col("update_id").alias("completed_update_id"),
        col("changed_at").alias("completed_at"),
        col("amount").alias("completed_amount"),
    )
    refunds = (
        history.filter("is_refund")
        .withColumn("period", explode(array(period - 1, period)))
        .withColumn(
            "completion_is_new",
            explode(array_distinct(array(lit(True), ~col("is_new")))),
        )
        .withColumnsRenamed(
            {"update_id": "refund_update_id", "changed_at": "refunded_at"}
        )
        .drop("is_refund", "is_new", "amount")
    )
    completed_at = col("completed_at")
    refunded_at = col("refunded_at")
    return (
        salted_join(refunds, completions, ["order_id", "period", "completion_is_new"])
        .filter((refunded_at - completed_at).between(timedelta(0), REFUND_PERIOD))
        .withColumn("seconds_to_refund", seconds_between(completed_at, refunded_at))
    )


def _is_overdue_at(timestamp: Column) -> Column:
    return timestamp - col("pending_since") > STALL_THRESHOLD


def _compute_pending_periods(changes: DataFrame) -> DataFrame:
    """Return each order's first pending timestamp and the first non-pending timestamp at or after it."""
    first_pending = (
        changes.filter("is_pending")
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("pending_since"))
    )
    is_settled = ~col("is_pending") & (col("changed_at") >= col("pending_since"))
    return (
        Lookup(first_pending, "order_id")
        .attach(changes, "inner")
        .groupBy("order_id", "pending_since")
        .agg(F.min(when(is_settled, col("changed_at"))).alias("settled_at"))
    )
