"""The monthly revenue report, updated incrementally from the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tallyhouse.changes.upserts import latest_changes
from tallyhouse.cleaning.medians import Medians
from tallyhouse.cleaning.orders import clean_orders, completed
from tallyhouse.functions.amounts import magnitude, sum_or_zero
from tallyhouse.functions.status import COMPLETED, has_status
from tallyhouse.operators.lookup import build_key_lookup
from tallyhouse.schemas import COUNT, MOMENT, NUMBER, ORDER_UPDATES, TEXT, make_schema
from tallyhouse.sources.batch_tables import BatchTable, UpsertTable
from tallyhouse.sources.scratch import cached
from tallyhouse.streaming.job import StreamingJob

# The month is null for an order version that contributes no revenue.
ORDER_REVENUE_SCHEMA = make_schema(
    order_id=TEXT,
    changed_at=MOMENT,
    update_id=COUNT,
    order_year_month=TEXT,
    amount=NUMBER,
)
SUBTOTALS_SCHEMA = make_schema(
    order_year_month=TEXT, magnitude=COUNT, num_orders=COUNT, total_revenue=NUMBER
)
MONTHLY_REVENUE_SCHEMA = make_schema(
    order_year_month=TEXT, num_orders=COUNT, total_revenue=NUMBER
)


class LiveMonthlyRevenue(StreamingJob):
    """Maintains monthly revenue from the order feed, retracting it when an order is refunded, corrected or redated.

    The ``bookings`` table holds each order's current revenue contribution. When a batch has a newer version of an
    order, the job retracts the old contribution, upserts the new one, and applies the delta to the monthly subtotals.
    """

    source_schema = ORDER_UPDATES

    def __init__(self, spark: SparkSession, folder: str, medians: Medians):
        super().__init__(spark, folder)
        self.medians = medians
        self.bookings = UpsertTable(
            spark, f"{folder}/bookings", ORDER_REVENUE_SCHEMA, "order_id"
        )
        self.subtotals = BatchTable(spark, f"{folder}/subtotals", SUBTOTALS_SCHEMA)
        self.report = BatchTable(spark, f"{folder}/report", MONTHLY_REVENUE_SCHEMA)

    def initialize(self, orders: DataFrame) -> None:
        """Seed the tables with the cleaned orders that precede the feed, unless already initialized."""
        null_version_columns = {
            "changed_at": lit(None).cast(MOMENT),
            "update_id": lit(None).cast(COUNT),
        }
        self.bookings.replace(0, completed(orders).withColumns(null_version_columns))
        self._post(0, _compute_revenue_deltas(self.bookings.read(), 1))

    def condense(self, batch_df: DataFrame) -> DataFrame:
        month = when(has_status(COMPLETED), col("order_year_month"))
        versions = clean_orders(batch_df, self.medians).withColumn(
            "order_year_month", month
        )
        return latest_changes(versions.select(*ORDER_REVENUE_SCHEMA.names))

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        version_keys = ["order_id", "changed_at", "update_id"]
        retractions = _compute_revenue_deltas(
            self.bookings.read(
                before=batch_number, only=build_key_lookup(batch_df, "order_id")
            ),
            -1,
            *version_keys,
        )
        deltas = retractions.unionByName(
            _compute_revenue_deltas(batch_df, 1, *version_keys)
        )

        # An order has one new delta and at most one retraction per subtotal. A redelivered update has the same
        # version as its own retraction, which wins the tie-break, so the order is left unchanged.
        is_retraction = col("num_orders") < 0
        latest_version = F.max(
            struct("changed_at", "update_id", is_retraction.alias("is_booked"))
        )
        deltas_with_latest = deltas.withColumn(
            "newest", latest_version.over(Window.partitionBy("order_id"))
        )
        with cached(deltas_with_latest.filter(~col("newest.is_booked"))) as changes:
            self.bookings.add(
                batch_number,
                changes.filter(~is_retraction).withColumnRenamed(
                    "total_revenue", "amount"
                ),
            )
            self._post(batch_number, changes)

    def read(self) -> DataFrame:
        return self.report.read()

    def _post(self, batch_number: int, deltas: DataFrame) -> None:
        subtotals_and_deltas = self.subtotals.read(before=batch_number).unionByName(
            deltas.select(*SUBTOTALS_SCHEMA.names).dropna()
        )
        self.subtotals.replace(
            batch_number,
            _sum_revenue_deltas(subtotals_and_deltas, "order_year_month", "magnitude"),
        )
        self.report.replace(
            batch_number, _sum_revenue_deltas(self.subtotals.read(), "order_year_month")
        )


def _compute_revenue_deltas(
    order_revenue: DataFrame, sign: int, *keys: str
) -> DataFrame:
    aggregations = [
        (sign * count("*")).alias("num_orders"),
        (sign * sum_or_zero("amount")).alias("total_revenue"),
    ]
    return order_revenue.groupBy(*keys, "order_year_month", magnitude("amount")).agg(
        *aggregations
    )


def _sum_revenue_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    totals = deltas.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("num_orders", "total_revenue")]
    )
    return totals.filter(col("num_orders") > 0)
