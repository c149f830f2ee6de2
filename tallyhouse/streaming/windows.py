"""Windowed aggregations over the order feed. Windows never close, so late updates are never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window

from tallyhouse.cleaning.medians import Medians, fill_amounts
from tallyhouse.cleaning.orders import completed, typed_orders
from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.dates import seconds_between
from tallyhouse.operators.lookup import build_key_lookup
from tallyhouse.operators.reshape import union_all
from tallyhouse.quality.defects import is_missing_both_ids, order_defect_checks
from tallyhouse.reports.enrich import with_categories
from tallyhouse.schemas import (
    COUNT,
    DAY,
    MOMENT,
    NUMBER,
    ORDER_UPDATES,
    TEXT,
    make_schema,
)
from tallyhouse.sources.batch_tables import UpsertTable
from tallyhouse.sources.scratch import cached
from tallyhouse.streaming.job import StreamingJob, deduplicate_updates

WINDOW_LENGTH, WINDOW_STEP = "7 days", "1 day"
LATENESS_THRESHOLD = timedelta(hours=48)

CATEGORY_WINDOWS_SCHEMA = make_schema(
    window_start=DAY,
    category=TEXT,
    num_updates=COUNT,
    total_amount=NUMBER,
    num_late=COUNT,
)
FEED_QUALITY_SCHEMA = make_schema(
    hour_start=MOMENT,
    num_deliveries=COUNT,
    num_updates=COUNT,
    num_dropped=COUNT,
    num_no_amount=COUNT,
    num_no_date=COUNT,
    num_no_status=COUNT,
    max_delay_seconds=COUNT,
)


class CategoryWindows(StreamingJob):
    """Sums completed order value per category in sliding seven-day windows, counting late updates separately.

    Each batch upserts only the windows it affects.
    """

    source_schema = ORDER_UPDATES

    def __init__(
        self, spark: SparkSession, folder: str, products: DataFrame, medians: Medians
    ):
        super().__init__(spark, folder)
        self.products = products
        self.medians = medians
        self.windows = UpsertTable(
            spark, f"{folder}/windows", CATEGORY_WINDOWS_SCHEMA, "window_start"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales = completed(typed_orders(stream_df))
        return deduplicate_updates(
            sales.select("update_id", "changed_at", "received_at", "product", "amount")
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        is_late = col("received_at") - col("changed_at") > LATENESS_THRESHOLD
        return (
            with_categories(fill_amounts(batch_df, self.medians), self.products)
            .dropna(subset="category")
            .groupBy(window("changed_at", WINDOW_LENGTH, WINDOW_STEP), "category")
            .agg(
                sum_or_zero("copies", ~is_late).alias("num_updates"),
                sum_or_zero(col("amount") * col("copies"), ~is_late).alias(
                    "total_amount"
                ),
                sum_or_zero("copies", is_late).alias("num_late"),
            )
            .withColumn("window_start", col("window.start").cast("date"))
            .select(*CATEGORY_WINDOWS_SCHEMA.names)
        )

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        previous_windows = self.windows.read(
            before=batch_number, only=build_key_lookup(batch_df, "window_start")
        )
        totals = (
            previous_windows.union(batch_df).groupBy("window_start", "category").sum()
        )
        with cached(totals.toDF(*CATEGORY_WINDOWS_SCHEMA.names)) as updated_windows:
            self.windows.add(batch_number, updated_windows)

    def read(self) -> DataFrame:
        return self.windows.read()


class FeedQuality(StreamingJob):
    """Tracks order feed quality by arrival hour: redeliveries, delays, and the defects that cleaning must repair."""

    source_schema = ORDER_UPDATES
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = UpsertTable(
            spark, f"{folder}/hours", FEED_QUALITY_SCHEMA, "hour_start"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        defect_checks = order_defect_checks() | {"dropped": is_missing_both_ids()}
        reported_checks = {
            name: defect_checks[name]
            for name in ("dropped", "no_amount", "no_date", "no_status")
        }
        deliveries = stream_df.select("received_at", lit(True).alias("is_delivery"))
        updates = deduplicate_updates(stream_df).select(
            "received_at",
            seconds_between(col("changed_at"), col("received_at")).alias("delay"),
            *[condition.alias(name) for name, condition in reported_checks.items()],
        )
        return (
            union_all([deliveries, updates])
            .groupBy(window("received_at", "1 hour"))
            .agg(
                count_if("is_delivery").alias("num_deliveries"),
                count("delay").alias("num_updates"),
                *[count_if(name).alias(f"num_{name}") for name in reported_checks],
                F.max("delay").alias("max_delay_seconds"),
            )
            .withColumn("hour_start", col("window.start"))
        )

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        self.hours.add(batch_number, batch_df)

    def read(self) -> DataFrame:
        return self.hours.read()
