"""Streaming jobs that clean the order and customer change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.cleaning.customers import clean_records, signup_sort_keys
from tallyhouse.cleaning.medians import Medians
from tallyhouse.cleaning.orders import clean_orders
from tallyhouse.quality.defects import is_missing_both_ids
from tallyhouse.schemas import COUNT, MOMENT, make_schema
from tallyhouse.sources.batch_tables import BatchTable, UpsertTable
from tallyhouse.streaming.job import StreamingJob, deduplicate_updates

LIVE_CUSTOMERS = StructType(
    schemas.CLEAN_CUSTOMERS.fields
    + make_schema(num_updates=COUNT, last_changed_at=MOMENT).fields
)


class CleanOrderFeed(StreamingJob):
    """Appends deduplicated order updates, cleaned using fixed medians. Updates missing both IDs are quarantined."""

    source_schema = schemas.ORDER_UPDATES

    def __init__(self, spark: SparkSession, folder: str, medians: Medians):
        super().__init__(spark, folder)
        self.medians = medians
        self.updates = BatchTable(
            spark, f"{folder}/updates", schemas.CLEAN_ORDER_UPDATES, compact_after=None
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", schemas.ORDER_UPDATES
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_updates(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.updates.add(batch_id, clean_orders(batch_df, self.medians))
        self.quarantine.add(batch_id, batch_df.filter(is_missing_both_ids()))

    def read(self) -> DataFrame:
        return self.updates.read()


class LatestCustomers(StreamingJob):
    """Maintains each customer's latest record by signup date. Each micro-batch upserts only the affected customers."""

    source_schema = schemas.CUSTOMER_UPDATES
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.customers = UpsertTable(
            spark, f"{folder}/customers", LIVE_CUSTOMERS, "customer_id"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        record = struct("name", "email", "region", "signup_date", "is_valid_email")
        latest_df = (
            clean_records(deduplicate_updates(stream_df))
            .groupBy("customer_id")
            .agg(
                min_by(record, struct(*signup_sort_keys())).alias("record"),
                count("*").alias("num_updates"),
                F.max("changed_at").alias("last_changed_at"),
            )
        )
        return latest_df.select(
            "customer_id", "record.*", "num_updates", "last_changed_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.add(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.customers.read()
