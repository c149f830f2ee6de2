"""Customer and order tables that support batch upserts.

Conflict resolution depends only on the record versions. Batches may therefore arrive out of order, overlap, or be
replayed after a restart, and a merge writes only the rows that actually change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from tallyhouse.cleaning.customers import clean_customers, keep_latest_signup
from tallyhouse.cleaning.fields import sentinels_to_null
from tallyhouse.functions.text import is_missing
from tallyhouse.operators.lookup import SparseLookup, build_key_lookup
from tallyhouse.operators.ordering import first_per_group
from tallyhouse.schemas import (
    CLEAN_CUSTOMERS,
    COUNT,
    MOMENT,
    ORDER_UPDATES,
    RAW_ORDERS,
    make_schema,
)
from tallyhouse.sources.batch_tables import UpsertTable
from tallyhouse.sources.scratch import cached

VERSIONED_ORDERS_SCHEMA = StructType(
    RAW_ORDERS.fields + make_schema(update_id=COUNT, changed_at=MOMENT).fields
)


def latest_first_ordering() -> list[Column]:
    """Return sort keys that order a record's updates latest first, regardless of arrival time."""
    return [desc_nulls_last("changed_at"), desc_nulls_last("update_id")]


def latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order ID. Updates with a null ID cannot be applied and are dropped."""
    return first_per_group(
        updates.dropna(subset="order_id"), ["order_id"], latest_first_ordering()
    )


def apply_changes(orders: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert ``latest_updates`` into ``orders``. Each update replaces all rows with its order ID, or is inserted."""
    unchanged = SparseLookup(
        latest_updates.select("order_id"), "order_id"
    ).not_matching(orders)
    return unchanged.unionByName(latest_updates.select(*orders.columns))


class CustomerTable:
    """A table of clean customers. Upserts keep the record with the latest signup date, the same rule as in cleaning."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, CLEAN_CUSTOMERS, "customer_id")

    def initialize(self, customers: DataFrame) -> None:
        """Load the initial clean customers, unless the table is already initialized."""
        self._table.replace(0, customers)

    def merge(self, updates: DataFrame) -> None:
        """Clean and upsert a batch of raw customer records."""
        with cached(clean_customers(updates)) as incoming:
            stored = self._table.read(only=build_key_lookup(incoming, "customer_id"))
            latest_records = keep_latest_signup(
                _union_stored_and_incoming(stored, incoming), "is_new"
            )
            self._table.add_next(latest_records.filter("is_new"))

    def read(self) -> DataFrame:
        """Return a snapshot of the current customers, unaffected by later merges."""
        return self._table.read()


class OrderTable:
    """A table of raw orders. Each updated order is a single row with its update's ``update_id`` and ``changed_at``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, f"{path}/orders", VERSIONED_ORDERS_SCHEMA, "order_id"
        )
        self._quarantine = UpsertTable(
            spark, f"{path}/quarantine", ORDER_UPDATES, "update_id"
        )

    def initialize(self, raw_orders: DataFrame) -> None:
        """Load the initial raw orders, unless the table is already initialized."""
        null_version_columns = {
            "update_id": lit(None).cast(COUNT),
            "changed_at": lit(None).cast(MOMENT),
        }
        self._table.start_unbucketed(
            sentinels_to_null(raw_orders).withColumns(null_version_columns)
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of the order feed, and quarantine updates with a missing order ID."""
        self._quarantine.add_next(updates.filter(is_missing(col("order_id"))))
        with cached(latest_changes(sentinels_to_null(updates))) as incoming:
            # Any update supersedes an unversioned row, so the scan can skip the initial load using Parquet statistics.
            stored_updates = self._table.read(
                only=build_key_lookup(incoming, "order_id"),
                where=isnotnull("update_id"),
            )
            sort_keys = [*latest_first_ordering(), col("is_new")]
            latest_records = first_per_group(
                _union_stored_and_incoming(stored_updates, incoming),
                ["order_id"],
                sort_keys,
            )
            self._table.add_next(latest_records.filter("is_new"))

    def read(self) -> DataFrame:
        """Return the current orders with the ``update_id`` that wrote each, or null if never updated."""
        return self._table.read().drop("changed_at")

    def quarantined(self) -> DataFrame:
        """Return the distinct raw updates quarantined for a missing order ID."""
        return self._quarantine.read().distinct()


def classify_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Add ``change_type`` (inserted, updated or unchanged) to ``after``. ``key`` must be unique in each table."""
    previous = before.select(struct(*after.columns).alias("earlier"))
    change_type = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == struct(*after.columns), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(previous, col(key).eqNullSafe(col("earlier")[key]), "left")
    return joined.select(*after.columns, change_type.alias("change_type"))


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    new_records = incoming.select(*stored.columns, lit(True).alias("is_new"))
    return stored.withColumn("is_new", lit(False)).unionByName(new_records)
