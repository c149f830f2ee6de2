"""Parse and clean raw orders. Duplicates are kept, because only the source system can tell which are genuine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.cleaning.fields import sentinels_to_null
from tallyhouse.cleaning.medians import Medians, fill_amounts, compute_medians
from tallyhouse.functions.amounts import parse_amount
from tallyhouse.functions.dates import parse_date, year_month
from tallyhouse.functions.status import COMPLETED, has_status, parse_status
from tallyhouse.operators.costly import filter_without_pushdown


def clean_orders(
    raw_orders: DataFrame, medians: Medians | None = None, keep_ungrouped: bool = False
) -> DataFrame:
    """Parse raw orders into typed columns and impute missing amounts.

    If ``medians`` is omitted, it is computed from ``raw_orders``; it is required for streaming input. With
    ``keep_ungrouped``, an order without a product keeps its original amount. Extra columns pass through.
    """
    orders = typed_orders(raw_orders)
    return fill_amounts(orders, medians or compute_medians(orders), keep_ungrouped)


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Apply all row-level cleaning steps, leaving a missing ``amount`` as null."""
    return (
        raw_orders.transform(sentinels_to_null, ["order_id", "customer_id", "product"])
        .transform(drop_unidentified)
        .transform(coerce_types)
        .transform(normalize_statuses)
        .transform(derive_year_month)
    )


def is_identified() -> Column:
    """Return a predicate for orders with an order ID or a customer ID. Orders with neither are untraceable."""
    return col("order_id").isNotNull() | col("customer_id").isNotNull()


def drop_unidentified(orders: DataFrame) -> DataFrame:
    """Drop orders where both the order ID and the customer ID are null."""
    return orders.filter(is_identified())


def coerce_types(orders: DataFrame) -> DataFrame:
    """Parse ``amount`` as a number and ``order_date`` as a date. Unparseable values become null."""
    return orders.withColumns(
        {
            "amount": parse_amount(col("amount")),
            "order_date": parse_date(col("order_date")),
        }
    )


def normalize_statuses(orders: DataFrame) -> DataFrame:
    """Map each status to its canonical value. Unrecognized values become null."""
    return orders.withColumn("status", parse_status(col("status")))


def derive_year_month(orders: DataFrame) -> DataFrame:
    """Add ``order_year_month``, which is null for undated orders."""
    return orders.withColumn("order_year_month", year_month(col("order_date")))


def completed(orders: DataFrame) -> DataFrame:
    """Return completed orders, which count as revenue. Refunds are excluded, not subtracted."""
    return orders.filter(has_status(COMPLETED))


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null ``order_date``."""
    return filter_without_pushdown(orders, col("order_date").isNotNull())


def is_purchase() -> Column:
    """Return a predicate for completed orders with a non-null customer ID and order date."""
    return (
        has_status(COMPLETED)
        & col("customer_id").isNotNull()
        & col("order_date").isNotNull()
    )


def purchases(orders: DataFrame) -> DataFrame:
    """Return completed orders with a customer ID and an order date, for analyzing customer behavior over time."""
    return filter_dated_orders(completed(orders).dropna(subset="customer_id"))
