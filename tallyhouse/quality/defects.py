"""Report missing and unparseable raw values so they can be fixed at the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, when

from tallyhouse.functions.amounts import parse_amount
from tallyhouse.functions.dates import detect_date_format, parse_date
from tallyhouse.functions.status import parse_status
from tallyhouse.functions.text import is_missing
from tallyhouse.operators.costly import filter_without_pushdown
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.sources.parquet_files import store_parquet


def is_missing_both_ids() -> Column:
    """Return a predicate for raw orders missing both ``order_id`` and ``customer_id``, which cleaning drops."""
    return is_missing(col("order_id")) & is_missing(col("customer_id"))


def order_defect_checks() -> dict[str, Column]:
    """Return the predicate for each raw order defect, keyed by name in reporting order."""
    return {
        "no_order_id": is_missing(col("order_id")),
        "no_customer_id": is_missing(col("customer_id")),
        "no_product": is_missing(col("product")),
        "no_amount": parse_amount(col("amount")).isNull(),
        "no_date": parse_date(col("order_date")).isNull(),
        "no_status": parse_status(col("status")).isNull(),
    }


def find_defective_orders(raw_orders: DataFrame) -> DataFrame:
    """Return defective orders with their raw values, the ``reasons`` and a ``dropped`` flag if cleaning drops them."""
    reasons = concat_ws(
        ",",
        *[when(condition, name) for name, condition in order_defect_checks().items()],
    )
    defective = filter_without_pushdown(
        raw_orders.withColumn("reasons", reasons), col("reasons") != ""
    )
    return defective.withColumn("dropped", is_missing_both_ids())


def quarantine_orders(raw_orders: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table at ``path`` with the defective orders and return it."""
    return store_parquet(find_defective_orders(raw_orders), path, "overwrite")


def profile_date_values(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return each distinct order and signup date string with its format, parsed date and row count.

    The format and parsed date are null for unparseable values.
    """
    value_counts = {
        "orders": _count_raw_values(raw_orders, "order_date"),
        "customers": _count_raw_values(raw_customers, "signup_date"),
    }
    parsed = union_with_label("dataset", value_counts).withColumn(
        "parsed_date", parse_date(col("text"))
    )
    date_format = when(col("parsed_date").isNotNull(), detect_date_format(col("text")))
    return parsed.select(
        "dataset",
        col("text").alias("date_text"),
        date_format.alias("layout"),
        "parsed_date",
        "num_rows",
    )


def profile_status_values(raw_orders: DataFrame) -> DataFrame:
    """Return each distinct raw status with its normalized status (null if unrecognized) and row count."""
    raw_status = col("text")
    value_counts = _count_raw_values(raw_orders, "status")
    return value_counts.select(
        raw_status.alias("status_text"),
        parse_status(raw_status).alias("status"),
        "num_rows",
    )


def _count_raw_values(df: DataFrame, column: str) -> DataFrame:
    non_missing = df.filter(~is_missing(col(column)))
    return non_missing.groupBy(col(column).alias("text")).agg(
        count("*").alias("num_rows")
    )
