"""Repair job: correct the invalid join keys and remove the exact duplicates that the audits find in clean orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from tallyhouse.functions.text import normalize_for_comparison
from tallyhouse.operators.lookup import HotKeys, Lookup, find_unmatched_keys
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans import layout
from tallyhouse.products.catalogue import suggest_names
from tallyhouse.schemas import CLEAN_ORDERS
from tallyhouse.sources.parquet_files import store_parquet

_REPAIR_FLAG_COLUMNS = {
    "customer_id": "customer_repaired",
    "product": "product_repaired",
}


def run_repair(
    orders: DataFrame, customers: DataFrame, products: DataFrame, repair_dir: str
) -> DataFrame:
    """Write the repaired orders and a log of replaced values to ``repair_dir``, and return the repaired orders."""
    log_path, orders_path = (
        f"{repair_dir}/{name}" for name in (layout.REPLACEMENTS, layout.REPAIRED_ORDERS)
    )
    replacements = store_parquet(
        find_replacements(orders, customers, products), log_path, "overwrite"
    )
    return store_parquet(
        deduplicate_orders(apply_replacements(orders, replacements)),
        orders_path,
        "overwrite",
    )


def find_replacements(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each correctable unmatched ``value`` with its ``column_name``, ``replacement`` and affected ``num_rows``.

    A customer id maps to the smallest known id that matches it ignoring case and surrounding whitespace. A misspelled
    product maps to the closest catalogue name.
    """
    normalized_id = normalize_for_comparison(col("customer_id")).alias("folded")
    known_ids = customers.select("customer_id").dropna()
    unmatched_ids = find_unmatched_keys(
        orders.dropna(subset="customer_id").groupBy("customer_id").count(), known_ids
    )
    corrected_ids = unmatched_ids.select("*", normalized_id).join(
        known_ids.groupBy(normalized_id).agg(F.min("customer_id")), "folded"
    )
    corrected_names = (
        suggest_names(orders, products)
        .select("product", "num_orders", "suggested_name")
        .dropna()
    )
    replacements = {
        "customer_id": corrected_ids.drop("folded"),
        "product": corrected_names,
    }
    return union_with_label(
        "column_name",
        {
            name: df.toDF("value", "num_rows", "replacement")
            for name, df in replacements.items()
        },
    )


def apply_replacements(orders: DataFrame, replacements: DataFrame) -> DataFrame:
    """Apply the replacements to ``customer_id`` and ``product``, adding a repair flag for each column."""
    repaired = orders
    for column, flag in _REPAIR_FLAG_COLUMNS.items():
        lookup = Lookup(
            replacements.filter(col("column_name") == column).select(
                "value", "replacement"
            ),
            "value",
        )
        updates = {
            column: coalesce("replacement", column),
            flag: isnotnull("replacement"),
        }
        repaired = (
            lookup.attach(repaired, on=[column], hot=HotKeys(orders, column))
            .withColumns(updates)
            .drop("replacement")
        )
    return repaired


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Remove exact duplicates and add ``num_copies``. Rows without an order id are kept, as they may be separate sales."""
    aggregates = [
        count("*").alias("num_copies"),
        *[F.max(flag).alias(flag) for flag in _REPAIR_FLAG_COLUMNS.values()],
    ]
    orders_with_id = (
        orders.dropna(subset="order_id").groupBy(*CLEAN_ORDERS.names).agg(*aggregates)
    )
    orders_without_id = orders.filter(isnull("order_id")).withColumn(
        "num_copies", lit(1)
    )
    return orders_with_id.unionByName(orders_without_id.select(*orders_with_id.columns))
