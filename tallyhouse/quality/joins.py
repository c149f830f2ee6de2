"""Audit the customer and catalogue joins for unmatched orders and fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    grouping,
    lit,
    when,
)

from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.status import COMPLETED, has_status
from tallyhouse.operators.lookup import find_unmatched_keys
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.reports.enrich import with_customer_details
from tallyhouse.reports.totals import SalesTotals


def count_orders_per_key(orders: DataFrame) -> DataFrame:
    """Count ``order_rows`` per ``customer_id`` and per ``product`` in one scan; ``side`` labels the grouping set."""
    side = when(grouping("product") == 1, "customer").otherwise("product").alias("side")
    grouped = orders.groupingSets(
        [["customer_id"], ["product"]], "customer_id", "product"
    )
    return grouped.agg(side, count("*").alias("order_rows"))


def audit_joins(
    key_counts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row counting orders of any status, rows after each join, and rows with no customer or product name."""
    is_customer_side = col("side") == "customer"
    order_rows = col("order_rows")
    joined_rows = order_rows * coalesce("copies", lit(1))
    # Each grouping set has nulls in the other's key. Use each row's own key for both joins to avoid null-key skew.
    join_key = when(is_customer_side, col("customer_id")).otherwise(col("product"))
    keyed = key_counts.withColumns({"customer_id": join_key, "product": join_key})
    return _add_listing_counts(with_customer_details(keyed, customers), products).agg(
        sum_or_zero(order_rows, ~is_customer_side).alias("num_orders"),
        sum_or_zero(order_rows, is_customer_side).alias("rows_after_customers"),
        sum_or_zero(joined_rows, ~is_customer_side).alias("rows_after_products"),
        sum_or_zero(order_rows, is_customer_side & col("name").isNull()).alias(
            "no_customer"
        ),
        sum_or_zero(
            joined_rows, ~is_customer_side & col("product_name").isNull()
        ).alias("no_product"),
    )


def find_orphan_keys(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the orders' customer ids and product names missing from the master tables, with the affected revenue."""
    keys = create_map(lit("customer"), "customer_id", lit("product"), "product")
    referenced_keys = (
        orders.select(
            explode(keys).alias("kind", "key_value"), "amount", "order_date", "status"
        )
        .dropna(subset="key_value")
        .groupBy("kind", "key_value")
        .agg(
            count("*").alias("num_orders"),
            sum_or_zero("amount", has_status(COMPLETED)).alias("completed_revenue"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )
    master_keys = {
        "customer": customers.select(col("customer_id").alias("key_value")),
        "product": products.select(col("product_name").alias("key_value")),
    }
    return find_unmatched_keys(referenced_keys, union_with_label("kind", master_keys))


def reconcile_reports(
    totals: SalesTotals, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the completed rows and revenue that each report includes and excludes.

    Included plus excluded gives the same total for every report. The ``clean_orders`` row includes each order once
    and excludes the fan-out from duplicate listings.
    """
    enriched_customer_totals = with_customer_details(totals.by_customer, customers)
    enriched_product_totals = _add_listing_counts(totals.by_product, products)
    reconciliations = {
        "monthly_revenue": _reconcile_by_condition(
            totals.by_month, col("order_year_month").isNotNull()
        ),
        "category_performance": _reconcile_by_listing_count(
            enriched_product_totals, col("categorised")
        ),
        "regional_analysis": _reconcile_by_condition(
            enriched_customer_totals, col("region").isNotNull()
        ),
        "customer_spend": _reconcile_by_condition(
            enriched_customer_totals,
            col("customer_id").isNotNull() & col("name").isNotNull(),
        ),
        "clean_orders": _reconcile_by_listing_count(enriched_product_totals, lit(1)),
    }
    return union_with_label("report", reconciliations)


def _add_listing_counts(by_product: DataFrame, products: DataFrame) -> DataFrame:
    listing_counts = products.groupBy("product_name").agg(
        count("*").alias("copies"), count("category").alias("categorised")
    )
    joined = by_product.join(
        listing_counts, col("product").eqNullSafe(col("product_name")), "left"
    )
    return joined.fillna({"copies": 1, "categorised": 0})


def _reconcile_by_condition(totals: DataFrame, is_included: Column) -> DataFrame:
    return totals.agg(
        sum_or_zero("sales", is_included).alias("rows_included"),
        sum_or_zero("revenue", is_included).alias("revenue_included"),
        sum_or_zero("sales", ~is_included).alias("rows_left_out"),
        sum_or_zero("revenue", ~is_included).alias("revenue_left_out"),
    )


def _reconcile_by_listing_count(totals: DataFrame, num_included: Column) -> DataFrame:
    num_orders = col("completed_orders")
    amount = col("completed_amount")
    num_excluded = col("copies") - num_included
    return totals.agg(
        sum_or_zero(num_orders * num_included).alias("rows_included"),
        sum_or_zero(amount * num_included).alias("revenue_included"),
        sum_or_zero(num_orders * num_excluded).alias("rows_left_out"),
        sum_or_zero(amount * num_excluded).alias("revenue_left_out"),
    )
