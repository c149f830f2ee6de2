"""Data quality checks for order amounts: medians, outliers and imputed revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from tallyhouse.cleaning.medians import (
    Medians,
    amount_frequencies,
    fill_amounts_with_source,
)
from tallyhouse.cleaning.orders import completed, typed_orders
from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.text import is_missing
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.scratch import stage

# Tukey's fences for "far out" values, in interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3
# Prevents floating-point error from flagging an amount exactly on a fence as an outlier.
FENCE_TOLERANCE = 1e-6


def profile_amounts(raw_orders: DataFrame) -> DataFrame:
    """Return the order count, the valid and unparseable amount counts, and the exact median amount per product."""
    orders = typed_orders(raw_orders.withColumn("has_text", ~is_missing(col("amount"))))
    frequencies = stage(
        amount_frequencies(orders, count_if("has_text").alias("with_text")),
        "amount-frequencies",
    )
    has_amount = col("value").isNotNull()
    medians = exact_quantiles(
        frequencies.filter(has_amount),
        ["product"],
        {"median_amount": 0.5},
        frequencies.count(),
    )
    counts = frequencies.groupBy("product").agg(
        F.sum("frequency").alias("num_orders"),
        sum_or_zero("frequency", has_amount).alias("num_stated"),
        sum_or_zero("with_text", ~has_amount).alias("num_unreadable"),
    )
    return counts.join(medians, "product", "left")


def find_amount_outliers(orders: DataFrame) -> DataFrame:
    """Return the typed orders whose amount is outside their product's Tukey fences, with ``side`` set to low or high."""
    orders_with_amount = orders.dropna(subset=["product", "amount"]).select(
        "order_id", "customer_id", "product", "amount"
    )
    frequencies = stage(amount_frequencies(orders_with_amount), "amount-frequencies")
    quartiles = exact_quantiles(
        frequencies, ["product"], {"q1": 0.25, "q3": 0.75}, frequencies.count()
    )
    extremes = frequencies.groupBy("product").agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest")
    )

    margin = IQR_MULTIPLIER * (col("q3") - col("q1")) + FENCE_TOLERANCE
    lower_fence = col("q1") - margin
    upper_fence = col("q3") + margin
    # Filter out products with no outliers to keep the long tail of rare spellings out of the lookup.
    has_outliers = (col("lowest") < lower_fence) | (col("highest") > upper_fence)
    products_with_outliers = quartiles.join(extremes, "product").filter(has_outliers)
    quartile_lookup = Lookup(
        stage(products_with_outliers.select("product", "q1", "q3"), "quartiles"),
        "product",
    )

    side = when(col("amount") < lower_fence, "low").when(
        col("amount") > upper_fence, "high"
    )
    return (
        quartile_lookup.attach(orders_with_amount, "inner")
        .withColumn("side", side)
        .dropna(subset="side")
    )


def compute_imputation_impact(orders: DataFrame, medians: Medians) -> DataFrame:
    """Return the monthly revenue from completed typed orders, broken down by ``amount_source``."""
    by_source = (
        fill_amounts_with_source(completed(orders), medians)
        .groupBy("order_year_month", "amount_source")
        .agg(
            count("*").alias("num_orders"), sum_or_zero("amount").alias("total_revenue")
        )
    )
    monthly_revenue = F.sum("total_revenue").over(
        Window.partitionBy("order_year_month")
    )
    return by_source.withColumn(
        "revenue_share", try_divide("total_revenue", monthly_revenue)
    )
