"""Retention and conversion metrics by signup cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, median, when

from tallyhouse.cleaning.orders import purchases
from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.dates import month_index, year_month


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute retention (the share of the cohort that purchased) and revenue by cohort and months since signup."""
    cohort_members = _assign_signup_cohorts(customers).select(
        "customer_id", "signup_month", "signup_date"
    )
    buyer_months = (
        purchases(orders)
        .groupBy("customer_id", month_index(col("order_date")).alias("month"))
        .agg(sum_or_zero("amount").alias("revenue"))
    )
    activity = (
        buyer_months.join(cohort_members, "customer_id")
        .withColumn("months_since", col("month") - month_index(col("signup_date")))
        .filter(col("months_since") >= 0)
        .groupBy("signup_month", "months_since")
        .agg(count("*").alias("num_buyers"), F.sum("revenue").alias("total_revenue"))
    )
    cohort_sizes = cohort_members.groupBy("signup_month").agg(
        count("*").alias("cohort_size")
    )
    retention = (col("num_buyers") / col("cohort_size")).alias("retention")
    return activity.join(cohort_sizes, "signup_month").select(
        "signup_month",
        "months_since",
        "cohort_size",
        "num_buyers",
        retention,
        "total_revenue",
    )


def compute_signup_conversion(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute conversions, median days to convert and pre-signup buyer counts per region and signup month."""
    purchase_dates = purchases(orders).select("customer_id", "order_date").distinct()
    days = datediff("order_date", "signup_date")
    conversion_times = (
        _assign_signup_cohorts(customers)
        .join(purchase_dates, "customer_id", "left")
        .groupBy("customer_id", "region", "signup_month")
        .agg(
            F.min(when(days >= 0, days)).alias("wait"),
            bool_or(days < 0).alias("bought_before"),
        )
    )
    return conversion_times.groupBy("region", "signup_month").agg(
        count("*").alias("num_customers"),
        count("wait").alias("num_converted"),
        # The exact median keeps one counter per distinct value, so memory does not scale with the customer count.
        median("wait").alias("median_days"),
        count_if("bought_before").alias("num_bought_before"),
    )


def _assign_signup_cohorts(customers: DataFrame) -> DataFrame:
    valid_customers = customers.dropna(subset=["customer_id", "signup_date"])
    return valid_customers.withColumn("signup_month", year_month(col("signup_date")))
