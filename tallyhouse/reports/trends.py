"""Revenue trends. Windows run over one row per month or day, so partition size is bounded by the date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    lag,
    lead,
    least,
    posexplode,
    sequence,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.cleaning.orders import completed, filter_dated_orders
from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.dates import month_index, month_start, year_month
from tallyhouse.reports.enrich import with_listing_counts, with_customer_details

TRAILING_DAYS = 30


def compute_revenue_growth(monthly_revenue: DataFrame) -> DataFrame:
    """Fill missing months with 0 revenue, then add a running total and month-over-month and year-over-year ratios."""
    month = col("month")
    revenue = col("total_revenue")
    month_window = Window.orderBy("month")
    indexed = monthly_revenue.withColumn(
        "month", month_index(col("order_year_month").cast("date"))
    )
    gap_filled = (
        indexed.withColumn(
            "gap_end", coalesce(lead(month).over(month_window) - 1, month)
        )
        .select(
            posexplode(sequence(month, "gap_end")).alias("months_later", "month"),
            revenue,
        )
        .withColumn(
            "total_revenue", when(col("months_later") == 0, revenue).otherwise(0.0)
        )
    )
    return gap_filled.select(
        year_month(month_start(month)).alias("order_year_month"),
        revenue,
        F.sum(revenue).over(month_window).alias("running_revenue"),
        try_divide(revenue, lag(revenue, 1).over(month_window)).alias("month_ratio"),
        try_divide(revenue, lag(revenue, 12).over(month_window)).alias("year_ratio"),
    )


def compute_daily_trend(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute daily sales per region, with trailing 30-day revenue and exact distinct buyer counts.

    Each day a buyer purchases starts an interval that ends 30 days later or at their next purchase, whichever comes
    first. A running sum of +1 at each start and -1 at each end gives the distinct count without collecting id sets.
    """
    day = col("day")
    daily_buyer_totals = (
        with_listing_counts(filter_dated_orders(completed(orders)), products)
        .groupBy("customer_id", unix_date("order_date").alias("day"))
        .agg(
            F.sum("copies").alias("sales"),
            sum_or_zero(col("amount") * col("copies")).alias("revenue"),
        )
    )
    next_purchase_day = lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    active_intervals = daily_buyer_totals.withColumn(
        "leaves_on", least(next_purchase_day, day + TRAILING_DAYS)
    )

    is_interval_start = col("step") == 0
    daily_totals = (
        with_customer_details(active_intervals, customers)
        .dropna(subset="region")
        .select("*", posexplode(array(day, "leaves_on")).alias("step", "step_day"))
        .groupBy("region", col("step_day").alias("day"))
        .agg(
            sum_or_zero("sales", is_interval_start).alias("num_orders"),
            sum_or_zero("revenue", is_interval_start).alias("total_revenue"),
            sum_or_zero(
                when(is_interval_start, 1).otherwise(-1), col("customer_id").isNotNull()
            ).alias("buyer_change"),
        )
    )
    region_window = Window.partitionBy("region").orderBy(day)
    return daily_totals.select(
        "region",
        date_from_unix_date(day).alias("order_date"),
        "num_orders",
        "total_revenue",
        F.sum("total_revenue")
        .over(region_window.rangeBetween(1 - TRAILING_DAYS, 0))
        .alias("revenue_30d"),
        F.sum("buyer_change").over(region_window).alias("buyers_30d"),
    ).filter(col("num_orders") > 0)
