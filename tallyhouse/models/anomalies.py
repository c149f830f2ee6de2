"""Detect daily revenue anomalies against a trend, seasonal and weekday baseline, and find their top contributors.

The baseline uses medians of normal days only, so neither an outlier nor a months-long outage can mask itself by
shifting its own baseline. It is computed over one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cbrt,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofweek,
    explode,
    greatest,
    lead,
    least,
    lit,
    median,
    percentile,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from tallyhouse.cleaning.orders import completed, filter_dated_orders
from tallyhouse.functions.amounts import round_money, sum_or_zero
from tallyhouse.functions.dates import month_index
from tallyhouse.models.revenue_forecast import compute_seasonal_indices
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.operators.reshape import union_all
from tallyhouse.reports.enrich import with_categories, with_customer_details
from tallyhouse.sources.scratch import stage

# A day is flagged when it is at least this many robust standard deviations from its expected revenue.
THRESHOLD = 3.0
# The revenue level is a rolling median over this many normal days on each side, in the initial and final passes.
ROUGH_LEVEL_DAYS, LEVEL_DAYS = 91, 28
# When detecting the shop's active period, one typical trading day offsets this many days without sales.
MAX_INACTIVE_DAYS_PER_TRADING_DAY = 30
DIMENSIONS = ("region", "category", "customer_id")
CAUSES_PER_DIMENSION = 3

# Converts the median absolute deviation of normally distributed values to their standard deviation.
_MAD_TO_SIGMA = 1.4826
# Floor on sigma, so a deviation of about 1% scores at most one standard deviation even when revenue is very stable.
_MIN_SIGMA = 0.01


def explain_anomalies(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    threshold: float = THRESHOLD,
    causes_per_dimension: int = CAUSES_PER_DIMENSION,
) -> DataFrame:
    """Return the regions, categories and customers that deviate most in the direction of each daily anomaly.

    A dimension member's expected revenue is based on its share over the month's normal days. ``share_of_departure``
    is the fraction of the day's deviation that it explains. A null ``member`` groups orders that lack that dimension.
    """
    revenue_cube = (
        with_categories(filter_dated_orders(completed(orders)), products)
        .groupBy("customer_id", "order_date", "category")
        .agg(sum_or_zero(col("amount") * col("copies")).alias("revenue"))
    )
    revenue_cube = stage(
        with_customer_details(revenue_cube, customers).drop("name"), "revenue-cells"
    )
    daily = revenue_cube.groupBy("order_date").agg(
        F.sum("revenue").alias("total_revenue")
    )
    anomalies = stage(
        score_days(daily).filter(F.abs("anomaly_score") >= threshold), "unusual-days"
    )

    deviation = col("member_revenue") - col("member_expected")
    contributors = (
        Lookup(anomalies, "order_date")
        .attach(
            _compute_member_contributions(anomalies.select("order_date"), revenue_cube)
        )
        .withColumn("member_expected", col("usual_share") * col("expected_revenue"))
        .withColumn(
            "share_of_departure",
            try_divide(deviation, col("total_revenue") - col("expected_revenue")),
        )
        .filter(col("share_of_departure") > 0)
    )
    order_by = [round_money(F.abs(deviation)).desc(), col("member")]
    return top_n_per_group(
        contributors, ["order_date", "dimension"], order_by, causes_per_dimension
    ).select(
        *anomalies.columns,
        "dimension",
        "position",
        "member",
        "member_revenue",
        "member_expected",
        "share_of_departure",
    )


def score_days(daily: DataFrame) -> DataFrame:
    """Zero-fill missing days in the active period, then add ``expected_revenue`` and a signed ``anomaly_score``."""
    first_pass = _score_against_baseline(
        _fill_inactive_days(daily), col("total_revenue") != 0, ROUGH_LEVEL_DAYS
    )
    return _score_against_baseline(
        first_pass, coalesce(F.abs("anomaly_score") < THRESHOLD, lit(True)), LEVEL_DAYS
    )


def _score_against_baseline(
    daily: DataFrame, is_normal: Column, level_days: int
) -> DataFrame:
    """Score all days against a baseline fitted on normal days. The level is carried forward over the other days."""
    date = col("order_date")
    revenue = col("total_revenue")
    normal_revenue = col("ordinary_revenue")
    daily = stage(
        daily.select(date, revenue, when(is_normal, revenue).alias("ordinary_revenue")),
        "daily-revenue",
    )
    monthly = (
        daily.dropna()
        .groupBy(month_index(date).alias("month"))
        .agg(median(normal_revenue).alias("revenue"))
    )
    seasonal_index = lit(compute_seasonal_indices(monthly))[F.month(date) - 1]

    date_window = Window.orderBy(unix_date(date))
    weekday_index = median("share_of_week").over(Window.partitionBy(dayofweek(date)))
    level_window = Window.orderBy("ordinary_days_so_far").rangeBetween(
        -level_days, level_days
    )
    level = percentile(try_divide(normal_revenue, "pattern"), 0.5).over(level_window)
    yearly_mad = median(when(normal_revenue.isNotNull(), F.abs("surprise"))).over(
        Window.partitionBy(year(date))
    )
    sigma = _MAD_TO_SIGMA * greatest(
        yearly_mad, median(F.abs("surprise")).over(Window.partitionBy())
    )
    return (
        daily.withColumn(
            "share_of_week",
            try_divide(revenue, avg(revenue).over(date_window.rangeBetween(-3, 3))),
        )
        .withColumn("ordinary_days_so_far", count(normal_revenue).over(date_window))
        .withColumn("pattern", seasonal_index * weekday_index)
        .withColumn("expected_revenue", greatest(level * col("pattern"), lit(0)))
        .withColumn(
            "surprise", _cube_root_residual(try_divide(revenue, "expected_revenue"))
        )
        .withColumn("anomaly_score", col("surprise") / greatest(sigma, lit(_MIN_SIGMA)))
        .select(date, revenue, "expected_revenue", "anomaly_score")
    )


def _cube_root_residual(ratio: Column) -> Column:
    """Apply the Wilson-Hilferty transform, which makes sums of skewed amounts near normal and is defined at zero."""
    return 3 * (cbrt(ratio) - 1)


def _fill_inactive_days(daily: DataFrame) -> DataFrame:
    """Zero-fill days without sales, only within the active period so an outlier date cannot add centuries of rows.

    The active period is the maximum-sum subarray of days, where sales add credit and days without sales subtract it.
    """
    date = col("order_date")
    revenue = col("total_revenue")
    day_offset = col("days_later")
    date_window = Window.orderBy(date)
    global_window = Window.partitionBy()
    ratio_to_median = try_divide(
        F.abs(revenue), median(F.abs(revenue)).over(global_window)
    )
    prefix_sum = (
        F.sum("credit").over(date_window)
        + row_number().over(date_window)
        - unix_date(date)
    )
    min_prefix = F.min(
        struct((col("balance") - col("credit")).alias("balance"), date)
    ).over(date_window)
    period = struct(
        col("balance") - col("opening.balance"),
        col("opening.order_date").alias("first"),
        date,
    )
    in_active_period = (date >= col("best.first")) & (date < col("best.order_date"))
    return (
        daily.withColumn(
            "credit",
            MAX_INACTIVE_DAYS_PER_TRADING_DAY * least(ratio_to_median, lit(1.0)),
        )
        .withColumn("balance", prefix_sum)
        .withColumn("opening", min_prefix)
        .withColumn("best", F.max(period).over(global_window))
        .withColumn(
            "silent_days",
            when(
                in_active_period, datediff(lead(date).over(date_window), date) - 1
            ).otherwise(0),
        )
        .withColumn("days_later", explode(sequence(lit(0), "silent_days")))
        .select(
            date_add(date, day_offset).alias("order_date"),
            when(day_offset == 0, col("total_revenue"))
            .otherwise(0.0)
            .alias("total_revenue"),
        )
    )


def _compute_member_contributions(
    anomaly_dates: DataFrame, revenue_cube: DataFrame
) -> DataFrame:
    """Return each member's revenue per anomaly date, and its revenue share over the baseline month's normal days."""
    month = trunc("order_date", "month").alias("month")
    members = revenue_cube.unpivot(
        ["order_date", "revenue"], list(DIMENSIONS), "dimension", "member"
    )
    anomaly_lookup = Lookup(anomaly_dates, "order_date")
    month_totals = (
        anomaly_lookup.not_matching(revenue_cube)
        .groupBy(month)
        .agg(F.sum("revenue").alias("month_revenue"))
    )
    month_totals = Lookup.staged(month_totals, "month")
    baseline_months = Lookup.staged(
        _assign_baseline_months(
            anomaly_dates.select(month, "order_date"), month_totals.rows
        ),
        "month",
    )

    baseline_revenue = baseline_months.matching(
        anomaly_lookup.not_matching(members).withColumn("month", month)
    )
    shares = month_totals.attach(
        baseline_revenue.groupBy("month", "dimension", "member").agg(
            F.sum("revenue").alias("ordinary_revenue")
        )
    ).withColumn("usual_share", try_divide("ordinary_revenue", "month_revenue"))
    return (
        union_all([anomaly_lookup.matching(members), baseline_months.attach(shares)])
        .groupBy("order_date", "dimension", "member")
        .agg(
            sum_or_zero("revenue").alias("member_revenue"),
            sum_or_zero("usual_share").alias("usual_share"),
        )
    )


def _assign_baseline_months(dates: DataFrame, normal_months: DataFrame) -> DataFrame:
    """Map each date to the latest month up to its own that has normal days, falling back to the first such month."""
    normal_month = when(col("order_date").isNull(), col("month"))
    baseline = coalesce(
        F.max(normal_month).over(Window.orderBy("month")),
        F.min(normal_month).over(Window.partitionBy()),
    )
    return (
        union_all([dates, normal_months.select("month")])
        .select(baseline.alias("month"), "order_date")
        .dropna()
    )
