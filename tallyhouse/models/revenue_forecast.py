"""Forecast monthly revenue per category six months ahead.

A forecast is the product of the category's local trend, a global seasonal index and the category's yearly seasonality.
Pooled sales support twelve seasonal indices; a single category only has enough data for two Fourier coefficients.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    exp,
    explode,
    greatest,
    lit,
    percentile,
    regr_r2,
    regr_slope,
    sequence,
    sin,
    try_divide,
    when,
)

from tallyhouse.cleaning.orders import completed
from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.dates import month_label, month_index
from tallyhouse.models.robust import robust_weight
from tallyhouse.reports.enrich import with_categories
from tallyhouse.sources.scratch import stage

HORIZON_MONTHS = 6
HOLDOUT_MONTHS = 3
# Weight of each month relative to the following month when fitting the trend.
MONTHLY_DECAY = 0.85
# Growth rates rarely persist, so only this fraction of the fitted slope is extrapolated.
TREND_DAMPING = 0.5
# Months of history at which a category's Fourier coefficients are shrunk by half.
FOURIER_MONTHS = 18
# Approximate relative deviation from the category's rolling median at which a month is down-weighted as an outlier.
OUTLIER_SCALE = 3
# Strength, in years of data, of the prior that shrinks the seasonal indices towards 1.
SEASON_PRIOR_YEARS = 0.05


def forecast_revenue(
    orders: DataFrame,
    products: DataFrame,
    horizon: int = HORIZON_MONTHS,
    held_out: int = HOLDOUT_MONTHS,
) -> DataFrame:
    """Forecast ``horizon`` months per category. The first ``held_out`` have actuals but are excluded from training."""
    month, step = col("month"), col("ahead")
    monthly = (
        with_categories(completed(orders), products)
        .groupBy("category", month_index(col("order_date")).alias("month"))
        .agg(sum_or_zero(col("amount") * col("copies")).alias("revenue"))
    )
    monthly = stage(monthly, "category-months").dropna()
    first_month, last_month = (
        bound or 0 for bound in monthly.agg(F.min(month), F.max(month)).first()
    )
    origin = last_month - held_out

    series = (
        monthly.filter(month <= origin)
        .select("category")
        .distinct()
        .withColumn("month", explode(sequence(lit(first_month), lit(origin + horizon))))
        .join(monthly, ["category", "month"], "left")
        .withColumn("ahead", month - origin)
        .withColumn(
            "actual_revenue", when(month <= last_month, coalesce("revenue", lit(0)))
        )
        .withColumn("revenue", _smooth_outliers(when(step <= 0, col("actual_revenue"))))
    )
    series = stage(series, "category-series")
    global_seasonality = lit(compute_seasonal_indices(series.filter(step <= 0)))[
        month % 12
    ]
    category_seasonality = exp(
        sum(col(name) * term for name, term in _fourier_terms().items())
    )
    series = series.join(
        _fit_fourier_coefficients(series.filter(step <= 0)), "category"
    )
    series = series.withColumn("season", global_seasonality * category_seasonality)
    linear_trend = col("level") + TREND_DAMPING * col("slope") * step
    mean = col("mean")
    # Switch to exponential decay below the recent mean, so that a declining trend never reaches zero.
    trend = when(linear_trend >= mean, linear_trend).when(
        mean > 0, mean * exp(try_divide(linear_trend, mean) - 1)
    )
    return (
        series.filter(step > 0)
        .join(_fit_trends(series.filter(step <= 0)), "category")
        .select(
            "category",
            month_label(month).alias("order_year_month"),
            "actual_revenue",
            greatest(col("season") * trend, lit(0)).alias("forecast_revenue"),
        )
    )


def compute_seasonal_indices(history: DataFrame) -> list[float]:
    """Return the indices for January to December: each ``month``'s ``revenue`` over its centred yearly moving average.

    Months with incomplete windows are down-weighted, so the indices stay close to 1 while the history is short.
    """
    month, revenue = col("month"), col("revenue")
    window = Window.orderBy(month)
    moving_average = (
        sum(
            avg(revenue).over(window.rangeBetween(start, start + 11))
            for start in (-6, -5)
        )
        / 2
    )
    completeness = (count("*").over(window.rangeBetween(-6, 6)) / 13) ** 8
    ratio = greatest(
        percentile(revenue / col("usual"), 0.5, ceil(100 * col("weight"))), lit(0)
    )
    ratios = (
        history.groupBy(month)
        .agg(F.sum(revenue).alias("revenue"))
        .withColumns({"usual": moving_average, "weight": completeness})
        .filter(col("usual") > 0)
        .groupBy(month % 12)
        .agg(
            (F.sum("weight") * ratio + SEASON_PRIOR_YEARS)
            / (F.sum("weight") + SEASON_PRIOR_YEARS)
        )
    )
    indices = dict(ratios.collect())
    return [indices.get(month_of_year, 1.0) for month_of_year in range(12)]


def _smooth_outliers(revenue: Column) -> Column:
    """Shrink outliers towards the rolling median of positive-revenue months. Zero-revenue months are unchanged."""
    has_sales = coalesce(revenue > 0, lit(False))
    window = Window.partitionBy("category").orderBy("month").rangeBetween(-6, 6)
    median = percentile(when(has_sales, revenue), 0.5).over(window)
    weight = robust_weight(try_divide(revenue - median, median), OUTLIER_SCALE)
    return when(
        revenue != 0, coalesce(median + weight * (revenue - median), revenue)
    ).otherwise(revenue)


def _fourier_terms() -> dict[str, Column]:
    angle = col("month") * (2 * math.pi / 12)
    return {"winter_wave": cos(angle), "spring_wave": sin(angle)}


def _fit_fourier_coefficients(history: DataFrame) -> DataFrame:
    """Regress each category's revenue share on the Fourier terms, shrinking the coefficients to discount noise."""
    share = col("share")
    num_months = count("share")
    r_squared = sum(regr_r2(share, term) for term in _fourier_terms().values())
    history_weight = num_months**4 / (num_months**4 + FOURIER_MONTHS**4)
    shrinkage_factor = history_weight * greatest(
        1 - try_divide(lit(2), num_months * r_squared), lit(0)
    )
    coefficients = [
        coalesce(
            shrinkage_factor * try_divide(regr_slope(share, term), avg(share)), lit(0)
        ).alias(name)
        for name, term in _fourier_terms().items()
    ]
    totals = history.groupBy("month").agg(F.sum("revenue").alias("all_revenue"))
    shares = history.join(totals, "month").withColumn(
        "share", try_divide("revenue", "all_revenue")
    )
    return shares.groupBy("category").agg(*coefficients)


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit ``revenue = season * (level + slope * ahead)`` per category by weighted least squares."""
    time = col("ahead")
    value = try_divide("revenue", "season")
    weight = F.pow(lit(MONTHLY_DECAY), -time) * col("season") ** 2
    mean_time, mean_value, mean_square, mean_product = (
        try_divide(F.sum(weight * term), F.sum(weight))
        for term in (time, value, time**2, time * value)
    )
    variance = mean_square - mean_time**2
    slope = when(
        variance > 1e-9, try_divide(mean_product - mean_time * mean_value, variance)
    ).otherwise(0.0)
    level = mean_value - slope * mean_time
    return history.groupBy("category").agg(
        level.alias("level"), slope.alias("slope"), mean_value.alias("mean")
    )
