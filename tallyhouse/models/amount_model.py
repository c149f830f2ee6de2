"""Impute missing amounts more accurately than the per-product median.

An amount is modelled as a price, determined by product and year, times a quantity, determined by customer.
These effects are additive on a log scale, and one pass of median polish gives estimates that are robust to outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    dayofmonth,
    greatest,
    least,
    lit,
    percentile_approx,
    sinh,
    year,
)

from tallyhouse.functions.text import normalize_for_comparison
from tallyhouse.operators.lookup import HotKeys, Lookup
from tallyhouse.sources.scratch import stage

# Amounts on every fifth day of the month are held out for evaluation.
HOLDOUT_INTERVAL = 5

# Shrinkage per effect, in fitting order. An effect estimated from n orders is scaled by n / (n + shrinkage).
SHRINKAGE = {"product_key": 0.1, "customer_id": 0.7, "year": 10.0}

_MEDIAN_ACCURACY = 500


def is_holdout() -> Column:
    """Return whether the order date is in the holdout set."""
    return coalesce(dayofmonth("order_date") % HOLDOUT_INTERVAL == 0, lit(False))


def predict_amounts(orders: DataFrame) -> DataFrame:
    """Return ``predicted_amount`` and any ``stated_amount`` for typed orders that lack an amount or are held out."""
    id_cols = ["order_id", "customer_id", "product", "order_date"]
    # asinh behaves like a logarithm but is also defined for zero and negative amounts.
    target = asinh("amount")
    fitted = col("fitted")
    features = {
        "product_key": normalize_for_comparison(col("product")),
        "year": year("order_date"),
    }
    features_df = stage(
        orders.select(*id_cols, "amount").withColumns(features), "amount-examples"
    )
    is_training = col("amount").isNotNull() & ~is_holdout()

    intercept, min_amount, max_amount = (
        features_df.filter(is_training)
        .agg(_approx_median(target), F.min("amount"), F.max("amount"))
        .first()
    )
    fitted_df = features_df.withColumn("fitted", lit(intercept or 0.0))
    for key, shrinkage in SHRINKAGE.items():
        effect = _approx_median(target - fitted) * count("*") / (count("*") + shrinkage)
        effects = Lookup.staged(
            fitted_df.filter(is_training).groupBy(key).agg(effect.alias("effect")), key
        )
        with_effect = effects.attach(fitted_df, hot=HotKeys(features_df, key))
        fitted_df = with_effect.withColumn(
            "fitted", fitted + coalesce("effect", lit(0))
        ).drop("effect")

    prediction = greatest(
        lit(min_amount or 0.0), least(lit(max_amount or 0.0), sinh(fitted))
    )
    return fitted_df.filter(~is_training).select(
        *id_cols,
        col("amount").alias("stated_amount"),
        prediction.alias("predicted_amount"),
    )


def _approx_median(value: Column) -> Column:
    """Approximate the median in bounded memory. Averaging two percentiles avoids a low bias in small even groups."""
    percentiles = percentile_approx(value, [0.499, 0.501], _MEDIAN_ACCURACY)
    return (percentiles[0] + percentiles[1]) / 2
