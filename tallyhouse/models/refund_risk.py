"""Estimate the refund probability of an order using credibility weighting.

The overall refund rate is multiplied by a factor for the category, the product and the customer. Each factor is the
group's ratio of observed to expected refunds, shrunk towards 1 for groups with few orders. The shrinkage strength is
estimated from the between-group variance in excess of sampling noise, so an uninformative feature has no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
)

from tallyhouse.functions.status import COMPLETED, REFUNDED, has_status
from tallyhouse.operators.lookup import HotKeys, Lookup
from tallyhouse.products.catalogue import get_primary_categories
from tallyhouse.sources.scratch import stage

RISK_FACTORS = ("category", "product", "customer_id")
LOWEST_RISK, HIGHEST_RISK = 0.0001, 0.9999


def score_refund_risk(
    orders: DataFrame, products: DataFrame, cutoff: Column
) -> DataFrame:
    """Train on completed or refunded orders before the cutoff; return the rest with their outcome and refund risk."""
    columns = ["order_id", "customer_id", "product", "amount", "order_date"]
    outcomes = orders.filter(col("status").isin(COMPLETED, REFUNDED)).withColumn(
        "refunded", has_status(REFUNDED)
    )
    categories = Lookup(get_primary_categories(products), "product")
    settled = stage(
        categories.attach(outcomes.select(*columns, "refunded")), "settled-orders"
    )
    # Deduplicate the training data, since duplicate orders are not independent observations.
    history = settled.filter(col("order_date") < cutoff).distinct()
    train = stage(history.select(*RISK_FACTORS, "refunded"), "refund-examples")

    base_rate = lit(train.agg((count_if("refunded") + 1) / (count("*") + 2)).first()[0])
    train = train.withColumn("risk", base_rate)
    holdout = settled.filter(col("order_date") >= cutoff).withColumn("risk", base_rate)
    for feature in RISK_FACTORS:
        factors = _fit_risk_factors(train, feature)
        hot_keys = HotKeys(settled, feature)
        train = _apply_risk_factors(train, factors, hot_keys)
        holdout = _apply_risk_factors(holdout, factors, hot_keys)
    return holdout.select(*columns, "refunded", col("risk").alias("refund_probability"))


def _fit_risk_factors(train: DataFrame, key: str) -> Lookup:
    risk = col("risk")
    observed = col("observed")
    expected = col("expected")
    groups = train.groupBy(key).agg(
        count_if("refunded").alias("observed"),
        F.sum(risk).alias("expected"),
        F.sum(risk * (1 - risk)).alias("noise"),
    )
    groups = stage(groups, "refund-groups")
    # Method-of-moments estimate of the true factors' variance. The weight stops one very large account dominating it.
    weight = 1 / (1 + expected) ** 2
    excess_variance = F.sum(weight * ((observed - expected) ** 2 - col("noise")))
    variance = max(
        groups.agg(try_divide(excess_variance, F.sum(weight * expected**2))).first()[0]
        or 0.0,
        0.0,
    )
    return Lookup(
        groups.select(
            key, ((1 + variance * observed) / (1 + variance * expected)).alias("factor")
        ),
        key,
    )


def _apply_risk_factors(
    orders: DataFrame, factors: Lookup, hot_keys: HotKeys
) -> DataFrame:
    risk = col("risk") * coalesce("factor", lit(1))
    clipped_risk = greatest(lit(LOWEST_RISK), least(lit(HIGHEST_RISK), risk))
    return (
        factors.attach(orders, hot=hot_keys)
        .withColumn("risk", clipped_risk)
        .drop("factor")
    )
