"""Predict customer churn and spend for the quarter that starts at a cutoff date.

Both models train on historical point-in-time snapshots of each buyer, labelled from the following quarter.
Those quarters end before the cutoff, so no data leaks from the quarter being predicted.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    hypot,
    lit,
    log1p,
    percentile_approx,
    when,
)

from tallyhouse.cleaning.orders import purchases
from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.models.robust import robust_weight
from tallyhouse.reports.churn_rule import CHURN_DAYS
from tallyhouse.sources.scratch import cached, stage

QUARTER_DAYS = CHURN_DAYS + 1
YEAR_DAYS = 364
# Train on the previous quarter and on the same quarter a year earlier.
LOOKBACK_DAYS = (QUARTER_DAYS, YEAR_DAYS)

# Strength of the ridge prior that all coefficients are zero, as an equivalent number of examples.
PRIOR_EXAMPLES = 10
# A customer's mean order amount is shrunk towards a typical customer's, which is weighted as this many orders.
PRIOR_ORDERS = 2
# Order counts and tenure decay by a factor of e over this many days, so a mistyped year has negligible weight.
MEMORY_DAYS = 3 * YEAR_DAYS
# An amount is downweighted as an outlier at about this natural-log distance from the customer's typical amount.
AMOUNT_SCALE = 4.5
# An example's influence saturates once the buyer orders at about this multiple of their long-run rate.
SURGE_SCALE = 20.0


def predict_churn(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Return each existing buyer's probability of no purchase from the cutoff on, with the actual outcome."""
    snapshots = _build_snapshots(orders, cutoff).withColumn(
        "churned", col("later_orders") == 0
    )
    scored = _fit_predict(snapshots, col("churned").cast("double"), "binomial")
    return scored.select(
        "customer_id",
        "idle_days",
        "churned",
        col("prediction").alias("churn_probability"),
    )


def forecast_value(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Return each existing buyer's past spend, and their predicted and actual spend from the cutoff on.

    The prediction is an order count, from a Poisson regression on the buyer's order rate, times their mean amount.
    """
    is_past = col("age") > 0
    snapshots = _build_snapshots(
        orders,
        cutoff,
        past_spend=sum_or_zero("amount", is_past),
        actual_spend=sum_or_zero("amount", ~is_past),
    )
    scored = _fit_predict(
        snapshots, col("later_orders") / _orders_per_quarter(), "poisson"
    )
    predicted_spend = (
        col("prediction") * _orders_per_quarter() * greatest("usual_order", lit(0))
    )
    scored = scored.join(
        _compute_robust_mean_amounts(
            purchases(orders).filter(col("order_date") < cutoff)
        ),
        "customer_id",
        "left",
    )
    return scored.select(
        "customer_id",
        "past_spend",
        "actual_spend",
        predicted_spend.alias("predicted_spend"),
    )


def _compute_robust_mean_amounts(past_orders: DataFrame) -> DataFrame:
    """Compute each buyer's mean amount, downweighting outliers per buyer so large accounts are not penalised."""
    count, log_amount = col("orders"), col("size")
    bins = past_orders.dropna(subset="amount").groupBy(
        "customer_id", F.round(log1p(F.abs("amount"))).alias("size")
    )
    bins = stage(
        bins.agg(F.count("*").alias("orders"), avg("amount").alias("amount")),
        "amount-bands",
    )
    prior_amount = lit(bins.agg(percentile_approx("amount", 0.5)).first()[0] or 0.0)

    customer_window = Window.partitionBy("customer_id")
    log_sum = F.sum(count * log_amount).over(customer_window) + PRIOR_ORDERS * log1p(
        F.abs(prior_amount)
    )
    log_mean = log_sum / (F.sum(count).over(customer_window) + PRIOR_ORDERS)
    weighted = bins.withColumn(
        "orders", count * robust_weight(log_amount - log_mean, AMOUNT_SCALE)
    )
    robust_mean = (F.sum(count * col("amount")) + PRIOR_ORDERS * prior_amount) / (
        F.sum(count) + PRIOR_ORDERS
    )
    return weighted.groupBy("customer_id").agg(robust_mean.alias("usual_order"))


def _build_snapshots(
    orders: DataFrame, cutoff: Column, **extra_aggs: Column
) -> DataFrame:
    """Build buyer snapshots as of the cutoff and ``look_back`` days before it, in a single scan of the orders."""
    age, look_back = col("age"), col("look_back")
    snapshots = (
        purchases(orders)
        .withColumn("look_back", explode(lit([0, *LOOKBACK_DAYS])))
        .withColumn("age", datediff(cutoff, "order_date") - look_back)
        .groupBy("customer_id", look_back)
        .agg(
            count_if(age > 0).alias("orders"),
            count_if(age.between(1, QUARTER_DAYS)).alias("orders_in_quarter"),
            count_if(age.between(1, YEAR_DAYS)).alias("orders_in_year"),
            F.min(when(age > 0, age)).alias("idle_days"),
            sum_or_zero(exp(-age / MEMORY_DAYS), age > 0).alias("faded_orders"),
            (-MEMORY_DAYS * expm1(-F.max(age) / MEMORY_DAYS)).alias("tenure_days"),
            count_if(age.between(1 - QUARTER_DAYS, 0)).alias("later_orders"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
    )
    return stage(snapshots.filter(col("orders") > 0), "buyer-snapshots")


def _orders_per_quarter() -> Column:
    """Return a buyer's long-run order rate, smoothed with half an order in the quarter before their first."""
    return (
        (col("faded_orders") + 0.5) * QUARTER_DAYS / (col("tenure_days") + QUARTER_DAYS)
    )


def _build_features() -> dict[str, Column]:
    count_cols = (
        "orders",
        "orders_in_quarter",
        "orders_in_year",
        "idle_days",
        "tenure_days",
    )
    orders_missed = _orders_per_quarter() * col("idle_days") / QUARTER_DAYS
    return {
        **{f"log_{name}": log1p(name) for name in count_cols},
        "log_orders_missed": log1p(orders_missed),
        "log_idle_years": log1p(col("idle_days") / YEAR_DAYS),
        "same_season": (col("look_back") % YEAR_DAYS == 0).cast("double"),
    }


def _fit_predict(snapshots: DataFrame, label: Column, family: str) -> DataFrame:
    """Fit on the historical snapshots, and add a ``prediction`` to those taken at the cutoff.

    The ridge penalty is a fixed prior, so with few examples predictions shrink to the mean. Four pseudo-observations
    with a total weight of one keep the fit defined when the training set is empty or all labels are the same.
    """
    features = _build_features()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    features_df = snapshots.withColumns(features)
    weight = 1 / hypot(lit(1.0), label / SURGE_SCALE)
    history = features_df.filter(col("look_back") > 0).select(
        *features, label.alias("label"), weight.alias("weight")
    )
    pseudo_cols = [*[col("id") % 2] * len(features), floor(col("id") / 2), lit(0.25)]
    pseudo_rows = snapshots.sparkSession.range(4, numPartitions=1).select(*pseudo_cols)
    with cached(
        assembler.transform(history.union(pseudo_rows)).select(
            "features", "label", "weight"
        )
    ) as training_df:
        ridge = PRIOR_EXAMPLES / training_df.count()
        glm = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=ridge, tol=1e-2, maxIter=12
        )
        model = glm.fit(training_df)
    return model.transform(
        assembler.transform(features_df.filter(col("look_back") == 0))
    )
