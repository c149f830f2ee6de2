"""Spend rankings and RFM scores across the customer base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit, try_divide, when

from tallyhouse.cleaning.orders import is_purchase
from tallyhouse.functions.amounts import round_money, sum_or_zero
from tallyhouse.operators.ordering import add_running_totals, top_n_per_group
from tallyhouse.reports.churn_rule import churn_cutoff, flag_churned
from tallyhouse.reports.standard import TOP_N, spend_desc_order, customer_spend
from tallyhouse.sources.scratch import stage

SCORE_BANDS = 5


def rank_by_spend(spend: DataFrame) -> DataFrame:
    """Add each customer's rank by spend (``position``) and the cumulative share of total spend up to that rank."""
    sum_exprs = {"position": lit(1), "running_spend": col("total_spend")}
    share = try_divide("running_spend", "running_spend_all").alias("cumulative_share")
    return add_running_totals(spend, spend_desc_order(), sum_exprs).select(
        *spend.columns, "position", share
    )


def get_spend_with_churn_flags(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each named buyer's spend and churn flag, i.e. the top customers report without the top-N limit."""
    flagged = flag_churned(
        customer_spend(totals, customers), churn_cutoff(totals, "last_order_date")
    )
    return flagged.select("customer_id", "name", "region", "total_spend", "churned")


def get_top_per_region(
    totals: DataFrame, customers: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` customers by spend in each region, using the same churn cutoff for all regions."""
    top_customers = top_n_per_group(
        get_spend_with_churn_flags(totals, customers), ["region"], spend_desc_order(), n
    )
    return top_customers.select(
        "region", "position", "customer_id", "name", "total_spend", "churned"
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute recency, purchase count and total spend per buyer.

    Recency is the number of days from the buyer's last purchase to the latest order of any status in the data.
    """
    buyer = when(is_purchase(), col("customer_id")).alias("customer_id")
    summary = orders.groupBy(buyer).agg(
        F.max("order_date").alias("last_date"),
        count("*").alias("num_orders"),
        sum_or_zero("amount").alias("total_spend"),
    )
    summary = stage(summary, "buyers")
    recency = datediff(summary.agg(F.max("last_date")).scalar(), "last_date").alias(
        "recency_days"
    )
    return summary.dropna(subset="customer_id").select(
        "customer_id", recency, "num_orders", "total_spend"
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, by the share of buyers who rank strictly lower.

    Ties get equal scores. Only distinct values are ranked, and only the twelve band bounds are collected to the driver.
    """
    buyers = compute_rfm_metrics(orders)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("num_orders"),
        "m_score": round_money("total_spend"),
    }
    upper_bounds = _compute_band_upper_bounds(buyers, metrics)
    return buyers.withColumns(
        {
            score_col: sum(
                (
                    (metric > bound).cast("int")
                    for bound in upper_bounds.get(score_col, [])
                ),
                lit(1),
            )
            for score_col, metric in metrics.items()
        }
    )


def _compute_band_upper_bounds(
    buyers: DataFrame, metrics: dict[str, Column]
) -> dict[str, list[float]]:
    """Return each metric's inclusive upper bound for every score band except the last."""
    values = buyers.select(
        [
            metric.cast("double").alias(score_col)
            for score_col, metric in metrics.items()
        ]
    )
    frequencies = (
        values.unpivot([], None, "score", "value").groupBy("score", "value").count()
    )
    cumulative_counts = add_running_totals(
        frequencies, [col("value")], {"seen": col("count")}, ["score"]
    )
    upper_bounds = [
        F.min(when(col("seen") * SCORE_BANDS >= col("seen_all") * band, col("value")))
        for band in range(1, SCORE_BANDS)
    ]
    return dict(cumulative_counts.groupBy("score").agg(array(*upper_bounds)).collect())
