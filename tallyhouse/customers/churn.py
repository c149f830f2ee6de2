"""Churn metrics per buyer, by region and over time.

Orders are pre-aggregated to one row per customer and day or month, so the date range bounds every window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tallyhouse.cleaning.orders import purchases
from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.status import COMPLETED, has_status
from tallyhouse.reports.churn_rule import CHURN_DAYS, churn_cutoff, flag_churned
from tallyhouse.sources.scratch import stage


def compute_churn_flags(
    orders: DataFrame, *extra_aggs: Column, days: int = CHURN_DAYS
) -> DataFrame:
    """Return ``last_completed_date``, ``cutoff_date`` and ``churned`` for each customer with a completed order."""
    is_completed = has_status(COMPLETED)
    activity = orders.groupBy("customer_id").agg(
        bool_or(is_completed).alias("is_buyer"),
        F.max("order_date").alias("last_order_date"),
        F.max(when(is_completed, col("order_date"))).alias("last_completed_date"),
        *extra_aggs,
    )
    activity = stage(activity, "activity")
    buyers = (
        activity.filter("is_buyer")
        .dropna(subset="customer_id")
        .drop("is_buyer", "last_order_date")
    )
    return flag_churned(buyers, churn_cutoff(activity, "last_order_date", days))


def summarize_buyers(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Return each buyer's churn flag, ``num_orders`` and ``total_spend``, counting each completed order once."""
    is_completed = has_status(COMPLETED)
    aggs = [
        count_if(is_completed).alias("num_orders"),
        sum_or_zero("amount", is_completed).alias("total_spend"),
    ]
    return compute_churn_flags(orders, *aggs, days=days)


def get_active_customers(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Return the IDs of customers with a completed order on or after the churn cutoff."""
    return (
        compute_churn_flags(orders, days=days)
        .filter(~col("churned"))
        .select("customer_id")
    )


def compute_churn_by_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count registered customers, buyers and churned buyers per region, with the churn rate and churned spend."""
    registered = customers.dropna(subset="customer_id").join(
        summarize_buyers(orders), "customer_id", "left"
    )
    num_buyers = count("churned")
    num_churned = count_if("churned")
    return registered.groupBy("region").agg(
        count("*").alias("num_registered"),
        num_buyers.alias("num_buyers"),
        num_churned.alias("num_churned"),
        try_divide(num_churned, num_buyers).alias("churn_rate"),
        sum_or_zero("total_spend", col("churned")).alias("churned_spend"),
    )


def compute_activity_periods(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Sessionize each customer's purchases into activity periods, splitting on gaps longer than ``days``."""
    daily_purchases = (
        purchases(orders)
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("num_orders"), sum_or_zero("amount").alias("total_spend"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    is_new_period = col("pause") > days
    return (
        daily_purchases.withColumn(
            "pause", datediff("order_date", lag("order_date").over(customer_window))
        )
        .withColumn(
            "spell_no", (count_if(is_new_period).over(customer_window) + 1).cast("int")
        )
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.sum("num_orders").alias("num_orders"),
            F.sum("total_spend").alias("total_spend"),
            F.max(when(is_new_period, col("pause"))).alias("gap_days"),
        )
    )


def compute_churn_history(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Count active, churned, newly churned and reactivated buyers at the end of each month.

    Totals are derived from running sums of monthly state transitions, which avoids evaluating every customer at
    every month end.
    """
    if days < 30:
        raise ValueError("A monthly history needs a rule of at least 30 days.")
    month = col("month")
    latest_day = col("latest_day")
    buyer = when(has_status(COMPLETED), col("customer_id")).alias("buyer")
    order_months = orders.groupBy(buyer, month_index(col("order_date")).alias("month"))
    order_months = stage(
        order_months.agg(F.max("order_date").alias("last_day")), "order-months"
    )
    calendar = (
        order_months.agg(
            F.min(when(col("buyer").isNotNull(), month)).alias("first_month"),
            F.max("last_day").alias("latest_day"),
        )
        .select(
            explode(sequence("first_month", month_index(latest_day))).alias("month"),
            latest_day,
        )
        .select(
            month, least(last_day(month_start(month)), latest_day).alias("as_of_date")
        )
    )
    # The last month is truncated at the latest order date, so buyers still active on that date do not churn in it.
    churn_date = date_add("last_day", days + 1)
    is_future_churn = churn_date > order_months.agg(F.max("last_day")).scalar()
    churn_month = month_index(churn_date) + is_future_churn.cast("int")
    transitions = _count_state_transitions(
        order_months.dropna().withColumn("lapses_in", churn_month)
    )

    def running_sum(delta: Column) -> Column:
        return F.sum(delta).over(Window.orderBy(month))

    num_buyers = running_sum(col("num_new"))
    num_churned = running_sum(col("num_lost") - col("num_won_back"))
    return (
        calendar.join(transitions, "month", "left")
        .fillna(0)
        .select(
            "as_of_date",
            num_buyers.alias("num_buyers"),
            (num_buyers - num_churned).alias("num_active"),
            num_churned.alias("num_churned"),
            "num_lost",
            "num_won_back",
        )
    )


def _count_state_transitions(buyer_months: DataFrame) -> DataFrame:
    """Count new, reactivated and newly churned buyers as of each month end."""
    month = col("month")
    churn_month = col("lapses_in")
    buyer_window = Window.partitionBy("buyer").orderBy(month)
    prev_churn_month = lag(churn_month).over(buyer_window)
    next_month = lead(month).over(buyer_window)
    transitions = create_map(
        *(lit("new"), when(prev_churn_month.isNull(), month)),
        *(lit("won_back"), when(prev_churn_month < month, month)),
        *(
            lit("lost"),
            when(next_month.isNull() | (next_month > churn_month), churn_month),
        ),
    )
    return (
        buyer_months.select(transitions.alias("changes"))
        .select(explode("changes").alias("change", "month"))
        .groupBy(month)
        .agg(
            *[
                count_if(col("change") == change).alias(f"num_{change}")
                for change in ("new", "won_back", "lost")
            ]
        )
    )
