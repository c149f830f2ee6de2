"""Point-in-time monthly revenue, restated for late-arriving orders, refunds and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    posexplode,
    sequence,
    struct,
    when,
)

from tallyhouse.changes.upserts import latest_first_ordering
from tallyhouse.cleaning.medians import Medians
from tallyhouse.cleaning.orders import clean_orders, completed
from tallyhouse.functions.amounts import magnitude, sum_or_zero
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import first_per_group
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import stage


def restate_revenue(
    orders: DataFrame, updates: DataFrame, medians: Medians
) -> DataFrame:
    """Compute monthly completed order counts and revenue as of each delivery date in the raw ``updates`` feed.

    Each order version is effective from the date it was received until the date it was superseded. Emitting a positive
    delta on the first date and a negative delta on the second covers all as-of dates in a single pass over the orders.
    """
    as_of_date = col("as_of_date")
    month = col("order_year_month")
    dated_updates = updates.withColumn("known_from", col("received_at").cast("date"))
    delivery_dates = stage(
        dated_updates.select(col("known_from").alias("as_of_date")).distinct(),
        "delivery-days",
    )
    versions = stage(
        _get_effective_versions(clean_orders(dated_updates, medians)), "order-versions"
    )
    first_changes = Lookup(
        versions.groupBy("order_id").agg(F.min("known_from").alias("known_until")),
        "order_id",
    )

    sign = when(col("step") == 0, 1).otherwise(-1)
    deltas = (
        union_all([first_changes.attach(completed(orders)), completed(versions)])
        .groupBy(month, magnitude("amount"), "known_from", "known_until")
        .agg(count("*").alias("orders"), sum_or_zero("amount").alias("revenue"))
        .withColumn(
            "known_from",
            coalesce("known_from", delivery_dates.agg(F.min(as_of_date)).scalar()),
        )
        .select(
            "*",
            posexplode(array("known_from", "known_until")).alias("step", "as_of_date"),
        )
        .groupBy(month, "magnitude", as_of_date)
        .agg(
            F.sum(sign * col("orders")).alias("orders"),
            F.sum(sign * col("revenue")).alias("revenue"),
        )
    )
    running_window = Window.partitionBy(month, "magnitude").orderBy(as_of_date)
    running_totals = deltas.dropna().select(
        as_of_date,
        date_sub(lead(as_of_date).over(running_window), 1).alias("stands_until"),
        month,
        F.sum("orders").over(running_window).alias("num_orders"),
        F.sum("revenue").over(running_window).alias("total_revenue"),
    )
    return (
        running_totals.filter(col("num_orders") > 0)
        .withColumn(
            "stands_until",
            coalesce("stands_until", delivery_dates.agg(F.max(as_of_date)).scalar()),
        )
        .withColumn("as_of_date", explode(sequence(as_of_date, "stands_until")))
        .join(delivery_dates, "as_of_date", "left_semi")
        .groupBy(as_of_date, month)
        .agg(
            F.sum("num_orders").alias("num_orders"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )


def _get_effective_versions(updates: DataFrame) -> DataFrame:
    """Return updates that were an order's latest version at the end of a day, with the date each was superseded."""
    # Deduplicate to one row per order and day, so the window partitions below are bounded by the number of days.
    daily_latest = first_per_group(
        updates.dropna(subset="order_id"),
        ["order_id", "known_from"],
        latest_first_ordering(),
    )
    arrival_window = Window.partitionBy("order_id").orderBy("known_from")
    version = struct("changed_at", "update_id")
    return (
        daily_latest.withColumn(
            "is_newest", version == F.max(version).over(arrival_window)
        )
        .filter("is_newest")
        .withColumn("known_until", lead("known_from").over(arrival_window))
        .select(
            "order_id",
            "status",
            "amount",
            "order_year_month",
            "known_from",
            "known_until",
        )
    )
