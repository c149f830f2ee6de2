"""The time-based split between training orders and the recent orders held out for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, lit, unix_date

from tallyhouse.reports.churn_rule import churn_cutoff


def get_holdout_start(orders: DataFrame) -> Column:
    """Return the churn cutoff as a literal to avoid rescanning the orders, or null if no order has a date."""
    epoch_day = churn_cutoff(orders).select(unix_date("cutoff_date")).first()[0]
    return date_from_unix_date(lit(epoch_day).cast("int"))
