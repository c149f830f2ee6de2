"""Customer churn rule, evaluated against the latest date in the data rather than the current date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit

CHURN_DAYS = 90


def churn_cutoff(
    df: DataFrame, date_column: str = "order_date", churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return one row with the ``latest_order_date`` of any status and the ``cutoff_date``, ``churn_days`` earlier."""
    latest_date = F.max(date_column)
    return df.agg(
        latest_date.alias("latest_order_date"),
        date_sub(latest_date, churn_days).alias("cutoff_date"),
    )


def flag_churned(buyers: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Add ``cutoff_date`` and ``churned``, which is true unless ``last_completed_date`` is on or after the cutoff."""
    is_active = coalesce(col("last_completed_date") >= col("cutoff_date"), lit(False))
    return buyers.withColumn(
        "cutoff_date", cutoff.select("cutoff_date").scalar()
    ).withColumn("churned", ~is_active)
