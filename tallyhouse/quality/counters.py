"""Data quality counters for a cleaning run.

The counters are aggregate expressions over a raw or clean table, so they can be queried directly or
observed while a job writes those tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from tallyhouse.cleaning.customers import clean_records, keep_latest_signup
from tallyhouse.functions.amounts import parse_amount
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.status import parse_status
from tallyhouse.functions.text import is_missing
from tallyhouse.operators.reshape import aggregate_metrics
from tallyhouse.quality.defects import is_missing_both_ids


def missing_counts(columns: Iterable[str]) -> dict[str, Column]:
    """Return aggregates that count nulls and missing-value sentinels in each raw column."""
    return {name: count_if(is_missing(col(name))) for name in columns}


def null_counts(columns: Iterable[str]) -> dict[str, Column]:
    """Return aggregates that count nulls in each clean column."""
    return {name: count_if(col(name).isNull()) for name in columns}


def profile_nulls(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Count missing values per raw column before and after cleaning. ``nulls_after`` is null for dropped columns."""
    common_columns = [name for name in raw_df.columns if name in clean_df.columns]
    before = aggregate_metrics(
        raw_df, missing_counts(raw_df.columns), "column_name", "nulls_before"
    )
    after = aggregate_metrics(
        clean_df, null_counts(common_columns), "column_name", "nulls_after"
    )
    return before.join(after, "column_name", "left")


def profile_order_nulls(raw_df: DataFrame) -> DataFrame:
    """Compute :func:`profile_nulls` for orders in a single scan. Amounts stay null only if no median exists at all."""
    is_retained = ~is_missing_both_ids()
    before = missing_counts(raw_df.columns)
    null_checks = {name: is_missing(col(name)) for name in raw_df.columns}
    null_checks |= {
        "order_date": parse_date(col("order_date")).isNull(),
        "status": parse_status(col("status")).isNull(),
    }
    after = {
        name: count_if(is_retained & is_null) for name, is_null in null_checks.items()
    }
    has_median = bool_or(
        is_retained & ~null_checks["product"] & parse_amount(col("amount")).isNotNull()
    )
    after["amount"] = when(has_median, 0).otherwise(count_if(is_retained))
    metrics = {
        name: struct(
            before[name].alias("nulls_before"), after[name].alias("nulls_after")
        )
        for name in before
    }
    return aggregate_metrics(raw_df, metrics, "column_name", "nulls").select(
        "column_name", "nulls.*"
    )


def order_counters() -> dict[str, Column]:
    """Return cleaning counters over raw orders. Unparseable amounts are also imputed but excluded from ``amounts_filled``."""
    is_dropped = is_missing_both_ids()
    return {
        "rows_before": count("*"),
        "rows_after": count_if(~is_dropped),
        "rows_dropped": count_if(is_dropped),
        "duplicates_removed": lit(0).cast("long"),
        "amounts_filled": count_if(~is_dropped & is_missing(col("amount"))),
    }


def clean_customers_with_flags(raw_df: DataFrame) -> DataFrame:
    """Return clean customers with ``region_filled``. On ties, an explicit "Unknown" is preferred to an imputed one."""
    return keep_latest_signup(clean_records(raw_df), "region_filled")


def customer_counters(num_raw_rows: int) -> dict[str, Column]:
    """Return customer cleaning counters as aggregates over the output of :func:`clean_customers_with_flags`."""
    rows_before = lit(num_raw_rows).cast("long")
    return {
        "rows_before": rows_before,
        "rows_after": count("*"),
        "duplicates_removed": rows_before - count("*"),
        "invalid_emails": count_if(~col("is_valid_email")),
        "regions_filled": count_if("region_filled"),
    }


def summarize_counters(df: DataFrame, counters: Mapping[str, Column]) -> DataFrame:
    """Evaluate the counters and return them as ``metric`` and ``metric_value`` rows."""
    return aggregate_metrics(df, counters, "metric", "metric_value")
