"""Dashboard views of the reports: month range filtering, customer search, sorting and headline totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    row_number,
    struct,
)

from tallyhouse.functions.amounts import round_money, sum_or_zero
from tallyhouse.functions.text import normalize_for_comparison
from tallyhouse.reports.standard import spend_desc_order

# Sortable columns of the top customers report, mapped to their default sort direction.
SORT_KEYS = {"name": "asc", "region": "asc", "total_spend": "desc", "churned": "asc"}
DIRECTIONS = ("asc", "desc")
HEADLINE_REPORTS = ("monthly_revenue", "category_performance", "regional_analysis")


def is_in_range(month: Column, start: Column, end: Column) -> Column:
    """Check whether a month is within inclusive bounds, compared as strings. Null or empty bounds are ignored."""
    return (start.isNull() | (month >= start)) & (
        end.isNull() | (end == "") | (month <= end)
    )


def normalize_search_term(term: Column) -> Column:
    """Normalize a term for literal matching against lowercased names. A null term matches every name."""
    return coalesce(normalize_for_comparison(term), lit(""))


def filter_revenue_by_month_range(
    monthly_revenue: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Filter to the months from ``start`` to ``end`` inclusive. Both bounds are optional YYYY-MM strings."""
    bounds = [lit(bound).cast("string") for bound in (start, end)]
    return monthly_revenue.filter(is_in_range(col("order_year_month"), *bounds))


def search_customers(top_customers: DataFrame, term: str | None = None) -> DataFrame:
    """Return the customers in the report whose name contains ``term``, ignoring case."""
    return top_customers.filter(
        lower("name").contains(normalize_search_term(lit(term).cast("string")))
    )


def sort_customers(
    top_customers: DataFrame, key: str = "total_spend", direction: str | None = None
) -> DataFrame:
    """Sort the report by one of :data:`SORT_KEYS`, ignoring case. Ties keep the report's default order."""
    return top_customers.orderBy(
        *_build_sort_order(key, direction or SORT_KEYS.get(key))
    )


def rank_by_all_sort_orders(top_customers: DataFrame) -> DataFrame:
    """Rank customers by every sort key and direction. The windows are unpartitioned, but the report is small."""
    sort_orders = [(key, direction) for key in SORT_KEYS for direction in DIRECTIONS]
    rankings = [
        struct(
            lit(key).alias("sort_key"),
            lit(direction).alias("sort_dir"),
            row_number()
            .over(Window.orderBy(*_build_sort_order(key, direction)))
            .alias("position"),
        )
        for key, direction in sort_orders
    ]
    ranked = top_customers.withColumn("placings", array(*rankings))
    return ranked.select(inline("placings"), *top_customers.columns)


def get_month_bounds(monthly_revenue: DataFrame) -> DataFrame:
    """Return one row with the first and last month that have revenue, used as a chart's default range."""
    return monthly_revenue.agg(*_month_bound_aggregates())


def compute_headline_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of totals, aggregated from the reports so that it matches the tables shown below it."""
    regions = reports["regional_analysis"]
    return (
        reports["monthly_revenue"]
        .agg(
            sum_or_zero("total_revenue").alias("total_revenue"),
            *_month_bound_aggregates(),
        )
        .select(
            "total_revenue",
            regions.agg(sum_or_zero("num_customers")).scalar().alias("total_customers"),
            regions.agg(sum_or_zero("num_orders")).scalar().alias("total_orders"),
            reports["category_performance"]
            .agg(count("*"))
            .scalar()
            .alias("total_categories"),
            "first_month",
            "last_month",
        )
    )


def _month_bound_aggregates() -> list[Column]:
    return [
        F.min("order_year_month").alias("first_month"),
        F.max("order_year_month").alias("last_month"),
    ]


def _build_sort_order(key: str, direction: str | None) -> list[Column]:
    if key not in SORT_KEYS or direction not in DIRECTIONS:
        raise ValueError(
            f"Sort by one of {', '.join(SORT_KEYS)}, either {' or '.join(DIRECTIONS)}."
        )
    value = round_money(key) if key == "total_spend" else lower(col(key).cast("string"))
    return [value.asc() if direction == "asc" else value.desc(), *spend_desc_order()]
