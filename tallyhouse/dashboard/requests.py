"""Batch processing of a table of dashboard requests.

The two parameterized reports are small by construction: a top-N list, and at most one row per calendar month.
Each is attached to the requests as a single array via a scalar subquery, so the requests are not shuffled. The other
two have one row per category or region, so their size is checked before they are joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    lower,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.dashboard.views import normalize_search_term, is_in_range
from tallyhouse.functions.amounts import round_money
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.operators.reshape import union_with_label, union_all
from tallyhouse.operators.substrings import find_terms
from tallyhouse.reports.standard import spend_desc_order
from tallyhouse.sources.report_store import ReportStore
from tallyhouse.sources.scratch import stage

ANSWER_COLUMNS = (
    "request_id position outcome order_year_month customer_id name region category total_revenue total_spend churned "
    "avg_order_value num_orders num_customers avg_revenue_per_customer"
).split()


def answer_requests(requests: DataFrame, report_dir: str) -> DataFrame:
    """Return the result rows for each request, numbered by ``position``, using only the stored reports.

    A request that cannot be answered or matches nothing gets one row with position 0 and its ``outcome``. Raises
    ``MissingReportError`` if the reports have never been stored.
    """
    reports = ReportStore(requests.sparkSession, report_dir).load_all()
    ranked_customers = reports["top_customers"].select(
        row_number().over(Window.orderBy(*spend_desc_order())).alias("rank"), "*"
    )
    revenue_requests = _filter_requests_by_report(
        "monthly_revenue", requests
    ).withColumn("months", _collect_as_array(reports["monthly_revenue"]))
    search_requests = _filter_requests_by_report("top_customers", requests).withColumns(
        _build_search_columns(ranked_customers)
    )

    full_reports = union_with_label(
        "report_name",
        {name: reports[name] for name in ("category_performance", "regional_analysis")},
    )
    full_reports = add_running_totals(
        full_reports,
        [coalesce("category", "region")],
        {"position": lit(1)},
        ["report_name"],
    )
    answers = union_all(
        [
            _numbered_rows(revenue_requests, _filter_requested_months()),
            _numbered_rows(search_requests, _filter_matching_customers()),
            Lookup.staged(full_reports, "report_name").attach(
                requests.select("request_id", "report_name"), "inner"
            ),
        ]
    )
    unanswered = resolve_requests(requests, reports).filter(
        coalesce("num_rows", lit(0)) == 0
    )
    results = union_all(
        [
            answers.withColumn("outcome", lit("ok")),
            unanswered.withColumn("position", lit(0)),
        ]
    )
    return results.withColumn("position", col("position").cast("int")).select(
        *ANSWER_COLUMNS
    )


def answer_month_ranges(requests: DataFrame, monthly_revenue: DataFrame) -> DataFrame:
    """Return the rows within the requested month range for each ``monthly_revenue`` request."""
    revenue_requests = _filter_requests_by_report(
        "monthly_revenue", requests
    ).withColumn("months", _collect_as_array(monthly_revenue))
    return revenue_requests.select("request_id", inline(_filter_requested_months()))


def answer_searches(requests: DataFrame, top_customers: DataFrame) -> DataFrame:
    """Return the top customers that match the search term of each ``top_customers`` request."""
    search_requests = _filter_requests_by_report("top_customers", requests).withColumns(
        _build_search_columns(top_customers)
    )
    return search_requests.select(
        "request_id", inline(_filter_matching_customers())
    ).drop("lower_name")


def resolve_requests(
    requests: DataFrame, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each request's ``outcome`` (ok, unknown_report or empty_report) and, if ok, its result row count."""
    report_name = col("report_name")
    report_rows = col("report_rows")
    row_counts = [
        when(report_name == name, report.agg(count("*")).scalar())
        for name, report in reports.items()
    ]
    num_rows = (
        when(report_name == "monthly_revenue", size(_filter_requested_months()))
        .when(report_name == "top_customers", size(_filter_matching_customers()))
        .otherwise(report_rows)
    )
    outcome = (
        when(report_rows > 0, "ok")
        .when(report_rows == 0, "empty_report")
        .otherwise("unknown_report")
    )
    return requests.withColumns(
        {
            "report_rows": coalesce(*row_counts),
            "months": _collect_as_array(reports["monthly_revenue"]),
            **_build_search_columns(reports["top_customers"]),
        }
    ).select(
        "request_id",
        report_name,
        outcome.alias("outcome"),
        when(report_rows > 0, num_rows).alias("num_rows"),
    )


def search_paying_customers(requests: DataFrame, spend: DataFrame) -> DataFrame:
    """Match each ``top_customers`` search term against all paying customers and aggregate the matches per term."""
    terms = _filter_requests_by_report("top_customers", requests).select(
        normalize_search_term(col("search_term")).alias("term")
    )
    terms = stage(
        terms.filter(col("term") != "")
        .groupBy("term")
        .agg(count("*").alias("num_requests")),
        "terms",
    )
    customer_names = spend.select(
        "customer_id", "total_spend", lower("name").alias("name")
    )
    sort_key = struct((-round_money("total_spend")).alias("spend_rank"), "customer_id")
    match_stats = (
        find_terms(customer_names.withColumn("rank", sort_key), "name", terms)
        .groupBy("term")
        .agg(
            count("*").alias("num_matches"),
            F.sum("total_spend").alias("matched_spend"),
            F.min("rank")["customer_id"].alias("best_customer_id"),
        )
    )
    return terms.join(match_stats, "term", "left").fillna(
        {"num_matches": 0, "matched_spend": 0.0}
    )


def _filter_requests_by_report(report_name: str, requests: DataFrame) -> DataFrame:
    return requests.filter(col("report_name") == report_name)


def _numbered_rows(requests: DataFrame, array_col: Column) -> DataFrame:
    """Explode an array of structs into rows, numbered from 1 in order of their first field."""
    exploded = requests.select(
        "request_id", posexplode(sort_array(array_col)).alias("place", "row")
    )
    return exploded.select("request_id", (col("place") + 1).alias("position"), "row.*")


def _collect_as_array(report: DataFrame) -> Column:
    return report.agg(collect_list(struct(*report.columns))).scalar()


def _filter_requested_months() -> Column:
    return F.filter(
        "months",
        lambda row: is_in_range(
            row.order_year_month, col("start_month"), col("end_month")
        ),
    )


def _build_search_columns(top_customers: DataFrame) -> dict[str, Column]:
    searchable = top_customers.withColumn("lower_name", lower("name"))
    return {
        "customers": _collect_as_array(searchable),
        "term": normalize_search_term(col("search_term")),
    }


def _filter_matching_customers() -> Column:
    return F.filter("customers", lambda row: row.lower_name.contains(col("term")))
