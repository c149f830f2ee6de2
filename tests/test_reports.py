"""Tests for the four reports and their dashboard views, using synthetic data and hand-calculated results."""

import pytest

from tallyhouse.dashboard import views
from tallyhouse.dataset import SalesData
from tallyhouse.reports import queries, standard
from tallyhouse.reports.totals import customer_totals, sales_totals
from tallyhouse.schemas import REPORTS
from tallyhouse.sources.report_store import (
    EmptyReportError,
    MissingReportError,
    ReportStore,
    UnknownReportError,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.datasets import create_dataframe, write_tables

CUSTOMERS = [
    ("C1", "ann 100%", None, "North", None),
    ("C2", "Bo", None, "North", None),
    ("C3", None, None, None, None),
]
PRODUCTS = [
    ("P1", "Wok", "Home", 1.0),
    ("P2", "Tent", "Camp", 1.0),
    ("P3", "Tent", "Camp", 1.0),
]
ORDERS = [
    ("O1", "C1", "Wok", "1", "2024-10-02", "done"),
    ("O2", "C2", "Tent", "10", "2024-10-01", "done"),
    (None, "C1", "Wok", "100", None, "done"),
    ("O4", "C9", "Wok", "1000", "2024-08-15", "done"),
    ("O5", "C3", "Delisted", "10000", "2024-08-16", "done"),
    ("O6", "C2", "Wok", "5", "2024-12-31", "refund"),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    return SalesData(
        spark,
        write_tables(
            data_dir, customers_raw=CUSTOMERS, products=PRODUCTS, orders_raw=ORDERS
        ),
    )


@pytest.fixture(scope="module")
def reports(spark, data, tmp_path_factory):
    store = ReportStore(spark, str(tmp_path_factory.mktemp("reports")))
    store.save(
        standard.build_reports(
            sales_totals(data.orders, data.products), data.customers, data.products
        )
    )
    return store.load_all()


def test_each_report_excludes_only_orders_missing_its_grouping_key(reports):
    assert_same_rows(
        reports["monthly_revenue"], [("2024-08", 11000.0), ("2024-10", 21.0)]
    )
    assert_same_rows(
        reports["category_performance"],
        [("Camp", 20.0, 10.0, 2), ("Home", 1101.0, 367.0, 3)],
    )
    assert_same_rows(
        reports["regional_analysis"],
        [("North", 2, 3, 121.0, 60.5), ("Unknown", 1, 1, 10000.0, 10000.0)],
    )


def test_purchase_90_days_before_latest_order_of_any_status_is_not_churn(reports):
    expected = [
        ("C1", "ann 100%", "North", 101.0, False),
        ("C2", "Bo", "North", 20.0, True),
    ]
    assert collect_rows(reports["top_customers"]) == expected


def test_top_customers_count_and_churn_days_are_configurable(data):
    top = standard.top_customers(
        customer_totals(data.orders, data.products),
        data.customers,
        count=1,
        churn_days=89,
    )
    assert collect_rows(top.select("customer_id", "churned")) == [("C1", True)]


def test_top_spenders_ignore_floating_point_error_and_break_ties_by_id(spark):
    spend = create_dataframe(
        spark, [("B", 0.1 + 0.2), ("A", 0.3)], "customer_id string, total_spend double"
    )
    assert collect_rows(standard.get_top_spenders(spend, 1)) == [("A", 0.3)]


def test_headline_totals_are_computed_from_reports(reports):
    assert collect_rows(views.compute_headline_totals(reports)) == [
        (11021.0, 3, 4, 2, "2024-08", "2024-10")
    ]


@pytest.mark.parametrize(
    ("start", "end", "months"),
    [
        (None, "", 2),
        ("2024-10", None, 1),
        ("2024-08", "2024-08", 1),
        (None, "2024", 0),
        ("2024-10", "2024-08", 0),
    ],
)
def test_month_bounds_are_inclusive_and_compared_as_strings(
    reports, start, end, months
):
    assert (
        views.filter_revenue_by_month_range(
            reports["monthly_revenue"], start, end
        ).count()
        == months
    )


@pytest.mark.parametrize(
    ("term", "found"),
    [(None, 2), (" ", 2), (" ANN ", 1), ("%", 1), ("_", 0), (".*", 0)],
)
def test_search_is_literal_and_ignores_case(reports, term, found):
    assert views.search_customers(reports["top_customers"], term).count() == found


@pytest.mark.parametrize(
    ("key", "direction", "first"),
    [
        ("total_spend", None, "C1"),
        ("name", None, "C1"),
        ("churned", "desc", "C2"),
        ("region", "desc", "C1"),
    ],
)
def test_sorting_ignores_case_and_breaks_ties_by_spend(reports, key, direction, first):
    assert (
        views.sort_customers(reports["top_customers"], key, direction)
        .first()
        .customer_id
        == first
    )


def test_unknown_sort_key_raises(reports):
    with pytest.raises(ValueError, match="Sort by one of"):
        views.sort_customers(reports["top_customers"], "email")


def test_unknown_missing_and_empty_reports_raise_distinct_errors(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    store.save({"top_customers": create_dataframe(spark, [], REPORTS["top_customers"])})
    errors = {
        "Top_Customers": UnknownReportError,
        "monthly_revenue": MissingReportError,
        "top_customers": EmptyReportError,
    }
    for name, error in errors.items():
        with pytest.raises(error):
            store.load(name)


def test_reports_prune_unused_columns(spark, data):
    assert "order_date" not in get_physical_plan(
        queries.regional_analysis(spark, data.folder)
    )
    assert "amount" not in get_physical_plan(queries.churn_cutoff(spark, data.folder))
