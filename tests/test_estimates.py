"""Tests for approximate aggregations against exact results."""

import numpy as np
import pandas as pd
import pytest

from tallyhouse.estimates import queries
from tests.compare import collect_rows, run_named_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_quantiles_are_within_rank_error_tolerance(spark, folder):
    orders_pdf = run_named_sql(folder, "typed_orders").dropna(
        subset=["product", "amount"]
    )
    amounts = {
        None: orders_pdf.amount.values,
        **{name: group.values for name, group in orders_pdf.groupby("product").amount},
    }
    estimates = collect_rows(queries.approx_amount_quantiles(spark, folder))
    assert len({row[:2] for row in estimates}) == len(estimates) == 5 * len(amounts)
    for product, percent, count, estimate in estimates:
        assert count == len(amounts[product])
        assert (
            np.sum(amounts[product] < estimate) <= (percent / 100 + 0.001) * count + 1
        )
        assert (
            np.sum(amounts[product] <= estimate) >= (percent / 100 - 0.001) * count - 1
        )


def test_column_profile(spark, folder):
    tables = {
        "customers": run_named_sql(folder, "sentinels_to_null"),
        "orders": run_named_sql(folder, "orders_with_nulls"),
    }
    expected = {
        (dataset, name): (
            values.count(),
            values.str.len().max(),
            approx_count(values.nunique()),
        )
        for dataset, table in tables.items()
        for name, values in table.items()
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_column_profile(spark, folder))
    } == expected


def test_buyers_are_counted_once_in_yearly_and_all_time_rollups(spark, folder):
    purchases_pdf = run_named_sql(folder, "purchases").merge(
        run_named_sql(folder, "clean_customers"), on="customer_id"
    )
    month = purchases_pdf.order_year_month
    periods_pdf = pd.concat(
        [
            purchases_pdf.assign(period=period)
            for period in (month, month.str[:4], "all")
        ]
    )
    expected = {
        key: (len(ids), approx_count(ids.nunique()))
        for key, ids in periods_pdf.groupby(["region", "period"]).customer_id
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_regional_buyers(spark, folder))
    } == expected
