"""Tests that each model beats a simple baseline on holdout data and that holdout data does not leak into training."""

import random
import re
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, replace, when

from tallyhouse.dataset import SalesData
from tallyhouse.models import queries, recommendations
from tallyhouse.models.amount_model import is_holdout, predict_amounts
from tallyhouse.models.anomalies import score_days
from tallyhouse.models.customer_outlook import forecast_value, predict_churn
from tallyhouse.models.recommendations import recommend
from tallyhouse.models.refund_risk import score_refund_risk
from tallyhouse.models.revenue_forecast import forecast_revenue
from tallyhouse.schemas import PRODUCTS
from tests.compare import assert_same_rows, get_physical_plan, run_sql, run_named_sql
from tests.datasets import create_dataframe, write_tables


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return SalesData(spark, awkward_dir)


@pytest.fixture(scope="module", params=["as given", "with typos"])
def noisy_dir(request, sample_dir, tmp_path_factory):
    """Return the sample directory, or a copy with synthetic outlier orders: one in year 1, two with extreme amounts."""
    if request.param == "as given":
        return sample_dir
    tables = {
        name: run_sql(sample_dir, f"FROM {name}")[1]
        for name in ("orders_raw", "products")
    }
    purchases = run_named_sql(sample_dir, "purchases")
    customer_id = purchases.customer_id.value_counts().index[2]
    product = purchases["product"].mode()[0]
    outliers = [
        (customer_id, "42", "0001-05-06"),
        (customer_id, "1e7", "2023-05-06"),
        ("nobody", "-1e6", "2024-06-07"),
    ]
    tables["orders_raw"] += [
        ("O", customer, product, amount, day, "done")
        for customer, amount, day in outliers
    ]
    return write_tables(tmp_path_factory.mktemp("typos"), **tables)


def run(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas()


def assert_same_frames(actual, expected):
    assert_same_rows(
        *[
            pdf.astype(object).where(pdf.notna(), None).values.tolist()
            for pdf in (actual, expected)
        ]
    )


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def get_churn_cutoff(data_dir):
    return run_named_sql(data_dir, "churn_cutoff").cutoff_date[0]


def split_purchases(data_dir):
    purchases = run_named_sql(data_dir, "purchases")
    is_train = purchases.order_date < get_churn_cutoff(data_dir)
    return purchases[is_train], purchases[~is_train]


def test_churn_prediction_beats_recency_baseline(spark, sample_dir):
    result = run(queries.churn_prediction, spark, sample_dir)
    cutoff = get_churn_cutoff(sample_dir)
    train, holdout = split_purchases(sample_dir)
    last_order_dates = train.groupby("customer_id").order_date.max()
    retained = set(holdout.customer_id)
    expected = [
        (customer, (cutoff - day).days, customer not in retained)
        for customer, day in last_order_dates.items()
    ]
    assert_same_frames(result.iloc[:, :3], pd.DataFrame(expected))
    assert result.churn_probability.between(0, 1).all()
    aucs = [
        compute_roc_auc(scores, result.churned)
        for scores in (result.churn_probability, result.idle_days)
    ]
    assert aucs[0] > aucs[1]
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() < 0.6 * result.churned.var()


def test_value_forecast_beats_past_spend_baseline(spark, noisy_dir):
    result = run(queries.customer_value_forecast, spark, noisy_dir)
    past, actual = (
        split.groupby("customer_id").amount.sum()
        for split in split_purchases(noisy_dir)
    )
    assert_same_frames(
        result.iloc[:, :3],
        past.to_frame().assign(actual=actual).fillna(0).reset_index(),
    )
    rank_correlation = result.iloc[:, 1:].rank().corr().actual_spend
    assert rank_correlation.predicted_spend > rank_correlation.past_spend + 0.1
    assert (
        result.predicted_spend >= 0
    ).all() and 0.5 < result.predicted_spend.sum() / result.actual_spend.sum() < 2


def test_segments_are_compact_and_numbered_by_spend(spark, sample_dir):
    result = run(queries.customer_segments, spark, sample_dir).sort_values(
        "customer_id", ignore_index=True
    )
    scores = run_named_sql(sample_dir, "customer_rfm_scores").sort_values(
        "customer_id", ignore_index=True
    )
    assert_same_frames(result.iloc[:, :4], scores.iloc[:, :4])
    log_features = np.log1p(result.iloc[:, 1:4].clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled.groupby(result.segment).mean()

    def compute_inertia(labels):
        return ((scaled - scaled.groupby(labels).transform("mean")) ** 2).values.sum()

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.total_spend.is_monotonic_increasing
    )
    assert (
        ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2).argmin(axis=1)
        == result.segment
    ).mean() > 0.98
    assert compute_inertia(result.segment) < 0.7 * compute_inertia(scores.m_score)


def test_amount_imputation_beats_product_median_baseline(spark, sample_dir):
    result = run(queries.amount_imputation_model, spark, sample_dir)
    orders = run_named_sql(sample_dir, "typed_orders")
    is_train = orders.amount.notna() & (
        pd.to_datetime(orders.order_date).dt.day % 5 != 0
    )
    assert_same_frames(
        result.iloc[:, :5], orders.loc[~is_train, [*result.columns[:4], "amount"]]
    )
    assert np.isfinite(result.predicted_amount).all()
    train = orders[is_train]
    holdout = result.dropna(subset="stated_amount")
    medians = (
        holdout["product"]
        .map(train.groupby("product").amount.median())
        .fillna(train.amount.median())
    )
    errors = [
        (predicted - holdout.stated_amount).abs().mean()
        for predicted in (holdout.predicted_amount, medians)
    ]
    assert errors[0] < 0.5 * errors[1]


def test_refund_risk_beats_overall_rate_baseline(spark, sample_dir):
    result = run(queries.refund_risk, spark, sample_dir)
    orders = run_named_sql(sample_dir, "clean_orders").dropna(subset="order_date")
    settled = orders.assign(refunded=orders.status == "refunded").query(
        "status in ('completed', 'refunded')"
    )
    is_train = settled.order_date < get_churn_cutoff(sample_dir)
    assert_same_frames(result.iloc[:, :6], settled.loc[~is_train, result.columns[:6]])

    def log_loss(probability):
        return -np.log(np.where(result.refunded, probability, 1 - probability)).mean()

    assert result.refund_probability.between(0, 1, inclusive="neither").all()
    assert log_loss(result.refund_probability) < 0.95 * log_loss(
        settled.refunded[is_train].mean()
    )


@pytest.mark.parametrize(
    ("folder_name", "gain"), [("sample_dir", 1.5), ("awkward_dir", 0)]
)
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, request, folder_name, gain
):
    data_dir = request.getfixturevalue(folder_name)
    result = run(queries.product_recommendations, spark, data_dir)
    catalog = run_named_sql(data_dir, "listings").product_name
    train, holdout = (
        split[split["product"].isin(catalog.dropna())]
        for split in split_purchases(data_dir)
    )
    holdout_pairs = set(zip(holdout.customer_id, holdout["product"]))
    best_sellers = (
        train.groupby("product")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recs_by_customer = dict(list(result.sort_values("position").groupby("customer_id")))

    baseline_hits = 0
    for customer, purchased in train.groupby("customer_id")["product"].agg(set).items():
        eligible = [product for product in best_sellers if product not in purchased]
        baseline_hits += sum(
            (customer, product) in holdout_pairs for product in eligible[:5]
        )
        recs = recs_by_customer.pop(customer, result[:0])
        assert list(recs.position) == list(range(1, len(eligible[:5]) + 1))
        assert len(set(recs["product"]).intersection(eligible)) == len(recs)
        assert list(recs.bought_later) == [
            (customer, product) in holdout_pairs for product in recs["product"]
        ]
    assert not recs_by_customer
    assert result.bought_later.sum() > gain * baseline_hits


def test_scoring_partitions_scale_with_candidate_count(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 10, raising=False)
    rows = [
        (f"C{i}", "Wok" if i % 3 else "Hat", date(2024, 1, 1), "completed")
        for i in range(30)
    ]
    orders = create_dataframe(
        spark,
        rows,
        "customer_id string, product string, order_date date, status string",
    )
    products = create_dataframe(
        spark, [("P1", "Wok", "Home", 1.0), ("P2", "Hat", "Wear", 1.0)], PRODUCTS
    )
    recs = recommend(orders, products, lit(date(2025, 1, 1)))
    assert (
        max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(customer_id#\d+, (\d+)\)",
                    get_physical_plan(recs),
                ),
            )
        )
        >= 30
    )
    assert_same_rows(
        recs,
        [
            (customer, 1, "Hat" if product == "Wok" else "Wok", False)
            for customer, product, *_ in rows
        ],
    )


def test_predicts_categories_for_holdout_products_and_case_variants(
    spark, sample_dir, tmp_path
):
    listings = (
        run_named_sql(sample_dir, "listings")
        .dropna()
        .drop_duplicates("product_name", keep=False)
    )
    holdout = listings.sample(150, random_state=1)
    train = listings.drop(holdout.index)
    labels = dict(zip(holdout.product_name, holdout.category))
    labels.update(zip(" " + train.product_name.str.upper(), train.category))
    orders = [("O", None, name, None, None, None) for name in labels]
    data_dir = write_tables(tmp_path, products=train.values.tolist(), orders_raw=orders)
    result = run(queries.product_category_prediction, spark, data_dir)
    is_correct = result["product"].map(labels) == result.predicted_category
    in_holdout = result["product"].isin(holdout.product_name)
    assert sorted(result["product"]) == sorted(labels)
    assert is_correct[in_holdout].mean() > 0.9 and is_correct[~in_holdout].mean() > 0.99


def test_detects_and_explains_bulk_order_and_outage_anomalies(spark, tmp_path):
    rng = random.Random(7)
    bulk_day = date(2023, 3, 8)
    northern_outage = date(2023, 9, 12)
    full_outage = date(2024, 5, 2)
    orders = [("O", "trade", "Tent", "3000", str(bulk_day), "done")]
    for day in (date(2022, 1, 1) + timedelta(offset) for offset in range(1096)):
        trend = 100 + (day - date(2022, 1, 1)).days / 20
        baseline = (
            trend * (0.5 if day.weekday() == 6 else 1) * (1.6 if day.month == 12 else 1)
        )
        customers = {full_outage: [], northern_outage: ["south"]}.get(
            day, ["north", "south"]
        )
        for customer in customers:
            orders.append(
                (
                    "O",
                    customer,
                    "Wok",
                    f"{baseline * rng.uniform(0.85, 1.15):.2f}",
                    str(day),
                    "done",
                )
            )
    data_dir = write_tables(
        tmp_path,
        orders_raw=orders,
        customers_raw=[
            (name, name, None, name.title(), None)
            for name in ("north", "south", "trade")
        ],
        products=[("P1", "Wok", "Home", 1.0), ("P2", "Tent", "Camp", 1.0)],
    )
    result = run(queries.revenue_anomaly_explanation, spark, data_dir)
    causes = result.query("position == 1").groupby("order_date").member.agg(set)
    assert set(causes.index) == {bulk_day, northern_outage, full_outage}
    assert causes[bulk_day] == {"trade", "Trade", "Camp"} and causes[
        northern_outage
    ] == {"north", "North", "Home"}
    assert ((result.anomaly_score > 0) == (result.order_date == bulk_day)).all()


def test_flags_every_day_of_long_outages_without_gap_filling_to_outlier_dates(spark):
    rng = random.Random(3)
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(1096)]
    outages = {*days[200:245], *days[600:690]}
    outliers = [date(1970, 1, 1), date(2025, 6, 1), date(9999, 12, 31)]
    revenue = [
        (day, 1000 * rng.uniform(0.9, 1.1))
        for day in [*days, *outliers]
        if day not in outages
    ]
    scored = (
        score_days(
            create_dataframe(spark, revenue, "order_date date, total_revenue double")
        )
        .toArrow()
        .to_pandas()
    )
    assert sorted(scored.order_date) == sorted([*days, *outliers])
    assert set(scored.order_date[scored.anomaly_score.abs() >= 3]) == outages


def run_revenue_forecast(spark, data_dir, sales):
    orders = [
        ("O", None, product, amount, day, "done") for product, amount, day in sales
    ]
    products = [("P1", "Wok", "Home", 1.0), ("P2", "Tent", "Camp", 1.0)]
    return run(
        queries.revenue_forecast,
        spark,
        write_tables(data_dir, orders_raw=orders, products=products),
    )


@pytest.mark.parametrize("months", [20, 36])
def test_forecast_is_positive_for_category_with_intermittent_sales(
    spark, tmp_path, months
):
    days = [f"{2022 + month // 12}-{month % 12 + 1}-15" for month in range(months)]
    sales = [
        *[("Wok", "900", day) for day in days],
        *[("Tent", "100", day) for day in days[::5]],
    ]
    result = (
        run_revenue_forecast(spark, tmp_path, sales)
        .set_index("category")
        .forecast_revenue
    )
    assert (
        result["Camp"].between(2, 100).all() and result["Home"].between(700, 1100).all()
    )


def test_forecast_month_keys_stay_unique_past_year_9999(spark, tmp_path):
    result = run_revenue_forecast(
        spark, tmp_path, [("Wok", "5", "9999-01-01"), ("Wok", "5", "9999-12-31")]
    )
    assert sorted(result.order_year_month) == [
        "10000-01",
        "10000-02",
        "10000-03",
        "9999-10",
        "9999-11",
        "9999-12",
    ]


@pytest.mark.parametrize("buyers", [12, 600])
def test_value_forecast_scales_to_high_spend_customer(spark, buyers):
    orders = spark.range(buyers * 80).selectExpr(
        f"cast(id % {buyers} AS string) AS customer_id",
        f"if(id % {buyers} = 0, 5000d, 20d) AS amount",
        f"date_add(DATE'2023-01-01', cast(id DIV {buyers} AS int) * 10) AS order_date",
        "'completed' AS status",
    )
    result = forecast_value(orders, lit(date(2024, 12, 5))).toArrow().to_pandas()
    assert (result.predicted_spend / result.actual_spend).between(0.7, 1.3).all()


class TestNoHoldoutLeakage:
    """Modifying holdout orders must not change any model output other than the label column."""

    CUTOFF = date(2025, 12, 1)

    def check(self, data, predict, label_column, column, replacement, where=None):
        where = col("order_date") >= self.CUTOFF if where is None else where
        modified_orders = data.orders.withColumn(
            column, when(where, replacement).otherwise(col(column))
        )
        assert_same_rows(
            predict(modified_orders).drop(label_column),
            predict(data.orders).drop(label_column),
        )

    def test_churn(self, data):
        self.check(
            data,
            partial(predict_churn, cutoff=lit(self.CUTOFF)),
            "churned",
            "status",
            "pending",
        )

    def test_value(self, data):
        self.check(
            data,
            partial(forecast_value, cutoff=lit(self.CUTOFF)),
            "actual_spend",
            "amount",
            9999.0,
        )

    def test_refunds(self, data):
        predict = partial(
            score_refund_risk, products=data.products, cutoff=lit(self.CUTOFF)
        )
        self.check(
            data,
            predict,
            "refunded",
            "status",
            replace("status", lit("completed"), lit("refunded")),
        )

    def test_recommendations(self, data):
        predict = partial(recommend, products=data.products, cutoff=lit(self.CUTOFF))
        self.check(data, predict, "bought_later", "product", "Rope")

    def test_revenue(self, data):
        self.check(
            data,
            partial(forecast_revenue, products=data.products),
            "actual_revenue",
            "amount",
            9999.0,
        )

    def test_amounts(self, data):
        self.check(
            data, predict_amounts, "stated_amount", "amount", 9999.0, where=is_holdout()
        )
