"""Entry points that train and apply each model on a directory of sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers.value import compute_rfm_metrics
from tallyhouse.dataset import SalesData
from tallyhouse.models.amount_model import predict_amounts
from tallyhouse.models.anomalies import explain_anomalies
from tallyhouse.models.categories import predict_categories
from tallyhouse.models.customer_outlook import forecast_value, predict_churn
from tallyhouse.models.holdout import get_holdout_start
from tallyhouse.models.recommendations import recommend
from tallyhouse.models.refund_risk import score_refund_risk
from tallyhouse.models.revenue_forecast import forecast_revenue
from tallyhouse.models.segments import segment_buyers


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's churn probability as of 90 days before the data ends, alongside the actual outcome."""
    orders = SalesData(spark, data_dir).typed_orders
    return predict_churn(orders, get_holdout_start(orders))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each buyer's spend in the last 90 days of the data from earlier orders, alongside the actual spend."""
    data = SalesData(spark, data_dir)
    return forecast_value(data.orders, get_holdout_start(data.typed_orders))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(compute_rfm_metrics(SalesData(spark, data_dir).orders))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of revenue per category, with holdout actuals for the first three."""
    data = SalesData(spark, data_dir)
    return forecast_revenue(data.orders, data.products)


def amount_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing and held-out order amounts from product, customer and year."""
    return predict_amounts(SalesData(spark, data_dir).typed_orders)


def refund_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the refund probability of each sale in the last 90 days from earlier sales, with the actual outcome."""
    data = SalesData(spark, data_dir)
    return score_refund_risk(
        data.orders, data.products, get_holdout_start(data.typed_orders)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer as of 90 days before the data ends, and flag those later bought."""
    data = SalesData(spark, data_dir)
    return recommend(
        data.typed_orders, data.products, get_holdout_start(data.typed_orders)
    )


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every uncategorised ordered product, using a model trained on the catalogue."""
    data = SalesData(spark, data_dir)
    return predict_categories(data.typed_orders, data.products)


def revenue_anomaly_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose revenue deviates from trend and season, with contributing regions, categories and customers."""
    data = SalesData(spark, data_dir)
    return explain_anomalies(data.orders, data.customers, data.products)
