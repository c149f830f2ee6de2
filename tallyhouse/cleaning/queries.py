"""Queries that run the full cleaning pipeline, or individual steps, on a directory of sales tables.

The individual steps show the effect of one rule on the raw rows, which helps when debugging unexpected output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from tallyhouse.cleaning import customers, fields, medians, orders
from tallyhouse.dataset import SalesData
from tallyhouse.functions.dates import parse_date
from tallyhouse.operators.ordering import add_row_numbers


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per customer: the latest signup, with its email validated and a missing region filled."""
    return SalesData(spark, data_dir).customers


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have an order or customer ID, with parsed dates, imputed amounts and normalized statuses."""
    return SalesData(spark, data_dir).orders


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean completed orders, which count as revenue."""
    return orders.completed(SalesData(spark, data_dir).orders)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean customers with row numbers for pagination, in customer ID order (their storage order)."""
    return add_row_numbers(
        SalesData(spark, data_dir).customers, [asc_nulls_last("customer_id")]
    )


def sentinels_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer records with missing-value sentinels replaced by null."""
    return fields.sentinels_to_null(SalesData(spark, data_dir).raw_customers)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with whitespace trimmed from name and region."""
    return fields.strip_text(sentinels_to_null(spark, data_dir), ["name", "region"])


def normalize_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with emails lowercased and trimmed."""
    return customers.normalize_emails(sentinels_to_null(spark, data_dir))


def flag_valid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with a flag for whether the normalized email has a valid format."""
    return customers.flag_valid_emails(normalize_emails(spark, data_dir))


def fill_missing_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records with missing regions set to "Unknown" and flagged as filled."""
    return customers.fill_missing_region(strip_text(spark, data_dir))


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by latest signup date, without trimming or normalizing their text fields."""
    records = sentinels_to_null(spark, data_dir)
    return customers.keep_latest_signup(
        records.withColumn("signup_date", parse_date(col("signup_date")))
    )


def drop_unidentified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders that have an order ID or a customer ID, with missing-value sentinels replaced by null."""
    return orders.drop_unidentified(
        fields.sentinels_to_null(SalesData(spark, data_dir).raw_orders)
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identified orders with amount and date parsed. Unparseable values become null."""
    return orders.coerce_types(drop_unidentified_orders(spark, data_dir))


def derive_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed orders with their reporting month."""
    return orders.derive_year_month(coerce_types(spark, data_dir))


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts with product medians where available, and record the source of each amount."""
    data = SalesData(spark, data_dir)
    return medians.fill_from_product_medians(data.typed_orders, data.medians)


def impute_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute amounts with product medians, falling back to the overall median, and record the source of each amount."""
    data = SalesData(spark, data_dir)
    return medians.fill_amounts_with_source(data.typed_orders, data.medians)
