"""Clean an export with duplicate and conflicting records into one typed row per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_date

from tallyhouse.cleaning.fields import sentinels_to_null, strip_text
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.emails import is_valid_email
from tallyhouse.functions.text import normalize_for_comparison
from tallyhouse.operators.ordering import first_per_group
from tallyhouse.schemas import CLEAN_CUSTOMERS

UNKNOWN_REGION = "Unknown"

# Normalized email or region values that indicate a missing value in the source system.
BLANK_VALUES = ("", "nan")

# Columns that break ties between records with the same signup date, in priority order.
TIE_BREAKERS = ("name", "email", "region")


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Clean and deduplicate by customer ID, keeping the latest signup. All null IDs count as one customer."""
    return keep_latest_signup(
        clean_records(raw_customers).select(*CLEAN_CUSTOMERS.names)
    )


def clean_records(raw_customers: DataFrame) -> DataFrame:
    """Clean customer fields without dropping rows. Extra columns pass through. Supports streaming DataFrames."""
    return (
        raw_customers.transform(sentinels_to_null)
        .transform(strip_text, ["name", "region"])
        .transform(sentinels_to_null, ["name"], [""])
        .transform(normalize_emails)
        .withColumn("signup_date", parse_date(col("signup_date")))
        .transform(flag_valid_emails)
        .transform(fill_missing_region)
    )


def normalize_emails(records: DataFrame) -> DataFrame:
    """Lowercase and trim ``email``, and replace blank values with null."""
    return sentinels_to_null(
        records.withColumn("email", normalize_for_comparison(col("email"))),
        ["email"],
        BLANK_VALUES,
    )


def flag_valid_emails(records: DataFrame) -> DataFrame:
    """Add ``is_valid_email``. Customers with an invalid address are flagged, not dropped."""
    return records.withColumn("is_valid_email", is_valid_email(col("email")))


def fill_missing_region(records: DataFrame, fill: str = UNKNOWN_REGION) -> DataFrame:
    """Replace missing regions with ``fill``, and flag the affected rows in ``region_filled``."""
    region = col("region")
    return sentinels_to_null(records, ["region"], BLANK_VALUES).withColumns(
        {"region": coalesce(region, lit(fill)), "region_filled": region.isNull()}
    )


def keep_latest_signup(records: DataFrame, *extra_tie_breakers: str) -> DataFrame:
    """Return the full record with the latest signup date for each customer. Null dates sort last."""
    return first_per_group(
        records, ["customer_id"], signup_sort_keys(*extra_tie_breakers)
    )


def signup_sort_keys(*extra_tie_breakers: str) -> list[Column]:
    """Return ascending sort keys for deduplication: latest signup first, then the tie-breakers, with nulls last."""
    sort_columns = [
        -unix_date("signup_date"),
        *map(col, TIE_BREAKERS + extra_tie_breakers),
    ]
    return [key for column in sort_columns for key in (column.isNull(), column)]
