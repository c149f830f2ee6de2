"""Detect duplicate customers, orders and email addresses. Exact duplicates are counted before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, unix_date, when

from tallyhouse.cleaning.customers import clean_records
from tallyhouse.functions.amounts import magnitude, sum_or_zero
from tallyhouse.functions.emails import email_domain
from tallyhouse.functions.status import COMPLETED, has_status
from tallyhouse.operators.lookup import Lookup
from tallyhouse.schemas import RAW_CUSTOMERS, RAW_ORDERS
from tallyhouse.sources.scratch import stage


def find_duplicate_customers(raw_customers: DataFrame) -> DataFrame:
    """Summarize how the records of each duplicated customer id differ.

    ``tied`` is true when conflicting records share the latest signup date.
    """
    versions = clean_records(raw_customers).groupBy(*RAW_CUSTOMERS.names).count()
    signup_day = unix_date("signup_date")
    details = struct("name", "email", "region").alias("details")
    # Take the min and max details among the versions with the latest signup date; they differ if there is a tie.
    min_latest_details = F.min(struct(signup_day.isNull(), -signup_day, details))[
        "details"
    ]
    max_latest_details = F.max(struct(signup_day, details))["details"]
    audit = versions.groupBy("customer_id").agg(
        F.sum("count").alias("num_records"),
        count("*").alias("num_versions"),
        count_distinct("email").alias("num_emails"),
        count_distinct("region").alias("num_regions"),
        F.min("signup_date").alias("first_signup"),
        F.max("signup_date").alias("kept_signup"),
        (min_latest_details != max_latest_details).alias("tied"),
    )
    return audit.filter(col("num_records") > 1)


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return each duplicated id in the cleaned orders, with the revenue in excess of its largest completed row.

    Duplicates are detected from the id column alone, so only the few matching rows are compared on all columns.
    """
    id_counts = orders.dropna(subset="order_id").groupBy("order_id").count()
    duplicate_ids = Lookup(
        stage(id_counts.filter(col("count") > 1).select("order_id"), "repeated-ids"),
        "order_id",
    )
    is_completed = has_status(COMPLETED)
    largest_sale = col("largest_sale")
    subtotals = (
        duplicate_ids.matching(orders)
        .groupBy(*RAW_ORDERS.names)
        .count()
        .groupBy("order_id", magnitude("amount"))
        .agg(
            F.sum("count").alias("num_rows"),
            count("*").alias("num_versions"),
            sum_or_zero("count", is_completed).alias("num_completed"),
            sum_or_zero(col("amount") * col("count"), is_completed).alias("revenue"),
            F.max(when(is_completed, col("amount"))).alias("largest_sale"),
        )
    )
    deduplicated_revenue = when(
        largest_sale == F.max(largest_sale).over(Window.partitionBy("order_id")),
        largest_sale,
    ).otherwise(0)
    return (
        subtotals.withColumn("excess_revenue", col("revenue") - deduplicated_revenue)
        .groupBy("order_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (
                    "num_rows",
                    "num_versions",
                    "num_completed",
                    "excess_revenue",
                )
            ]
        )
    )


def profile_email_domains(customers: DataFrame) -> DataFrame:
    """Count cleaned customers, valid emails, distinct addresses and customers sharing an address per email domain."""
    email = col("email")
    email_counts = customers.groupBy(email, "is_valid_email").count()
    return email_counts.groupBy(email_domain(email).alias("domain")).agg(
        F.sum("count").alias("num_customers"),
        sum_or_zero("count", col("is_valid_email")).alias("num_valid"),
        count(email).alias("num_addresses"),
        sum_or_zero("count", email.isNotNull() & (col("count") > 1)).alias(
            "num_shared"
        ),
    )
