"""Identity resolution: group the customer IDs that belong to one person using shared email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, lit

from tallyhouse.cleaning.customers import clean_records
from tallyhouse.customers.churn import summarize_buyers
from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import Lookup
from tallyhouse.sources.scratch import stage


def build_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Return every ID with its group's smallest ID (``group_id``) and size. Unlinked IDs form singleton groups."""
    customer_ids = (
        clean_records(raw_customers).select("customer_id").dropna().distinct()
    )
    linked_ids = with_group_sizes(find_linked_ids(raw_customers))
    return customer_ids.join(linked_ids, "customer_id", "left").withColumns(
        {
            "group_id": coalesce("group_id", "customer_id"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def find_linked_ids(raw_customers: DataFrame) -> DataFrame:
    """Return the IDs linked transitively by shared valid emails in any of their records, with their ``group_id``.

    Each ID is linked only to the smallest ID for each of its emails. This yields the same connected components as
    linking all pairs, while the edge count stays linear in the number of customers sharing an email.
    """
    records = (
        clean_records(raw_customers)
        .filter("is_valid_email")
        .select("customer_id", "email")
        .dropna()
    )
    id_bounds = records.groupBy("email").agg(
        F.min("customer_id").alias("first_id"), F.max("customer_id").alias("last_id")
    )
    shared_emails = stage(
        id_bounds.filter(col("first_id") != col("last_id")).drop("last_id"),
        "shared-emails",
    )
    return assign_group_ids(
        Lookup(shared_emails, "email")
        .attach(records, "inner")
        .select("customer_id", "first_id")
    )


def assign_group_ids(edges: DataFrame) -> DataFrame:
    """Return each linked ``customer_id`` with the smallest ID in its connected component as ``group_id``."""
    child_nodes = connected_components(edges)
    root_nodes = (
        child_nodes.select("root").distinct().select(col("root").alias("node"), "root")
    )
    return child_nodes.unionByName(root_nodes).toDF("customer_id", "group_id")


def with_group_sizes(members: DataFrame) -> DataFrame:
    """Add ``group_size`` to each group member."""
    return Lookup(
        members.groupBy("group_id").agg(count("*").alias("group_size")), "group_id"
    ).attach(members)


def aggregate_spend_by_group(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate completed orders, spend and churn per group.

    ``churned`` is true if all of the group's buyers have churned, and null if the group has no buyers.
    """
    return (
        members.join(summarize_buyers(orders), "customer_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            sum_or_zero("num_orders").alias("num_orders"),
            sum_or_zero("total_spend").alias("total_spend"),
            count_if("churned").alias("num_churned_ids"),
            bool_and("churned").alias("churned"),
        )
    )
