"""Consolidate the order export, its change feed, shop files and web orders into one clean table."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, nvl2, sha2
from pyspark.sql.types import StructType

from tallyhouse.changes.upserts import apply_changes, latest_changes
from tallyhouse.cleaning.fields import sentinels_to_null
from tallyhouse.cleaning.orders import clean_orders
from tallyhouse.intake.order_files import LOADABLE, validate_files, parse_order_records
from tallyhouse.operators.ordering import first_per_group
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans import layout
from tallyhouse.quality.defects import is_missing_both_ids
from tallyhouse.schemas import CLEAN_ORDERS, COUNT, TEXT, make_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.scratch import workspace

log = logging.getLogger(__name__)

SOURCES = ("export", "feed", "shop", "web")
CONSOLIDATED_ORDERS = StructType(
    [
        *make_schema(source=TEXT),
        *CLEAN_ORDERS,
        *make_schema(update_id=COUNT, file_id=COUNT),
    ]
)


class SourceCounts(NamedTuple):
    rows_before: int = 0
    rows_after: int = 0


def consolidate_orders(
    raw_orders: DataFrame,
    updates: DataFrame,
    files: DataFrame,
    web_orders: DataFrame,
    clean_dir: str,
    compressed: bool = False,
) -> dict[str, SourceCounts]:
    """Overwrite the clean orders in ``clean_dir`` for the reporting job, and write the list of rejected files there.

    The latest update for an order replaces its export rows, but never shop or web rows. Resent files are deduplicated
    by content hash. All remaining rows are cleaned as one table, so the medians span every source. If ``compressed``
    is set, the table is written as gzipped files, which the reporting job can also read.
    """
    spark = raw_orders.sparkSession
    path = f"{clean_dir}/{layout.CLEAN_ORDERS}"
    with workspace(spark, "consolidation") as scratch:
        hashed_files = (
            validate_files(files)
            .withColumn("digest", sha2("csv_text", 256))
            .drop("csv_text")
        )
        staging_actions = [
            lambda: scratch.stage(
                latest_changes(sentinels_to_null(updates, ["order_id"])),
                "latest-changes",
            ),
            lambda: scratch.stage(hashed_files, "checked-files"),
        ]
        latest_updates, validated_files = run_concurrently(spark, staging_actions)
        all_orders = union_all(
            [
                _get_current_orders(raw_orders, latest_updates),
                _extract_shop_orders(validated_files),
                web_orders.withColumn("source", lit("web")),
            ]
        )
        all_orders = scratch.stage(all_orders, "gathered-orders")
        rejected_files = validated_files.filter(col("outcome") != LOADABLE).select(
            "file_id", "file_name", "outcome"
        )
        actions = [
            all_orders.groupBy("source")
            .agg(count("*"), count_if(~is_missing_both_ids()))
            .collect,
            lambda: write_csv(
                clean_orders(all_orders).to(CONSOLIDATED_ORDERS),
                path,
                compressed=compressed,
            ),
            lambda: write_csv(rejected_files, f"{clean_dir}/{layout.REJECTED_FILES}"),
        ]
        collected_counts = {
            source: SourceCounts(*row_counts)
            for source, *row_counts in run_concurrently(spark, actions)[0]
        }
    counts = dict.fromkeys(SOURCES, SourceCounts()) | collected_counts
    log.info(
        "Consolidated %s. Rejected files are listed in %s/%s",
        counts,
        clean_dir,
        layout.REJECTED_FILES,
    )
    return counts


def _get_current_orders(raw_orders: DataFrame, latest_updates: DataFrame) -> DataFrame:
    exported_orders = sentinels_to_null(raw_orders, ["order_id"]).withColumn(
        "update_id", lit(None).cast(COUNT)
    )
    return apply_changes(exported_orders, latest_updates).withColumn(
        "source", nvl2("update_id", lit("feed"), lit("export"))
    )


def _extract_shop_orders(validated_files: DataFrame) -> DataFrame:
    unique_files = first_per_group(
        validated_files.filter(col("outcome") == LOADABLE), ["digest"], [col("file_id")]
    )
    return (
        parse_order_records(unique_files)
        .drop("record_no")
        .withColumn("source", lit("shop"))
    )
