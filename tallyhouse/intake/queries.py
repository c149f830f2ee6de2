"""Ingestion queries that run on the order files in a directory of sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.dataset import SalesData
from tallyhouse.intake.loader import OrderFileLoader
from tallyhouse.intake.order_files import AUDIT_COLUMNS, validate_files, scan_files
from tallyhouse.sources.replay import split_into_batches
from tallyhouse.sources.scratch import new_scratch_path


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order file as loadable, missing, malformed, empty, header-only or lacking a required column."""
    return validate_files(SalesData(spark, data_dir).order_files).select(*AUDIT_COLUMNS)


def csv_scan_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all loadable files into one raw order table, regardless of each file's column order."""
    return scan_files(
        SalesData(spark, data_dir).order_files, new_scratch_path(spark, "file-audit")
    )


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files in several batches, skipping resent files, and return the ledger."""
    loader = OrderFileLoader(spark, new_scratch_path(spark, "loaded-orders"))
    for batch in split_into_batches(
        SalesData(spark, data_dir).order_files, col("file_id")
    ):
        loader.load(batch)
    return loader.ledger().drop("outcome", "digest")
