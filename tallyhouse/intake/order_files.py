"""Validate order files and parse the loadable ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_position,
    col,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.cleaning.fields import sentinels_to_null
from tallyhouse.functions.csv_text import (
    quotes_are_closed,
    split_fields,
    split_records,
    unquote,
)
from tallyhouse.schemas import RAW_ORDERS
from tallyhouse.sources.parquet_files import store_parquet
from tallyhouse.sources.scratch import stage

log = logging.getLogger(__name__)

LOADABLE = "ok"
AUDIT_COLUMNS = ("file_id", "file_name", "outcome", "num_rows", "num_columns")


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``records`` (header first), ``outcome`` and, if loadable, row and column counts."""
    text = col("csv_text")
    header = col("header")
    num_records = size("records")
    max_fields = array_max(
        transform("records", lambda record: size(split_fields(record)))
    )
    missing_columns = array_except(lit(RAW_ORDERS.names), header)
    outcome = (
        when(text.isNull(), "missing")
        .when(~quotes_are_closed(text) | (max_fields > size(header)), "malformed")
        .when(num_records == 0, "empty")
        .when(num_records == 1, "header_only")
        .when(size(missing_columns) > 0, "bad_header")
        .otherwise(LOADABLE)
    )
    is_loadable = col("outcome") == LOADABLE
    return (
        files.withColumn("records", split_records(text))
        .withColumn("header", transform(split_fields(get("records", 0)), unquote))
        .withColumn("outcome", outcome)
        .withColumn("num_rows", when(is_loadable, num_records - 1).cast("long"))
        .withColumn("num_columns", when(is_loadable, size(header)))
    )


def parse_order_records(validated_files: DataFrame) -> DataFrame:
    """Parse loadable files into raw orders with ``file_id`` and ``record_no``. Columns are resolved by name."""
    positions = struct(
        *[
            (array_position("header", name) - 1).cast("int").alias(name)
            for name in RAW_ORDERS.names
        ]
    )
    records = (
        validated_files.filter(col("outcome") == LOADABLE)
        .select("file_id", "records", positions.alias("places"))
        .select("file_id", "places", posexplode("records").alias("record_no", "record"))
        .filter(col("record_no") > 0)
        .withColumn("fields", split_fields(col("record")))
    )
    values = [
        unquote(get("fields", col("places")[name])).alias(name)
        for name in RAW_ORDERS.names
    ]
    return sentinels_to_null(
        records.select("file_id", col("record_no").cast("long"), *values)
    )


def scan_files(files: DataFrame, audit_path: str) -> DataFrame:
    """Return raw orders from all loadable files and write each file's size or rejection reason to an audit table."""
    validated_files = stage(validate_files(files).drop("csv_text"), "checked-files")
    audit = store_parquet(
        validated_files.select(*AUDIT_COLUMNS), audit_path, "overwrite"
    )
    outcome_counts = dict(audit.groupBy("outcome").count().collect())
    log.info("Files by outcome: %s. Each is listed in %s", outcome_counts, audit_path)
    return parse_order_records(validated_files)
