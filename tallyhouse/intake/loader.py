"""Incrementally append new order files to a stored table, loading each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, when
from pyspark.sql.types import StructType

from tallyhouse.cleaning.orders import is_identified
from tallyhouse.intake.order_files import LOADABLE, validate_files, parse_order_records
from tallyhouse.operators.costly import filter_without_pushdown
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.reshape import union_all
from tallyhouse.schemas import COUNT, RAW_ORDERS, TEXT, make_schema
from tallyhouse.sources.batch_tables import BatchLog
from tallyhouse.sources.parquet_files import read_parquet, store_parquet
from tallyhouse.sources.scratch import stage

ORDERS_SCHEMA = StructType(
    make_schema(file_id=COUNT, record_no=COUNT).fields + RAW_ORDERS.fields
)
LEDGER_SCHEMA = make_schema(
    file_id=COUNT,
    action=TEXT,
    first_file_id=COUNT,
    rows_loaded=COUNT,
    rows_dropped=COUNT,
    outcome=TEXT,
    digest=TEXT,
)


class OrderFileLoader:
    """Incremental order loader that keeps a ledger of processed files. Files must arrive in ``file_id`` order.

    Each run commits its orders and ledger rows atomically, so an interrupted run can safely be retried.
    Resent files are detected by the SHA-256 digest of their content; the ledger does not store the content itself.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self._runs = BatchLog(spark, state_dir)

    def orders(self) -> DataFrame:
        """Return the raw orders from all loaded files, excluding rows that lack both IDs."""
        return self._read("orders", ORDERS_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return each file's action (loaded, rejected or resent) and its loaded and dropped row counts."""
        return self._read("ledger", LEDGER_SCHEMA)

    def load(self, files: DataFrame) -> None:
        """Process the ``files`` that are not yet in the ledger."""
        ledger = self.ledger()
        processed_ids = ledger.select("file_id").join(files, "file_id", "left_semi")
        validated_files = validate_files(
            Lookup(processed_ids, "file_id").not_matching(files)
        )
        digest = when(col("outcome") == LOADABLE, sha2("csv_text", 256))
        new_files = stage(
            validated_files.withColumn("digest", digest).drop("csv_text"),
            "checked-files",
        )
        classified_files = _assign_file_actions(new_files, ledger)
        self._runs.commit(
            self._runs.next_number(),
            lambda run_dir: _write_run(classified_files, run_dir),
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet(
            self.spark,
            [f"{self._runs.folder(run)}/{name}" for run in self._runs.current()],
            schema,
        )


def _assign_file_actions(new_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each new file's ``action`` and, for resent files, the ``first_file_id`` with the same content."""
    new_digests = new_files.dropna(subset="digest").select(
        "digest", "file_id", col("file_id").alias("new_file_id")
    )
    originals = ledger.filter(col("action") == "loaded").join(
        new_digests.select("digest").distinct(), "digest"
    )
    duplicate_digests = (
        union_all([new_digests, originals.select("digest", "file_id")])
        .groupBy("digest")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.max("new_file_id").alias("last_new_file_id"),
        )
        .filter(col("first_file_id") < col("last_new_file_id"))
        .select("digest", "first_file_id")
    )
    is_resent = col("first_file_id") < col("file_id")
    action = (
        when(col("outcome") != LOADABLE, "rejected")
        .when(is_resent, "resent")
        .otherwise("loaded")
    )
    return (
        Lookup(stage(duplicate_digests, "repeated-texts"), "digest")
        .attach(new_files)
        .withColumns(
            {"action": action, "first_file_id": when(is_resent, col("first_file_id"))}
        )
    )


def _write_run(classified_files: DataFrame, run_dir: str) -> None:
    is_loaded = col("action") == "loaded"
    orders_with_id = filter_without_pushdown(
        parse_order_records(classified_files.filter(is_loaded)), is_identified()
    )
    orders = store_parquet(orders_with_id, f"{run_dir}/orders", "overwrite")
    ledger = (
        classified_files.join(
            orders.groupBy("file_id").agg(count("*").alias("rows_loaded")),
            "file_id",
            "left",
        )
        .fillna({"rows_loaded": 0})
        .withColumn(
            "rows_dropped",
            when(is_loaded, col("num_rows") - col("rows_loaded")).otherwise(0),
        )
    )
    ledger.select(*LEDGER_SCHEMA.names).write.mode("overwrite").parquet(
        f"{run_dir}/ledger"
    )
