"""Table exports for consumers outside the cluster."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.operators.reshape import union_with_label
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.json_files import read_json_records, write_json_records

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240101


def export_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each table as CSV, overwriting ``<output_dir>/<name>``."""
    run_concurrently(
        spark,
        [partial(write_csv, df, f"{output_dir}/{name}") for name, df in tables.items()],
    )


def export_json(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    compressed: bool = False,
) -> DataFrame:
    """Write each table as JSON Lines, overwriting ``<output_dir>/<name>``. Return the lines keyed by the first column."""
    write = partial(write_json_records, compressed=compressed)
    run_concurrently(
        spark,
        [partial(write, df, f"{output_dir}/{name}") for name, df in tables.items()],
    )
    exported = {
        name: read_json_records(spark, f"{output_dir}/{name}", df.columns[0])
        for name, df in tables.items()
    }
    return union_with_label("dataset", exported)


def sample_customers(
    orders: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return all orders for a deterministic sample of customers, based only on a hash of the id and the seed."""
    normalized_hash = xxhash64(lit(seed), "customer_id") / 2.0**64 + 0.5
    return orders.filter(col("customer_id").isNotNull() & (normalized_hash < fraction))
