"""Read and write tables stored as folders of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.reshape import create_empty_df


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet data from ``paths``, or return an empty DataFrame if no paths are given."""
    return (
        spark.read.schema(schema).options(**options).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def store_parquet(
    rows: DataFrame, path: str, mode: str = "errorifexists", **options: str
) -> DataFrame:
    """Write ``rows`` to ``path`` in the given save mode and return the stored table."""
    rows.write.mode(mode).options(**options).parquet(path)
    return read_parquet(rows.sparkSession, [path], rows.schema)
