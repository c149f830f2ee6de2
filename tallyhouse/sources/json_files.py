"""Read and write JSON Lines tables. Null fields are always written explicitly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json

from tallyhouse.schemas import TEXT, make_schema
from tallyhouse.sources.compression import GZIP_OPTIONS


def as_json_records(rows: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in the ``record`` column."""
    return rows.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")
    )


def write_json_records(
    rows: DataFrame, path: str, mode: str = "overwrite", compressed: bool = False
) -> None:
    """Write a folder of JSON Lines files, gzipped if ``compressed``."""
    as_json_records(rows).write.mode(mode).options(
        **(GZIP_OPTIONS if compressed else {})
    ).text(path)


def read_json_records(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read each raw JSON line as ``record`` and extract its ``key`` field as the string column ``row_key``."""
    row_key = from_json("value", make_schema(**{key: TEXT}))[key]
    return spark.read.text(path, lineSep="\n").select(
        row_key.alias("row_key"), col("value").alias("record")
    )
