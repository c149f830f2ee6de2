"""Load the three raw CSV exports into Parquet tables, regardless of which tools have appended to them."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl

from tallyhouse import schemas
from tallyhouse.cleaning.fields import sentinels_to_null
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans import layout
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import column_names, read_csv
from tallyhouse.sources.parquet_files import read_parquet, store_parquet
from tallyhouse.sources.scratch import workspace

log = logging.getLogger(__name__)

# Maps each export to its source file, target table and schema.
EXPORTS = {
    "orders": (layout.RAW_ORDERS, "orders_raw.parquet", schemas.RAW_ORDERS),
    "customers": (layout.RAW_CUSTOMERS, "customers_raw.parquet", schemas.RAW_CUSTOMERS),
    "products": (layout.RAW_PRODUCTS, "products.parquet", schemas.PRODUCTS),
}


class ExportSize(NamedTuple):
    num_rows: int
    num_columns: int


def load_exports(
    spark: SparkSession, raw_dir: str, data_dir: str
) -> dict[str, ExportSize]:
    """Overwrite the three raw tables in ``data_dir``, used by the named queries, with the CSV files in ``raw_dir``.

    Missing values become null and all other values are unchanged. Every file is fully parsed before any table is
    overwritten, so an unusable or malformed file leaves all tables intact.
    """
    exports = {
        name: read_csv(spark, f"{raw_dir}/{file}", schema)
        for name, (file, _, schema) in EXPORTS.items()
    }
    exports["products"] = exports["products"].withColumn(
        "unit_price", nanvl("unit_price", lit(None))
    )

    def write_table(name: str, df: DataFrame) -> ExportSize:
        file, table, _ = EXPORTS[name]
        stored = store_parquet(
            sentinels_to_null(df), f"{data_dir}/{table}", "overwrite"
        )
        size = ExportSize(stored.count(), len(column_names(spark, f"{raw_dir}/{file}")))
        log.info("Loaded %s: %d rows, %d columns", file, *size)
        return size

    with workspace(spark, "exports") as scratch:
        parsed = run_concurrently(
            spark, [partial(scratch.stage, df, name) for name, df in exports.items()]
        )
        return dict(
            zip(
                exports,
                run_concurrently(
                    spark,
                    [partial(write_table, *export) for export in zip(exports, parsed)],
                ),
            )
        )


def read_loaded_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three stored tables, with a ``dataset`` column identifying each row's source."""
    tables = {
        name: read_parquet(spark, [f"{data_dir}/{table}"], schema)
        for name, (_, table, schema) in EXPORTS.items()
    }
    return union_with_label("dataset", tables)
