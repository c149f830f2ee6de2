"""Cleaning job: read the raw customer and order CSV exports and write the two clean tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, struct

from tallyhouse import schemas
from tallyhouse.cleaning.orders import clean_orders
from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.operators.ordering import sort_by_key
from tallyhouse.plans import layout
from tallyhouse.quality import counters
from tallyhouse.quality.defects import profile_date_values
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.scratch import Workspace, workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableReport:
    """Cleaning metrics for one table."""

    counters: dict[str, int]
    nulls_before: dict[str, int]
    nulls_after: dict[str, int]


@dataclass(frozen=True)
class CleaningReport:
    """Metrics for a cleaning run. The unparseable date values are written alongside the clean tables."""

    customers: TableReport
    orders: TableReport
    unreadable_dates: int


@dataclass(frozen=True)
class _LoadedTable:
    rows: DataFrame
    counters: dict[str, int]
    missing: dict[str, int]


def run_cleaning(spark: SparkSession, raw_dir: str, clean_dir: str) -> CleaningReport:
    """Clean the two exports in ``raw_dir`` and overwrite the clean tables in ``clean_dir``.

    Nothing is written if an input is missing, empty, header-only or lacks a column. Each CSV is parsed once,
    and the report metrics are observed during the writes, with no extra scans.
    """
    raw_customers = read_csv(
        spark, f"{raw_dir}/{layout.RAW_CUSTOMERS}", schemas.RAW_CUSTOMERS
    )
    raw_orders = read_csv(spark, f"{raw_dir}/{layout.RAW_ORDERS}", schemas.RAW_ORDERS)
    with workspace(spark, "cleaning") as scratch:
        loads = [
            lambda: _load_raw_table(
                "customers", raw_customers, {"rows_before": count("*")}, scratch
            ),
            lambda: _load_raw_table(
                "orders", raw_orders, counters.order_counters(), scratch
            ),
        ]
        customers, orders = run_concurrently(spark, loads)
        writes = [
            lambda: _write_customers(
                customers, f"{clean_dir}/{layout.CLEAN_CUSTOMERS}"
            ),
            lambda: _write_orders(orders, f"{clean_dir}/{layout.CLEAN_ORDERS}"),
            lambda: _write_unparseable_dates(
                orders.rows, customers.rows, f"{clean_dir}/{layout.UNPARSEABLE_DATES}"
            ),
        ]
        report = CleaningReport(*run_concurrently(spark, writes))
    log.info("Cleaned customers: %s", report.customers)
    log.info("Cleaned orders: %s", report.orders)
    log.info(
        "%d unreadable dates are listed in %s/%s",
        report.unreadable_dates,
        clean_dir,
        layout.UNPARSEABLE_DATES,
    )
    return report


def read_clean_tables(
    spark: SparkSession, clean_dir: str, allow_empty: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the clean customers and clean orders from ``clean_dir``."""
    return (
        read_csv(
            spark,
            f"{clean_dir}/{layout.CLEAN_CUSTOMERS}",
            schemas.CLEAN_CUSTOMERS,
            allow_empty,
        ),
        read_csv(
            spark,
            f"{clean_dir}/{layout.CLEAN_ORDERS}",
            schemas.CLEAN_ORDERS,
            allow_empty,
        ),
    )


def _load_raw_table(
    name: str, raw_df: DataFrame, raw_counters: Mapping[str, Column], scratch: Workspace
) -> _LoadedTable:
    observed_df, observation = _observe_metrics(
        raw_df, counters=raw_counters, missing=counters.missing_counts(raw_df.columns)
    )
    loaded = _LoadedTable(
        scratch.stage(observed_df, name),
        observation.get["counters"].asDict(),
        observation.get["missing"].asDict(),
    )
    log.info(
        "Loaded %s: %d rows, %d columns",
        name,
        loaded.counters["rows_before"],
        len(raw_df.columns),
    )
    return loaded


def _write_customers(raw: _LoadedTable, path: str) -> TableReport:
    clean_df, observation = _observe_metrics(
        sort_by_key(counters.clean_customers_with_flags(raw.rows)),
        counters=counters.customer_counters(raw.counters["rows_before"]),
        nulls=counters.null_counts(raw.rows.columns),
    )
    write_csv(clean_df.select(*schemas.CLEAN_CUSTOMERS.names), path)
    return TableReport(
        observation.get["counters"].asDict(),
        raw.missing,
        observation.get["nulls"].asDict(),
    )


def _write_orders(raw: _LoadedTable, path: str) -> TableReport:
    clean_df, observation = _observe_metrics(
        clean_orders(raw.rows), nulls=counters.null_counts(raw.rows.columns)
    )
    write_csv(clean_df, path)
    return TableReport(raw.counters, raw.missing, observation.get["nulls"].asDict())


def _write_unparseable_dates(
    raw_orders: DataFrame, raw_customers: DataFrame, path: str
) -> int:
    unparseable_dates = profile_date_values(raw_orders, raw_customers).filter(
        col("parsed_date").isNull()
    )
    observation = Observation()
    write_csv(
        unparseable_dates.drop("layout", "parsed_date").observe(
            observation, sum_or_zero("num_rows").alias("rows")
        ),
        path,
    )
    return observation.get["rows"]


def _observe_metrics(
    df: DataFrame, **metric_groups: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    structs = [
        struct(*[expr.alias(name) for name, expr in metrics.items()]).alias(group)
        for group, metrics in metric_groups.items()
    ]
    return df.observe(observation, *structs), observation
