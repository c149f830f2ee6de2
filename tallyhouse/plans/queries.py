"""Entry points that run the batch jobs end to end on a folder of sales tables.

Each writes to a scratch folder and returns the written output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dataset import SalesData
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans import layout
from tallyhouse.plans.cleaning_job import read_clean_tables, run_cleaning
from tallyhouse.plans.consolidation import CONSOLIDATED_ORDERS, consolidate_orders
from tallyhouse.plans.exports import export_csv, export_json, sample_customers
from tallyhouse.plans.full_refresh import FullRefresh
from tallyhouse.plans.repair_job import run_repair
from tallyhouse.plans.reporting_job import run_reporting
from tallyhouse.reports.standard import report_figures
from tallyhouse.schemas import CLEAN_ORDERS
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.parquet_files import store_parquet
from tallyhouse.sources.report_store import ReportStore
from tallyhouse.sources.scratch import new_scratch_path


def cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on CSV exports of the raw tables and return the two clean tables."""
    data = SalesData(spark, data_dir)
    raw_dir = new_scratch_path(spark, "raw")
    clean_dir = new_scratch_path(spark, "clean")
    export_csv(
        spark,
        {layout.RAW_CUSTOMERS: data.raw_customers, layout.RAW_ORDERS: data.raw_orders},
        raw_dir,
    )
    run_cleaning(spark, raw_dir, clean_dir)
    customers, orders = read_clean_tables(spark, clean_dir, allow_empty=True)
    return union_with_label("dataset", {"orders": orders, "customers": customers})


def reporting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job on CSV exports of the clean tables and return all metrics from the four reports."""
    data = SalesData(spark, data_dir)
    input_dir = new_scratch_path(spark, "clean")
    inputs = {
        layout.CLEAN_CUSTOMERS: data.customers,
        layout.CLEAN_ORDERS: data.orders,
        layout.RAW_PRODUCTS: data.raw_products,
    }
    export_csv(spark, inputs, input_dir)
    store = ReportStore(spark, new_scratch_path(spark, "reports"))
    run_reporting(spark, input_dir, input_dir, store.folder)
    return report_figures(store.load_all())


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh that stops after cleaning and resumes, then return the size and monetary total of all six tables."""
    data = SalesData(spark, data_dir)
    root = new_scratch_path(spark, "refresh")
    inputs = {
        layout.RAW_CUSTOMERS: data.raw_customers,
        layout.RAW_ORDERS: data.raw_orders,
        layout.RAW_PRODUCTS: data.raw_products,
    }
    export_csv(spark, inputs, f"{root}/{layout.RAW_FOLDER}")
    FullRefresh(spark, root).clean()
    resumed = FullRefresh(spark, root)
    resumed.run()
    return resumed.inventory()


def consolidated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the export, its change feed, shop files and web orders, and return the written clean orders."""
    data = SalesData(spark, data_dir)
    clean_dir = new_scratch_path(spark, "consolidated")
    sources = data.raw_orders, data.order_updates, data.order_files, data.web_orders
    consolidate_orders(*sources, clean_dir, compressed=True)
    return read_csv(
        spark,
        f"{clean_dir}/{layout.CLEAN_ORDERS}",
        CONSOLIDATED_ORDERS,
        allow_empty=True,
    )


def order_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the orders with invalid customer ids and product names corrected and exact duplicates removed."""
    data = SalesData(spark, data_dir)
    return run_repair(
        data.orders, data.customers, data.products, new_scratch_path(spark, "repair")
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the clean orders through a CSV export, preserving all values and types."""
    path = new_scratch_path(spark, "csv-export")
    write_csv(SalesData(spark, data_dir).orders, path)
    return read_csv(spark, path, CLEAN_ORDERS, allow_empty=True)


def json_records_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four reports as JSON records with explicit nulls, the format dashboards consume."""
    return export_json(
        spark,
        SalesData(spark, data_dir).reports,
        new_scratch_path(spark, "json-export"),
    )


def json_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the two clean tables and the four reports as gzipped JSON records with explicit nulls."""
    data = SalesData(spark, data_dir)
    tables = {
        "clean_customers": data.customers,
        "clean_orders": data.orders,
        **data.reports,
    }
    return export_json(
        spark, tables, new_scratch_path(spark, "json-export"), compressed=True
    )


def customer_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all clean orders for a deterministic 10% sample of customers, for inspection and testing."""
    return store_parquet(
        sample_customers(SalesData(spark, data_dir).orders),
        new_scratch_path(spark, "extract"),
    )
