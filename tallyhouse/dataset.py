"""Lazy access to a directory of raw sales tables and the cleaned tables and reports derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.cleaning.customers import clean_customers
from tallyhouse.cleaning.fields import sentinels_to_null
from tallyhouse.cleaning.medians import Medians, fill_amounts, compute_medians
from tallyhouse.cleaning.orders import typed_orders
from tallyhouse.operators.costly import ensure_min_partitions
from tallyhouse.reports.standard import build_reports
from tallyhouse.reports.totals import sales_totals
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage


class SalesData:
    """Sales tables at ``<folder>/<name>.parquet``, each a file or directory. Only accessed tables need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def raw_orders(self) -> DataFrame:
        """The raw order export."""
        return self._read("orders_raw", schemas.RAW_ORDERS)

    @cached_property
    def web_orders(self) -> DataFrame:
        """The raw order export from the web shop."""
        return self._read("web_orders", schemas.RAW_ORDERS)

    @cached_property
    def raw_customers(self) -> DataFrame:
        """The raw customer export."""
        return self._read("customers_raw", schemas.RAW_CUSTOMERS)

    @cached_property
    def raw_products(self) -> DataFrame:
        """The raw product catalogue."""
        return self._read("products", schemas.PRODUCTS)

    @cached_property
    def order_updates(self) -> DataFrame:
        """The archive of the order system's change feed."""
        return self._read("order_updates", schemas.ORDER_UPDATES)

    @cached_property
    def customer_updates(self) -> DataFrame:
        """The archive of the customer system's change feed."""
        return self._read("customer_updates", schemas.CUSTOMER_UPDATES)

    @cached_property
    def order_files(self) -> DataFrame:
        """The CSV files submitted by shops, one file per row."""
        return ensure_min_partitions(self._read("order_files", schemas.ORDER_FILES))

    @cached_property
    def report_requests(self) -> DataFrame:
        """The report views requested by dashboard users."""
        return self._read("report_requests", schemas.REPORT_REQUESTS)

    @cached_property
    def customers(self) -> DataFrame:
        """The cleaned customers, one row per customer."""
        return clean_customers(self.raw_customers)

    @cached_property
    def products(self) -> DataFrame:
        """The catalogue with missing-value sentinels set to null. Otherwise unchanged, including duplicates."""
        return sentinels_to_null(self.raw_products)

    @cached_property
    def typed_orders(self) -> DataFrame:
        """The cleaned orders before amount imputation. Use this to save a scan when amounts are not needed."""
        return typed_orders(self.raw_orders)

    @cached_property
    def medians(self) -> Medians:
        """The medians used to impute missing amounts. The first access scans the orders."""
        return compute_medians(self.typed_orders)

    @cached_property
    def orders(self) -> DataFrame:
        """The cleaned orders with missing amounts imputed."""
        return fill_amounts(self.typed_orders, self.medians)

    @cached_property
    def reports(self) -> dict[str, DataFrame]:
        """The four reports, keyed by name. They share one scan of the cleaned orders and one of the customers."""
        scans = [
            lambda: sales_totals(self.orders, self.products),
            lambda: stage(
                self.customers.select("customer_id", "name", "region"),
                "customer-details",
            ),
        ]
        return build_reports(*run_concurrently(self.spark, scans), self.products)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
