"""Reporting job: read the clean tables and the catalogue and write the four reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tallyhouse import schemas
from tallyhouse.cleaning.fields import sentinels_to_null
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans import layout
from tallyhouse.plans.cleaning_job import read_clean_tables
from tallyhouse.quality.joins import audit_joins
from tallyhouse.reports.churn_rule import churn_cutoff
from tallyhouse.reports.standard import build_reports
from tallyhouse.reports.totals import sales_totals
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.report_store import ReportStore
from tallyhouse.sources.scratch import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportingAudit:
    """Join metrics for a reporting run, and the dates (YYYY-MM-DD) used to determine churn."""

    num_orders: int
    rows_after_customers: int
    rows_after_products: int
    no_customer: int
    no_product: int
    latest_order_date: str | None
    cutoff_date: str | None


def run_reporting(
    spark: SparkSession, clean_dir: str, catalogue_dir: str, report_dir: str
) -> ReportingAudit:
    """Overwrite the four reports in ``report_dir``. The reports and the audit share a single scan of the orders.

    Nothing is written if an input is missing, empty, header-only or lacks a column.
    """
    customers, orders = read_clean_tables(spark, clean_dir)
    products = sentinels_to_null(
        read_csv(spark, f"{catalogue_dir}/{layout.RAW_PRODUCTS}", schemas.PRODUCTS)
    )

    totals = sales_totals(orders, products)
    cutoff = churn_cutoff(totals.by_customer, "last_order_date")
    totals_by_key = union_with_label(
        "side", {"customer": totals.by_customer, "product": totals.by_product}
    )
    with cached(customers.select("customer_id", "name", "region")) as customer_details:
        actions = [
            audit_joins(totals_by_key, customer_details, products).first,
            cutoff.select([col(name).cast("string") for name in cutoff.columns]).first,
            lambda: ReportStore(spark, report_dir).save(
                build_reports(totals, customer_details, products)
            ),
        ]
        join_metrics, churn_dates, _ = run_concurrently(spark, actions)
    audit = ReportingAudit(**join_metrics.asDict(), **churn_dates.asDict())
    log.info("Stored the reports in %s: %s", report_dir, audit)
    return audit
