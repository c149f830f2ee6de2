"""Resumable pipeline that runs the cleaning and reporting jobs."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans import layout
from tallyhouse.plans.cleaning_job import read_clean_tables, run_cleaning
from tallyhouse.plans.reporting_job import run_reporting
from tallyhouse.schemas import REPORTS
from tallyhouse.sources.filesystem import exists, list_files, read_head, write_marker
from tallyhouse.sources.report_store import ReportStore

log = logging.getLogger(__name__)

_MONEY_COLUMNS = ("amount", "total_spend", "total_revenue")


class FullRefresh:
    """Two-stage pipeline from ``<root>/raw`` through ``<root>/clean`` to ``<root>/reports``.

    A completed stage writes a marker with a fingerprint of its input and output files. The stage is skipped while the
    fingerprint matches, so a new export, a partially written table or a missing file triggers a rerun.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw_dir = f"{root}/{layout.RAW_FOLDER}"
        self.clean_dir = f"{root}/{layout.CLEAN_FOLDER}"
        self.reports = ReportStore(spark, f"{root}/{layout.REPORT_FOLDER}")
        self._progress_dir = f"{root}/{layout.PROGRESS_FOLDER}"
        self._clean_tables = [
            f"{self.clean_dir}/{name}"
            for name in (layout.CLEAN_CUSTOMERS, layout.CLEAN_ORDERS)
        ]

    def run(self, rebuild: bool = False) -> dict[str, bool]:
        """Refresh all six tables, from scratch if ``rebuild`` is set. Return whether each stage ran."""
        return {"cleaning": self.clean(rebuild), "reporting": self._report(rebuild)}

    def clean(self, rebuild: bool = False) -> bool:
        """Run only the cleaning stage, if it is stale or ``rebuild`` is set. Return whether it ran."""
        job = partial(run_cleaning, self.spark, self.raw_dir, self.clean_dir)
        inputs = [
            f"{self.raw_dir}/{name}"
            for name in (layout.RAW_CUSTOMERS, layout.RAW_ORDERS)
        ]
        return self._run_stage(
            "cleaning", job, inputs, lambda: self._clean_tables, rebuild
        )

    def inventory(self) -> DataFrame:
        """Return the row count, column count and monetary total of each of the six output tables, to validate a run."""
        customers, orders = read_clean_tables(
            self.spark, self.clean_dir, allow_empty=True
        )
        tables = {
            layout.CLEAN_CUSTOMERS: customers,
            layout.CLEAN_ORDERS: orders,
            **self.reports.load_all(),
        }
        return union_with_label(
            "table_name",
            {name: _compute_table_stats(df) for name, df in tables.items()},
        )

    def _report(self, rebuild: bool) -> bool:
        job = partial(
            run_reporting, self.spark, self.clean_dir, self.raw_dir, self.reports.folder
        )
        inputs = [*self._clean_tables, f"{self.raw_dir}/{layout.RAW_PRODUCTS}"]
        return self._run_stage(
            "reporting",
            job,
            inputs,
            lambda: [*map(self.reports.path, REPORTS)],
            rebuild,
        )

    def _run_stage(
        self,
        name: str,
        job: Callable[[], object],
        inputs: list[str],
        get_outputs: Callable[[], list[str]],
        rebuild: bool,
    ) -> bool:
        marker_path = f"{self._progress_dir}/{name}"
        input_fingerprint = self._fingerprint(inputs)
        fingerprint = input_fingerprint + self._fingerprint(get_outputs())
        if (
            not rebuild
            and exists(self.spark, marker_path)
            and read_head(self.spark, marker_path, len(fingerprint)) == fingerprint
        ):
            log.info("Skipping %s, which is up to date", name)
            return False
        job()
        write_marker(
            self.spark,
            marker_path,
            input_fingerprint + self._fingerprint(get_outputs()),
        )
        return True

    def _fingerprint(self, paths: Sequence[str]) -> bytes:
        file_metadata = [
            [
                (file.name, file.size, file.modified)
                for file in list_files(self.spark, path)
            ]
            for path in paths
        ]
        return hashlib.sha256(repr(file_metadata).encode()).hexdigest().encode()


def _compute_table_stats(df: DataFrame) -> DataFrame:
    money_totals = [
        sum_or_zero(name).alias("total_value")
        for name in _MONEY_COLUMNS
        if name in df.columns
    ]
    return df.agg(
        count("*").alias("num_rows"),
        lit(len(df.columns)).alias("num_columns"),
        *money_totals,
    )
