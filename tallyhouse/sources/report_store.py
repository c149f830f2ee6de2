"""Versioned storage for the four dashboard reports."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import REPORTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.batch_tables import BatchLog
from tallyhouse.sources.csv_files import EmptyInputError, read_csv, write_csv


class ReportError(LookupError):
    """A report cannot be served."""


class UnknownReportError(ReportError):
    """The report name is not recognized."""


class MissingReportError(ReportError):
    """The report has never been stored."""


class EmptyReportError(ReportError):
    """The stored report has no rows."""


class ReportStore:
    """A versioned report store. Each version is a folder with one CSV table per report.

    Versions are published atomically, so readers keep seeing the previous version if a run fails. The store serves the
    latest version unless it is pinned to a specific one.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = folder
        self.editions = BatchLog(spark, folder)
        self._edition = version

    def fixed(self) -> ReportStore:
        """Return a store pinned to the version currently being served."""
        return ReportStore(self.spark, self.folder, self._served())

    def path(self, name: str) -> str:
        """Return the path of the named report."""
        if name not in REPORTS:
            raise UnknownReportError(
                f"There is no report {name!r}; choose from {', '.join(REPORTS)}."
            )
        return f"{self.editions.folder(self._served())}/{name}"

    def save(self, reports: Mapping[str, DataFrame]) -> None:
        """Publish the given reports as a new version, preserving row order."""

        def write(folder: str) -> None:
            run_concurrently(
                self.spark,
                [
                    partial(write_csv, df, f"{folder}/{name}")
                    for name, df in reports.items()
                ],
            )

        self.editions.commit(self.editions.next_number(), write, first=0)

    def load(self, name: str, allow_empty: bool = False) -> DataFrame:
        """Load the named report with its schema, or raise a :class:`ReportError` if it is unavailable."""
        try:
            return read_csv(self.spark, self.path(name), REPORTS[name], allow_empty)
        except FileNotFoundError as error:
            raise MissingReportError(
                f"{name} is not in {self.folder}; run the reporting job first."
            ) from error
        except EmptyInputError as error:
            raise EmptyReportError(f"{name} has no rows.") from error

    def load_all(self, names: Collection[str] = tuple(REPORTS)) -> dict[str, DataFrame]:
        """Load reports from a single version, keyed by name. Empty reports are allowed."""
        snapshot = self.fixed()
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, [partial(snapshot.load, name, True) for name in names]
                ),
            )
        )

    def _served(self) -> int:
        return (
            self.editions.next_number() - 1 if self._edition is None else self._edition
        )
