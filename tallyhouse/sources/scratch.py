"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared ``spark.checkpoint.dir`` folder, in a per-application subfolder that is deleted
when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import defaults
from tallyhouse.sources.filesystem import make_temporary_folder, passing_folder
from tallyhouse.sources.parquet_files import store_parquet

# Without this, Spark keeps a finished job's shuffle files until the next garbage collection.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_app_scratch_folders: dict[str, str] = {}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{_get_app_scratch_folder(spark)}/{_make_unique_name(purpose)}"


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and read it back, truncating the lineage."""
    return store_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


class Workspace:
    """Staging area for a multi-step job's intermediate tables. Each step cleans up its shuffle files on completion."""

    def __init__(self, folder: str):
        self.folder = folder

    def path(self, purpose: str) -> str:
        """Return a unique path that is deleted with the workspace."""
        return f"{self.folder}/{_make_unique_name(purpose)}"

    def stage(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize an intermediate table that is deleted with the workspace. See :func:`stage`."""
        with defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
            return store_parquet(rows, self.path(purpose))

    def keep(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize the job's result so that it outlives the workspace. See :func:`stage`."""
        with defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
            return stage(rows, purpose)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Create a :class:`Workspace` that is deleted when the context exits."""
    with passing_folder(
        spark, _get_app_scratch_folder(spark), _make_unique_name(purpose)
    ) as folder:
        yield Workspace(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _make_unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex}"


def _get_app_scratch_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _app_scratch_folders:
        _app_scratch_folders[scratch_root] = make_temporary_folder(
            spark, scratch_root, _make_unique_name("tallyhouse")
        )
    return _app_scratch_folders[scratch_root]


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"
