"""Spark session helpers and configuration tuned for sales data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance only, never results.
TUNING_CONFIG = {
    # Sales exports compress tenfold and cost far more to parse than to open, so split even small files into partitions.
    "spark.sql.files.openCostInBytes": "256k",
    # For the same reason, a shuffle of a few megabytes is still worth parallelizing across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep per-product medians and sketches in hash aggregation instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with :data:`TUNING_CONFIG` as defaults.

    If ``master`` is omitted, the one passed to ``spark-submit`` is used.
    """
    builder = (
        SparkSession.builder.appName("tallyhouse")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_config_defaults(spark, TUNING_CONFIG)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block, skipping keys already set on the session."""
    applied_keys = set_config_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def set_config_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply ``settings`` for the rest of the session, skipping keys already set, and return the applied keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
