"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.lookup import BROADCAST_LIMIT_CONF
from tallyhouse.operators.quantiles import VALUE_LIMIT_CONF
from tallyhouse.session import defaults, get_session
from tests.datasets import make_dirty_skewed_tables, write_tables

# Disable small-data optimizations so that every operator uses the same code path as on a large cluster.
NO_BROADCAST_CONFIG = {
    BROADCAST_LIMIT_CONF: "-1",
    VALUE_LIMIT_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Reduce per-job overhead in local mode, which dominates test runtime.
SMALL_JOB_TUNING_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so test in one with daylight saving and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", config | SMALL_JOB_TUNING_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_dirty_skewed_tables()
    )


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    with defaults(spark, NO_BROADCAST_CONFIG):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with defaults(spark, NO_BROADCAST_CONFIG if request.param == "large" else {}):
        yield
