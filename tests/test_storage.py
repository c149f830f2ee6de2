"""Tests for batch tables, upsert tables and the scratch directory."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, isnotnull

from tallyhouse.operators.lookup import BROADCAST_LIMIT_CONF, build_key_lookup
from tallyhouse.schemas import COUNT, TEXT, make_schema
from tallyhouse.session import defaults
from tallyhouse.sources.batch_tables import COMPACT_AFTER, BatchTable, UpsertTable
from tallyhouse.sources.filesystem import exists
from tallyhouse.sources.scratch import new_scratch_path, stage, workspace
from tests.compare import assert_same_rows, get_physical_plan, count_shuffled_rows
from tests.datasets import create_dataframe
from tests.stops import stopped_before_commit_of

KEY_VALUE_SCHEMA = make_schema(key=TEXT, value=COUNT)


def test_writes_are_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert_same_rows(table.read(), [])
    for batch_id, value in [(1, 1), (1, 99), (2, 2)]:
        table.add(batch_id, create_dataframe(spark, [("a", value)], KEY_VALUE_SCHEMA))
    table.replace(10, create_dataframe(spark, [("b", 3)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(before=10), [("a", 1), ("a", 2)])
    assert_same_rows(table.read(), [("b", 3)])


def test_uncommitted_batch_is_invisible_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "log"), KEY_VALUE_SCHEMA)
    with stopped_before_commit_of("log"):
        table.add(0, create_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [])
    table.add_next(create_dataframe(spark, [("a", 2)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("a", 2)])


def test_upserts_replace_all_rows_for_key_before_and_after_compaction(
    spark, tmp_path, either_size
):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", compact_after=2)
    expected = [("a", 0), ("a", 0), ("b", 0), (None, 0), ("z", 0), ("z", 0)]
    table.replace(0, create_dataframe(spark, expected, KEY_VALUE_SCHEMA))
    for batch_id, keys in enumerate([["a"], [None, "c", "c"], ["a", "b"], ["c"]], 1):
        rows = [(key, batch_id) for key in keys]
        table.add(batch_id, create_dataframe(spark, rows, KEY_VALUE_SCHEMA))
        expected = [row for row in expected if row[0] not in keys] + rows
        assert_same_rows(table.read(), expected)
    assert table.batches.current() == [3, 4]
    key_lookup = build_key_lookup(
        create_dataframe(spark, [("a", 0), (None, 0)], KEY_VALUE_SCHEMA), "key"
    )
    assert_same_rows(table.read(before=3, only=key_lookup), [("a", 1), (None, 2)])


def test_alternating_writers_compact_table_and_supersede_old_batches(spark, tmp_path):
    writers = [
        BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, compact_after=2)
        for _ in range(2)
    ]
    superseded_counts = []
    for value in range(5):
        writers[value % 2].add_next(
            create_dataframe(spark, [("a", value)], KEY_VALUE_SCHEMA)
        )
        superseded_counts.append(len(writers[0].batches.superseded()))
    assert superseded_counts == [0, 0, 0, 0, 3]
    assert_same_rows(writers[1].read(), [("a", value) for value in range(5)])


@pytest.fixture
def large_table(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", rows_per_bucket=2000
    )
    table.replace(
        0,
        spark.range(50_000).select(
            col("id").cast("string").alias("key"), col("id").alias("value")
        ),
    )
    return table


def test_small_batches_do_not_rewrite_base_snapshot(spark, large_table):
    for batch_id in range(1, 41):
        large_table.add(
            batch_id,
            spark.sql(f"SELECT '{batch_id % 30}' AS key, {-batch_id} AS value"),
        )
    assert (
        large_table.batches.current()[0] == 0
        and len(large_table.batches.current()) <= COMPACT_AFTER + 1
    )
    assert_same_rows(
        large_table.read().filter("value < 30"),
        [(str(batch_id % 30), -batch_id) for batch_id in range(11, 41)],
    )


def test_key_lookup_prunes_buckets_and_pushes_down_filters(
    spark, large_table, nothing_is_small
):
    large_table.add(1, create_dataframe(spark, [("7", -1)], KEY_VALUE_SCHEMA))
    key_lookup = build_key_lookup(
        create_dataframe(spark, [("7", 0), ("8", 0), ("absent", 0)], KEY_VALUE_SCHEMA),
        "key",
    )
    result = large_table.read(only=key_lookup, where=isnotnull("value"))
    assert len(result.inputFiles()) <= 4 and len(large_table.read().inputFiles()) > 30
    assert "IsNotNull(value)" in get_physical_plan(
        result
    ) and "PushedFilters: []" not in get_physical_plan(result)
    assert_same_rows(result, [("7", -1), ("8", 8)])


def test_unchanged_rows_are_not_shuffled_when_changed_keys_exceed_broadcast_limit(
    spark, large_table
):
    large_table.add(
        1,
        create_dataframe(
            spark, [(str(i), -1) for i in range(0, 50_000, 50)], KEY_VALUE_SCHEMA
        ),
    )
    with defaults(spark, {BROADCAST_LIMIT_CONF: "10000"}):
        result = large_table.read()
    assert count_shuffled_rows(result) < 10_000
    assert_same_rows(result, [(str(i), i if i % 50 else -1) for i in range(50_000)])


def test_workspace_is_deleted_on_exit_but_retained_output_is_readable(spark):
    with workspace(spark, "numbers") as scratch:
        retained_df = scratch.keep(scratch.stage(spark.range(3), "passing"), "lasting")
        assert exists(spark, scratch.folder)
    assert not exists(spark, scratch.folder) and retained_df.count() == 3


def test_stage_writes_to_shared_checkpoint_dir(spark):
    files = stage(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "numbers")
