"""Helpers for unioning DataFrames and unpivoting metrics to long format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_all`, with a leading column ``label_col`` that identifies each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def aggregate_metrics(
    df: DataFrame, aggregates: Mapping[str, Column], label_col: str, value_col: str
) -> DataFrame:
    """Evaluate the aggregates in one pass over ``df`` and return one (``label_col``, ``value_col``) row for each."""
    wide = df.agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    return wide.unpivot([], list(aggregates), label_col, value_col)
