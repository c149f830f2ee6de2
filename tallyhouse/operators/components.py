"""Connected components: group ids that are linked directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from tallyhouse.operators.lookup import HotKeys, Lookup
from tallyhouse.sources.scratch import Workspace, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node of its component.

    Root nodes have no output row. Each iteration sets every node's parent to its smallest neighbour, compresses the
    resulting paths and moves the other edges towards the roots, following Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components" (2019). The iteration count is logarithmic in the longest path, the edge
    count never grows, and no task holds a whole component or adjacency list in memory.
    """
    with workspace(edges.sparkSession, "components") as scratch:
        graph = scratch.stage(
            _canonicalize_edges(
                edges.toDF("node", "root").withColumn("moved", lit(True))
            ),
            "links",
        )
        while not graph.filter("moved").isEmpty():
            graph = scratch.stage(
                _canonicalize_edges(_compress_paths(graph, scratch)), "links"
            )
        return scratch.keep(graph.drop("moved"), "components")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger to its smaller endpoint, dropping duplicates and self-loops."""
    endpoints = [
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    ]
    return (
        edges.filter(col("node") != col("root"))
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )


def _compress_paths(edges: DataFrame, scratch: Workspace) -> DataFrame:
    parents = Lookup(
        scratch.stage(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        ),
        "node",
    )
    # A frequent parent is also a frequent endpoint, so one hot-key scan of the endpoints covers all three joins.
    hot_keys = HotKeys(edges.select(explode(array("node", "root")).alias("end")), "end")

    def resolve_parent(df: DataFrame, src: str, dst: str) -> DataFrame:
        return (
            parents.attach(df, on=[src], hot=hot_keys)
            .withColumn(dst, coalesce("parent", src))
            .drop("parent")
        )

    with_ancestors = (
        edges.transform(resolve_parent, "node", "own_parent")
        .transform(resolve_parent, "root", "ancestor")
        .transform(resolve_parent, "ancestor", "ancestor")
    )
    is_parent_edge = col("root") == col("own_parent")
    return with_ancestors.select(
        when(is_parent_edge, col("node")).otherwise(col("own_parent")).alias("node"),
        col("ancestor").alias("root"),
        (~is_parent_edge | (col("ancestor") != col("root"))).alias("moved"),
    )
