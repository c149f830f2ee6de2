"""Level-wise frequent itemset mining.

FP-growth would build, in one task's memory, a tree of all groups containing an item, as deep as the largest group.
This implementation counts with ordinary aggregations, which are distributed and can spill to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from tallyhouse.operators.cooccurrence import count_cooccurrences
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import stage


def find_frequent_itemsets(
    memberships: DataFrame, num_items: int, min_support: int
) -> DataFrame:
    """Return sorted sets of two or more ``items`` whose group count (``shared``) is at least ``min_support``.

    ``memberships`` is as for :func:`count_cooccurrences`, which counts the pairs. At later levels, each group keeps
    only its frequent itemsets, each with the subsequent items that can still extend it to a frequent itemset.
    """
    is_frequent = col("shared") >= min_support
    pairs = count_cooccurrences(memberships, num_items).filter(is_frequent)
    levels = [
        stage(
            pairs.select(
                array("item").alias("stem"), col("other").alias("item"), "shared"
            ),
            "itemsets",
        )
    ]

    transactions = memberships.groupBy("group").agg(
        sort_array(collect_list("item")).alias("rest")
    )
    prefixes = _extend_prefixes(
        transactions.withColumn("stem", array().cast("array<long>"))
    )
    while not levels[-1].isEmpty():
        extensions = Lookup(
            levels[-1].groupBy("stem").agg(collect_list("item").alias("frequent")),
            "stem",
        )
        pruned = extensions.attach(prefixes, "inner").withColumn(
            "rest", array_intersect("rest", "frequent")
        )
        prefixes = stage(_extend_prefixes(pruned), "holdings")
        candidates = prefixes.select("stem", explode("rest").alias("item"))
        support_counts = candidates.groupBy("stem", "item").agg(
            count("*").alias("shared")
        )
        levels.append(stage(support_counts.filter(is_frequent), "itemsets"))
    return union_all(levels).select(
        array_append("stem", col("item")).alias("items"), "shared"
    )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend the prefix (``stem``) by each item of ``rest`` except the last, keeping the suffix after that item."""
    suffix_length = size("rest") - col("place") - 1
    return (
        prefixes.select("stem", "rest", posexplode("rest").alias("place", "item"))
        .filter(suffix_length > 0)
        .select(
            array_append("stem", col("item")).alias("stem"),
            F.slice("rest", col("place") + 2, suffix_length).alias("rest"),
        )
    )
