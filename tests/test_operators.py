"""Tests for the generic operators against brute-force results, on both the small-table and large-table code paths."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    least,
    lit,
    md5,
    spark_partition_id,
    when,
)

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import count_cooccurrences
from tallyhouse.operators.costly import filter_without_pushdown
from tallyhouse.operators.edit_distance import (
    landau_vishkin_distance,
    edit_distance_join,
)
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.lookup import BROADCAST_LIMIT_CONF, Lookup, SparseLookup
from tallyhouse.operators.ordering import (
    RANGE_ID_COLUMN,
    assign_range_ids,
    add_running_totals,
    top_n_per_group,
)
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.substrings import find_terms
from tallyhouse.operators.tiles import salted_join
from tallyhouse.session import defaults
from tests.compare import assert_same_rows, edit_distance, get_physical_plan
from tests.datasets import create_dataframe


def generate_random_texts(seed, count, max_length):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("ab🛒", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def generate_random_groups():
    rng = random.Random(2)
    return [sorted(rng.sample(range(11), rng.randint(1, 6))) for _ in range(80)] + [
        list(range(11))
    ]


def create_memberships_df(spark, groups):
    memberships = [
        (group, item) for group, items in enumerate(groups) for item in items
    ]
    return create_dataframe(spark, memberships, "group long, item long")


def create_text_df(spark, column, texts):
    return create_dataframe(spark, [(text,) for text in texts], f"{column} string")


def test_lookup_matches_null_and_duplicate_keys(spark, either_size):
    lookup = Lookup(
        create_dataframe(
            spark, [("a", 1), ("a", 2), (None, 3), ("", 4)], "key string, value int"
        ),
        "key",
    )
    facts = create_dataframe(spark, [("a",), ("a",), (None,), ("b",)], "key string")
    assert_same_rows(
        lookup.attach(facts), [("a", 1), ("a", 2)] * 2 + [(None, 3), ("b", None)]
    )
    assert_same_rows(lookup.matching(facts), [("a",), ("a",), (None,)])
    assert_same_rows(lookup.not_matching(facts), [("b",)])


@pytest.mark.parametrize(
    "limit", ["-1", "5000"], ids=["crowded filter", "roomy filter"]
)
def test_sparse_lookup_is_exact(spark, limit):
    entries = [(None, 0), (7, -7), *[(key, key) for key in range(7, 3000, 7)]]
    lookup = SparseLookup(
        create_dataframe(spark, entries, "key long, value long"), "key"
    )
    facts = create_dataframe(
        spark, [(key,) for key in [None, None, *range(1, 3000)]], "key int"
    )
    unmatched_keys = [key for key in range(3000) if key % 7]
    with defaults(spark, {BROADCAST_LIMIT_CONF: limit}):
        assert_same_rows(
            lookup.attach(facts),
            [(None, 0), *entries, *[(key, None) for key in unmatched_keys]],
        )
        assert_same_rows(
            lookup.matching(facts, hot=()),
            [(key,) for key in [None, None, *range(7, 3000, 7)]],
        )
        assert_same_rows(
            lookup.not_matching(facts, hot=()), [(key,) for key in unmatched_keys]
        )


def test_lookup_is_broadcast_only_within_the_limit(spark):
    facts = create_dataframe(spark, [("a",)], "key string")
    with defaults(spark, {BROADCAST_LIMIT_CONF: "1000"}):
        for length, join_strategy in [
            (10, "BroadcastHashJoin"),
            (1000, "SortMergeJoin"),
        ]:
            lookup_df = create_dataframe(
                spark, [("a", "x" * length)], "key string, note string"
            )
            assert join_strategy in get_physical_plan(
                Lookup(lookup_df, "key").attach(facts)
            )


@pytest.mark.parametrize("hot_key", [7, None])
def test_large_lookup_spreads_hot_key_across_partitions(
    spark, nothing_is_small, hot_key
):
    key = when(col("id") % 3 > 0, col("id")).otherwise(hot_key)
    facts = spark.range(0, 30_000, 1, 16).withColumn("id", key)
    joined = (
        Lookup(spark.range(100), "id")
        .attach(facts)
        .withColumn("task", spark_partition_id())
    )
    hot_key_counts = joined.groupBy("task").agg(
        count_if(col("id").eqNullSafe(hot_key)).alias("rows")
    )
    assert hot_key_counts.agg(F.max("rows")).first()[0] < 5000


def test_large_lookup_joins_int_and_long_keys(spark, nothing_is_small):
    facts = spark.range(0, 100, 1, 8).select(lit(1).alias("id"))
    assert Lookup(spark.range(3), "id").matching(facts).count() == 100


def test_assign_range_ids_splits_skewed_group(spark, nothing_is_small):
    df = spark.range(8000).withColumn("key", least("id", lit(100)))
    sizes = assign_range_ids(df, ["key"], [col("id")]).groupBy(RANGE_ID_COLUMN).count()
    assert sizes.agg(F.max("count")).first()[0] < 2000


def test_running_totals(spark, either_size):
    values = {"hot": list(range(300, 0, -1)), "cold": [5, -2], "single": [9]}
    df = create_dataframe(
        spark,
        [(key, value) for key in values for value in values[key]],
        "key string, value long",
    )
    expected = [
        (key, value, running_total, sum(group))
        for key, group in values.items()
        for value, running_total in zip(group, accumulate(group))
    ]
    assert_same_rows(
        add_running_totals(df, [desc("value")], {"sum": col("value")}, ["key"]),
        expected,
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    result = top_n_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert_same_rows(result, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(result)


def test_exact_quantiles(spark, either_size):
    rng = random.Random(1)
    groups = {
        size: [rng.randint(-40, 200) / 8 for _ in range(size)]
        for size in (1, 2, 3, 4, 1000, 1001)
    }
    counts = [
        (key, *count)
        for key, values in groups.items()
        for count in Counter(values).items()
    ]
    probabilities = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "highest": 1.0}
    frequencies = create_dataframe(
        spark, counts, "key int, value double, frequency long"
    )
    result = exact_quantiles(frequencies, ["key"], probabilities, len(counts))
    assert_same_rows(
        result,
        [
            (key, *np.quantile(values, list(probabilities.values())))
            for key, values in groups.items()
        ],
    )


def test_connected_components(spark, either_size):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(300, spoke) for spoke in range(250, 400)],
        (900, 900),
    ]
    edges += [(node, node + 1) for node in range(1000, 1200)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(130)]
    component = defaultdict(set)
    for left, right in edges:
        merged = component[left] | component[right] | {left, right}
        component.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in component.items() if node != min(nodes)
    ]
    assert_same_rows(
        connected_components(create_dataframe(spark, edges, "a int, b int")), expected
    )


def test_find_terms(spark, either_size):
    long_text = "".join(generate_random_texts(3, 500, 30))
    texts = [*generate_random_texts(1, 60, 14), "a" * 3000 + "b\n🛒", long_text]
    terms = [
        *generate_random_texts(2, 200, 9)[1:],
        "a" * 2500 + "b\n",
        "a" * 2500 + "c",
        "a" * 32,
        long_text[-50:],
    ]
    result = find_terms(
        create_text_df(spark, "text", [*texts, None]),
        "text",
        create_text_df(spark, "term", terms),
    )
    assert_same_rows(
        result, [(text, term) for text in texts for term in terms if term in text]
    )


@pytest.mark.parametrize("limit", [0, 2, 3])
def test_edit_distance_join(spark, limit):
    left = generate_random_texts(1, 200, 10)
    right = generate_random_texts(2, 200, 10)
    result = edit_distance_join(
        create_text_df(spark, "a", left),
        "a",
        create_text_df(spark, "b", right),
        "b",
        limit,
    )
    distances = [(a, b, edit_distance(a, b)) for a in left for b in right]
    assert_same_rows(result, [pair for pair in distances if pair[2] <= limit])


@pytest.mark.parametrize("tile_side", [4, 2048])
def test_count_cooccurrences(spark, tile_side):
    expected = Counter(
        pair for items in generate_random_groups() for pair in combinations(items, 2)
    )
    result = count_cooccurrences(
        create_memberships_df(spark, generate_random_groups()), 11, tile_side
    )
    assert_same_rows(result, [(*pair, count) for pair, count in expected.items()])


def test_frequent_itemsets(spark, either_size):
    support = Counter(
        subset
        for items in generate_random_groups()
        for size in range(2, 12)
        for subset in combinations(items, size)
    )
    result = find_frequent_itemsets(
        create_memberships_df(spark, generate_random_groups()), 11, 4
    )
    assert_same_rows(
        result, [(list(items), count) for items, count in support.items() if count >= 4]
    )


def test_filter_without_pushdown_evaluates_column_once(spark):
    digests = spark.range(50).select(md5(col("id").cast("string")).alias("digest"))
    condition = (col("digest") > "4") & (col("digest") < "a")
    assert (
        get_physical_plan(filter_without_pushdown(digests, condition)).count("md5(")
        == 1
    )
    assert_same_rows(
        filter_without_pushdown(digests, condition), digests.filter(condition)
    )


@pytest.mark.parametrize("limit", [1, 3])
def test_landau_vishkin_distance(spark, limit):
    pairs = [
        (left, right)
        for left in generate_random_texts(1, 60, 7)
        for right in generate_random_texts(2, 60, 7)
    ]
    result = create_dataframe(spark, pairs, "a string, b string").select(
        "*", landau_vishkin_distance(col("a"), col("b"), limit)
    )
    distances = [edit_distance(*pair) for pair in pairs]
    assert_same_rows(
        result, [(*pair, d if d <= limit else -1) for pair, d in zip(pairs, distances)]
    )


def test_long_strings_are_searched_and_compared_without_truncation(spark, either_size):
    text = "".join(random.Random(3).choices("abcdé", k=200_000))
    texts = create_dataframe(spark, [(text,)], "text string")
    variants = create_dataframe(
        spark, [(f"x{text[:-1]}",), (f"x{text[:-2]}",)], "other string"
    )
    assert_same_rows(
        edit_distance_join(texts, "text", variants, "other", 2).select("distance"),
        [(2,)],
    )
    terms = create_dataframe(
        spark, [(text[-50:],), (f"{text[-50:]}x",), ("é",)], "term string"
    )
    assert_same_rows(
        find_terms(texts, "text", terms).select("term"), [(text[-50:],), ("é",)]
    )


def test_salted_join_spreads_hot_keys_on_either_side(spark, nothing_is_small):
    left = [
        (key, n)
        for key, size in {"a": 300, "b": 1, "c": 15, "d": 30}.items()
        for n in range(size)
    ]
    right = [
        (key, n)
        for key, size in {"a": 1, "b": 300, "c": 15}.items()
        for n in range(size)
    ]
    joined = salted_join(
        create_dataframe(spark, left, "key string, l int"),
        create_dataframe(spark, right, "key string, r int"),
        ["key"],
        10,
    )
    rows = joined.select("*", spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(key, m, n) for key, m in left for right_key, n in right if key == right_key],
    )
    assert (
        max(Counter((row[0], row[3]) for row in rows if row[0] != "c").values()) < 100
    )
