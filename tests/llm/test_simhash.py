import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyhouse.llm.simhash.dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.llm.simhash.search import find_near_pairs, find_spanning_edges
from tallyhouse.llm.simhash.vantage_tree import VantageTree
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)

BASE_WORDS = generate_text(1, 400).split()
ROWS = [
    *[(i, " ".join(BASE_WORDS[i:])) for i in range(60)],
    *[(100 + i, generate_text(2, 60)) for i in range(40)],
    (200, generate_text(2, 60).upper()),
    (201, "two words"),
    (202, "four words can tie"),
    (None, generate_text(3, 60)),
    (203, generate_text(3, 60)),
    *EDGE_CASE_ROWS,
]


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_close_pairs(points, max_distance):
    return [
        (a, b)
        for a in points
        for b in points
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected_groups():
    simhashes = [reference_simhash(text) for _, text in ROWS]
    group_by_simhash = components(simhashes, reference_close_pairs(set(simhashes), 2))
    assert max(map(len, group_by_simhash.values())) > 3
    docs_with_id = [
        (doc_id, simhash)
        for (doc_id, _), simhash in zip(ROWS, simhashes)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            simhash,
            min(
                (i for i, other in docs_with_id if other in group_by_simhash[simhash]),
                default=None,
            ),
            group_by_simhash[simhash],
        )
        for (doc_id, _), simhash in zip(ROWS, simhashes)
    ]


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints, neighbours within Hamming distance 2, and one dense cluster."""
    rng = np.random.default_rng(1)
    centres = rng.integers(-(2**63), 2**63, 400)
    bit_masks = 1 << rng.integers(0, 64, (3, 400))
    return np.unique(
        [
            *centres,
            *centres ^ bit_masks[0] ^ bit_masks[1],
            *centres ^ bit_masks[2],
            *np.arange(256) << 20,
        ]
    ).tolist()


@pytest.mark.parametrize("distance, shard_size", [(2, 40), (3, 10_000)])
def test_finds_every_near_pair_exactly_once(spark, points, distance, shard_size):
    pairs = collect_rows(
        find_near_pairs(
            spark.createDataFrame(pa.table({"simhash": points})), distance, shard_size
        )
    )
    assert sorted(tuple(sorted(pair)) for pair in pairs) == reference_close_pairs(
        points, distance
    )


def test_spanning_edges_are_sparse_and_preserve_connected_components(spark, points):
    edges = collect_rows(
        find_spanning_edges(spark.createDataFrame(pa.table({"simhash": points})), 2)
    )
    pairs = reference_close_pairs(points, 2)
    assert components(points, edges) == components(points, pairs)
    assert len(edges) < len(pairs) / 2


def test_triangle_inequality_prunes_most_leaves():
    points = np.unique(np.random.default_rng(2).integers(0, 2**64, 20_000, np.uint64))
    tree = VantageTree.build(points, 16)
    assert len(tree.reach(points[::100], 2)[0]) / 200 < 0.05 * np.count_nonzero(
        tree.inner == 0
    )


def test_near_duplicate_groups_match_brute_force(spark, expected_groups):
    actual = collect_rows(
        find_near_duplicate_groups(
            documents(spark, ROWS, "simhash root component_id"), shard_size=8
        )
    )
    assert_same_rows(
        [(i, simhash % 2**64, min_doc_id) for i, simhash, min_doc_id in actual],
        [row[:3] for row in expected_groups],
    )


def test_deduplication_keeps_one_row_per_group(
    spark, nothing_is_small, expected_groups
):
    deduplicated = collect_rows(
        drop_near_duplicates(documents(spark, ROWS, "text_key first"))
    )
    group_by_simhash = {simhash: group for _, simhash, _, group in expected_groups}
    expected = {(min_doc_id, group) for _, _, min_doc_id, group in expected_groups}
    assert (
        len(deduplicated) == len(expected)
        and {
            (row[0], group_by_simhash[reference_simhash(row[1])])
            for row in deduplicated
        }
        == expected
    )
    assert {row[2:] for row in deduplicated} == {("in the way", "in the way")}


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
