from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import substring_dedup
from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.substring_dedup import (
    _find_frequent_windows,
    _partition_windows_by_shard,
    remove_duplicate_substrings,
)
from tallyhouse.plain_sql import load_sql
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words

SHARED_PASSAGE = generate_text(1, 35)
ROWS = [
    (1, f"{generate_text(2, 20)} {SHARED_PASSAGE} {generate_text(3, 20)}"),
    (2, SHARED_PASSAGE.replace(" ", " \n ")),
    (3, " ".join(SHARED_PASSAGE.split()[:34])),
    (4, SHARED_PASSAGE.upper()),
    (5, f"{generate_text(4, 40)} between {generate_text(4, 40)}"),
    (6, "again " * 36),
    (7, "once " * 35),
    *EDGE_CASE_ROWS,
]


def reference_substring_dedup(rows, width=35):
    words_per_doc = [split_words(text) for _, text in rows]
    windows_per_doc = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in words_per_doc
    ]
    window_counts = Counter(window for windows in windows_per_doc for window in windows)
    for (doc_id, _), words, windows in zip(rows, words_per_doc, windows_per_doc):
        removed_positions = {
            pos
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for pos in range(start, start + width)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_substring_dedup_matches_brute_force(spark, either_size, rows):
    result = remove_duplicate_substrings(
        documents(spark, rows, "text_key cut_starts n_words hash shard position")
    )
    actual = collect_rows(result.select("doc_id", "n_words", "n_removed", "kept_text"))
    assert_same_rows(
        [(*fields, split_words(kept_text)) for *fields, kept_text in actual],
        reference_substring_dedup(rows),
    )


def test_merges_adjacent_windows_and_preserves_whitespace(spark):
    docs = documents(spark, [(1, "keep\ta b c d e f\nthis  too a b c"), (2, "d e f")])
    result = (
        remove_duplicate_substrings(docs, width=3)
        .filter("doc_id = 1")
        .select("cut_starts", "cut_ends", "kept_text")
    )
    assert collect_rows(result) == [([1, 9], [7, 12], "keep\tthis  too ")]


def test_frequent_window_does_not_skew_shards(spark):
    text = "again " * 35 * 20_000
    frequent_windows = _find_frequent_windows(documents(spark, [(1, text)]), 35)
    batch = pa.record_batch(
        {"doc_id": [1], "text_key": [1], "salt": [1], "text": [text]}
    )
    shard_sizes = (
        _partition_windows_by_shard(batch, 35, 16, frequent_windows)["hash"]
        .value_lengths()
        .to_numpy()
    )
    assert len(shard_sizes) == 16 and shard_sizes.max() < 1.2 * np.mean(shard_sizes)


def test_shard_assignment_is_independent_of_row_order(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id % 4, 60)} {generate_text(100 + doc_id, 40)}")
        for doc_id in range(12)
    ]
    frequent_windows = _find_frequent_windows(documents(spark, rows).coalesce(1), 35)

    def count_shard_assignments(*chunks):
        assignments = Counter()
        for ids, texts in (zip(*chunk) for chunk in chunks):
            batch = pa.record_batch(
                {"doc_id": ids, "text_key": ids, "salt": ids, "text": texts}
            )
            for shard, *columns in map(
                dict.values,
                _partition_windows_by_shard(
                    batch, 35, 16, frequent_windows
                ).to_pylist(),
            ):
                assignments.update((shard, *window) for window in zip(*columns))
        return assignments

    assert len(frequent_windows) > 0 and count_shard_assignments(
        rows
    ) == count_shard_assignments(rows[:4:-1], rows[4::-1])


def test_frequent_window_limit_does_not_change_results(spark, monkeypatch):
    rows = [*ROWS, (8, "often " * 900)]
    docs = documents(spark, rows).coalesce(1)
    monkeypatch.setattr(substring_dedup, "MAX_FREQUENT", 2)
    assert len(_find_frequent_windows(docs, 35)) == 1
    actual = collect_rows(
        remove_duplicate_substrings(docs).select(
            "doc_id", "n_words", "n_removed", "kept_text"
        )
    )
    assert_same_rows(
        [(*fields, split_words(kept_text)) for *fields, kept_text in actual],
        reference_substring_dedup(rows),
    )


@pytest.mark.parametrize("width", [1, 4])
def test_consecutive_frequent_windows_are_fully_removed(spark, width):
    rows = [
        (doc_id, generate_text(doc_id % 50, doc_id % 31, vocabulary=12))
        for doc_id in range(80)
    ]
    result = remove_duplicate_substrings(documents(spark, rows), width)
    actual = collect_rows(result.select("doc_id", "n_words", "n_removed", "kept_text"))
    assert_same_rows(
        [(*fields, split_words(kept_text)) for *fields, kept_text in actual],
        reference_substring_dedup(rows, width),
    )


def test_repeated_passages_matches_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(
        repeated_passages(spark, sample_dir), sample_dir, load_sql("repeated_passages")
    )
