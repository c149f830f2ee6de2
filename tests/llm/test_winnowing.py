import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm.hashing import BASE, rolling_hashes
from tallyhouse.llm.winnowing import (
    GRAM,
    WINDOW,
    add_fingerprints,
    fingerprint,
    hash_ngrams,
    jaccard_similarity,
    winnow,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 8))
@settings(deadline=None)
def test_rolling_hashes_match_polynomial_hash_of_each_window(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    expected = [
        sum(value * BASE**power for power, value in enumerate(window[::-1])) % 2**64
        for window in windows
    ]
    assert rolling_hashes(np.array(values, np.uint64), width).tolist() == expected


@given(st.text("ab", min_size=12, max_size=80), st.integers(1, 4), st.integers(1, 9))
@settings(deadline=None)
def test_winnow_selects_rightmost_minimum_per_window(text, ngram_size, window_size):
    hashes = hash_ngrams(text, ngram_size).tolist()
    starts = range(len(hashes) - window_size + 1)
    expected = sorted(
        {
            min(range(start, start + window_size), key=lambda pos: (hashes[pos], -pos))
            for start in starts
        }
    )
    selected_hashes, positions = winnow(text, ngram_size, window_size)
    assert (selected_hashes.tolist(), positions.tolist()) == (
        [hashes[pos] for pos in expected],
        expected,
    )


@given(
    st.text(min_size=GRAM + WINDOW - 1, max_size=GRAM + WINDOW - 1),
    st.text(),
    st.text(),
)
@settings(deadline=None)
def test_shared_passage_of_threshold_length_matches_at_same_relative_offset(
    passage, padding_a, padding_b
):
    def get_passage_fingerprints(prefix, suffix):
        fingerprints = zip(*winnow(prefix + passage + suffix, GRAM, WINDOW))
        return {
            (value, pos - len(prefix))
            for value, pos in fingerprints
            if 0 <= pos - len(prefix) < WINDOW
        }

    assert get_passage_fingerprints(padding_a, padding_b) & get_passage_fingerprints(
        padding_b, padding_a
    )


def test_short_texts_keep_one_hash():
    assert [
        len(winnow(text, GRAM, WINDOW)[0])
        for text in ("", "a", generate_text(1, 30)[:25])
    ] == [0, 1, 1]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_add_fingerprints_covers_full_text_of_every_row(spark, rows):
    result = add_fingerprints(documents(spark, rows, "hashes DIGEST"))
    expected = [
        (i, *[part.tolist() for part in _compute_signed_fingerprints(text)])
        for i, text in rows
    ]
    assert_same_rows(result.select("doc_id", "hashes", "positions"), expected)
    assert result.select("digest").distinct().count() == len(
        {text or "" for _, text in rows}
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 600)
    pairs = [
        (text, text),
        (text, f"{text} {generate_text(2, 600)}"),
        (text, generate_text(3, 600)),
        (None, ""),
        (text, None),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string").withColumns(
        {name: fingerprint(name) for name in "ab"}
    )
    similarities = [
        value
        for (value,) in collect_rows(
            pairs_df.select(jaccard_similarity(col("a"), col("b")))
        )
    ]
    assert similarities == [
        1,
        pytest.approx(0.5, abs=0.07),
        pytest.approx(0, abs=0.01),
        1,
        0,
    ]


def _compute_signed_fingerprints(text):
    hashes, positions = winnow(text or "", GRAM, WINDOW)
    return hashes.view(np.int64), positions
