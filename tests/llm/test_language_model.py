import math
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.llm.lm import scoring
from tallyhouse.llm.lm.mixture import FREQUENCY_BANDS, learn_weights
from tallyhouse.llm.lm.packing import ByteShuffleCodec
from tallyhouse.llm.lm.scoring import score_documents
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, lower_ascii, split_words


def generate_markov_text(seed):
    """Generate text from a Markov chain in which each word strongly predicts the next."""
    rng, state, words = Random(seed), 0, []
    for _ in range(rng.randint(1, 60)):
        state = (7 * state + rng.choice([1, 1, 1, 2, 3])) % 101
        words.append(f"W{state}")
    return " ".join(words)


ROWS = [
    *[(doc_id, generate_markov_text(doc_id)) for doc_id in range(150)],
    *EDGE_CASE_ROWS,
]


def is_held_out(doc_id):
    return doc_id is not None and doc_id % 4 == 0


def extract_trigrams(text):
    tokens = [" start", " start", *split_words(lower_ascii(text)), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceLanguageModel:
    def __init__(self, texts):
        self.counts = Counter(
            ngram[-n:]
            for text in texts
            for ngram in extract_trigrams(text)
            for n in (1, 2, 3)
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count

    def event(self, ngram):
        context_counts = [self.contexts[ngram[-n:-1]] for n in (1, 2, 3)]
        order = np.count_nonzero(context_counts)
        estimates = [
            self.counts[ngram[-n:]] / max(context_counts[n - 1], 1) for n in (1, 2, 3)
        ]
        return (
            order * FREQUENCY_BANDS + context_counts[order - 1].bit_length() - 1,
            estimates,
        )


@pytest.mark.parametrize(
    "layout", [{}, {"block_bytes": 6000, "fan_out_bits": 2}], ids=["direct", "pooled"]
)
def test_counts_events_and_scores_match_brute_force(spark, monkeypatch, layout):
    captured = {}

    def spy(events, order):
        captured.update(
            events=collect_rows(events), weights=learn_weights(events, order)
        )
        return captured["weights"]

    monkeypatch.setattr(scoring, "learn_weights", spy)
    result = score_documents(
        documents(spark, ROWS, "role score block"), col("doc_id") % 4 == 0, **layout
    )

    def is_validation(text):
        return (
            int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True) % 1000
            < 100
        )

    train_texts = [text or "" for doc_id, text in ROWS if not is_held_out(doc_id)]
    model = ReferenceLanguageModel(train_texts)
    retained_model = ReferenceLanguageModel(
        [text for text in train_texts if not is_validation(text)]
    )
    events = [
        retained_model.event(ngram)
        for text in filter(is_validation, train_texts)
        for ngram in extract_trigrams(text)
    ]
    actual_events = [
        (bucket, *estimates)
        for bucket, count, _, *estimates in captured["events"]
        for _ in range(count)
    ]
    assert sorted(actual_events) == sorted(
        (bucket, *np.float32(estimates).tolist()) for bucket, estimates in events
    )

    total_tokens = model.contexts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in model.counts)
    expected = []
    for doc_id, text in ROWS:
        counts = [model.counts[ngram[2:]] for ngram in extract_trigrams(text)]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + vocab_size + 1))
            for count in counts
        )
        events = map(model.event, extract_trigrams(text))
        score = sum(
            math.log10(captured["weights"][bucket] @ [1 / (vocab_size + 1), *estimates])
            for bucket, estimates in events
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(counts),
                sum(map(bool, counts)),
                total_tokens,
                base_score,
                score,
            )
        )
    assert_same_rows(result.drop("perplexity"), expected)

    score, base_score = (
        result.filter("held_out AND doc_id < 150")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert score > base_score / 2


def test_expectation_maximisation_recovers_true_mixture(spark):
    bucket = FREQUENCY_BANDS + 3
    rows = [
        (bucket, 26_000, 0.5, 0.2),
        (bucket, 74_000, 0.5, 0.8),
        (bucket + 2, 1_000, 0.5, 0.0),
    ]
    weights = learn_weights(
        spark.createDataFrame(
            rows, "bucket int, count long, p0 double, p1 double"
        ).cache(),
        1,
    )
    assert weights[bucket] @ [0.5, 0.8] == pytest.approx(0.74, abs=0.04)
    assert weights[bucket + 1].tolist() == weights[bucket].tolist()
    assert 0 < weights[bucket + 2, 1] < 0.01
    assert (
        weights.sum(axis=1) == pytest.approx(1)
        and not weights[:FREQUENCY_BANDS, 1].any()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "never seen"), (2, None)]], ids=["empty", "all held out"]
)
def test_scores_are_zero_without_training_rows(spark, rows):
    result = score_documents(documents(spark, rows), lit(True), order=2)
    assert_same_rows(
        result.select("doc_id", "n_known", "base_score", "score"),
        [(i, 0, 0.0, 0.0) for i, _ in rows],
    )


@pytest.mark.parametrize("values", [[], [0], [255, 256], [70_000, 1], [2**64 - 1, 5]])
def test_byte_shuffle_codec_round_trips(values):
    assert (
        ByteShuffleCodec()
        .unpack(ByteShuffleCodec().pack(np.array(values, np.uint64)))
        .tolist()
        == values
    )
