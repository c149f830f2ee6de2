"""Fit the interpolation weights of an n-gram model using expectation-maximization (EM)."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, log

# bucket = (highest order with an observed context) * FREQUENCY_BANDS + floor(log2(that context's count))
FREQUENCY_BANDS = 48

MAX_ITERATIONS = 40
# EM stops once the log likelihood per held-out token improves by less than this, a 0.05% change in perplexity.
TOLERANCE = 5e-4


def assign_buckets(order: int, context_counts: np.ndarray) -> np.ndarray:
    """Map context counts to weight buckets, for tokens whose highest order with an observed context is ``order``."""
    return order * FREQUENCY_BANDS + np.frexp(context_counts)[1] - 1


def learn_weights(events: DataFrame, order: int) -> np.ndarray:
    """Fit one row of weights per bucket: the uniform distribution first, then each order up to ``order``.

    ``events`` has one row per held-out n-gram, with its ``bucket``, its ``count`` and the probabilities ``p0`` to
    ``p<order>`` estimated from the retained documents. Each iteration runs one aggregation over all events.
    """
    weights = _maximization_step(np.zeros(((order + 1) * FREQUENCY_BANDS, order + 1)))
    log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        prev_log_likelihood, (expected_counts, log_likelihood) = (
            log_likelihood,
            _expectation_step(events, weights),
        )
        weights = _maximization_step(expected_counts)
        if log_likelihood - prev_log_likelihood < TOLERANCE:
            break
    return weights


def _expectation_step(
    events: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the expected token counts per bucket and order, and the mean log likelihood."""
    bucket_weights = from_json(
        lit(json.dumps(weights.tolist())), "array<array<double>>"
    )[col("bucket")]
    weighted_probs = [
        bucket_weights[order] * col(f"p{order}") for order in range(weights.shape[1])
    ]
    mixture_prob = sum(weighted_probs)
    count = col("count")
    agg_exprs = [
        F.sum(count),
        F.sum(count * log(mixture_prob)),
        *[F.sum(count * prob / mixture_prob) for prob in weighted_probs],
    ]

    stats = np.zeros((len(weights), len(agg_exprs)))
    for bucket, *values in events.groupBy("bucket").agg(*agg_exprs).collect():
        stats[bucket] = values
    return stats[:, 2:], stats[:, 1].sum() / max(stats[:, 0].sum(), 1)


def _maximization_step(expected_counts: np.ndarray) -> np.ndarray:
    """Normalize each bucket's expected counts into mixture weights.

    Orders with an unseen context get zero weight, so every mixture sums to 1. A pseudocount of one token is split
    evenly across the other orders to keep their weights nonzero. A bucket with no held-out tokens falls back to the
    weights of the next lower frequency band.
    """
    weights = np.zeros_like(expected_counts)
    for bucket, counts in enumerate(expected_counts):
        order, band = divmod(bucket, FREQUENCY_BANDS)
        if band and not counts.any():
            weights[bucket] = weights[bucket - 1]
        else:
            weights[bucket, : order + 1] = (counts[: order + 1] + 1 / (order + 1)) / (
                counts.sum() + 1
            )
    return weights
