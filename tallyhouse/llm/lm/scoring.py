"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of all orders, with
weights that depend on the frequency of its context. To fit the weights, a subset of the training documents (the deleted
split) is removed from the counts and predicted from the rest. The final scores use the counts of all training documents.

The model is as large as the corpus and is never collected on one machine. N-grams are identified by 64-bit hashes, and
the orders are counted sequentially so that only one uses shuffle space at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import get_doc_id_type, sanitize_text
from tallyhouse.llm.lm.blocks import (
    BLOCK_BYTES,
    DELETED,
    RETAINED,
    SCORED,
    TokenBlock,
    build_token_blocks,
)
from tallyhouse.llm.lm.counting import (
    FAN_OUT_BITS,
    compute_corpus_counts,
    concat_block_counts,
)
from tallyhouse.llm.lm.mixture import assign_buckets, learn_weights
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import workspace


class _CorpusSize(NamedTuple):
    documents: int
    tokens: int


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    deleted_share: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
    fan_out_bits: int = FAN_OUT_BITS,
) -> DataFrame:
    """Score the full ``text`` of every row with a model trained on the rows where ``held_out`` is not true.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended. Null or empty text
    has only the end token. Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram model), ``score`` (log10
    probability under the full model) and ``perplexity``. Other input columns are ignored, and ids may be null.

    Duplicate rows are each counted and returned. Identical training texts go to the same split, so duplicates do not
    inflate the higher-order weights. Without training rows all scores are 0, and empty input gives empty output.
    """
    if order < 1 or not 0 < deleted_share < 1:
        raise ValueError("order must be at least 1, and deleted_share between 0 and 1.")
    in_deleted_split = pmod(xxhash64(sanitize_text()), lit(1000)) < deleted_share * 1000
    role = (
        when(lit(False) if held_out is None else held_out, SCORED)
        .when(in_deleted_split, DELETED)
        .otherwise(RETAINED)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"), role.alias("role"))

    with workspace(docs.sparkSession, "language-model") as scratch:
        blocks = scratch.stage(build_token_blocks(texts, block_bytes), "blocks")
        n_blocks, (training_size, retained_size) = (
            blocks.count(),
            _compute_corpus_sizes(blocks),
        )
        global_counts = union_all(
            scratch.stage(
                compute_corpus_counts(blocks, n_blocks, n, fan_out_bits), "counts"
            ).withColumn("order", lit(n))
            for n in range(1, order + 1)
        )
        vocabulary = (
            global_counts.filter(col("order") == 1).agg(F.sum("n_distinct")).first()[0]
            or 0
        )

        def apply_per_block(
            func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
        ) -> DataFrame:
            return (
                blocks.groupBy("block")
                .cogroup(global_counts.groupBy("block"))
                .applyInArrow(func, schema)
            )

        events = apply_per_block(
            lambda row, counts: _build_deleted_interpolation_events(
                row, counts, order, retained_size, vocabulary
            ),
            ", ".join(
                [
                    "bucket int",
                    "count bigint",
                    *[f"p{n} float" for n in range(order + 1)],
                ]
            ),
        )
        weights = learn_weights(scratch.stage(events, "events"), order)
        scores = apply_per_block(
            lambda row, counts: _scores(
                row, counts, weights, training_size, vocabulary
            ),
            f"doc_id {get_doc_id_type(docs)}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
            "base_score double, score double",
        )
        scores = scratch.keep(scores, "scores")
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _compute_corpus_sizes(blocks: DataFrame) -> list[_CorpusSize]:
    """Return the document and token counts of the full training set and of its retained split."""
    documents = blocks.select(inline(arrays_zip("roles", "lengths")))
    sizes_by_role = np.zeros((3, 2), np.int64)
    for role, *size in (
        documents.groupBy("roles").agg(count("*"), F.sum("lengths")).collect()
    ):
        sizes_by_role[role] = size
    return [
        _CorpusSize(*size.tolist())
        for size in (
            sizes_by_role[RETAINED] + sizes_by_role[DELETED],
            sizes_by_role[RETAINED],
        )
    ]


def _iter_counts_by_order(
    block: TokenBlock,
    global_counts: pa.Table,
    order: int,
    size: _CorpusSize,
    retained_only: bool,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each order with per-token arrays of block-local n-gram indices, n-gram counts and context counts.

    Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending one token earlier.
    """
    context_counts = np.full(len(block.tokens), float(size.tokens))
    for n in range(1, order + 1):
        training_counts, deleted_counts = concat_block_counts(
            global_counts.filter(pc.field("order") == n)
        )
        ngram_indices = block.grams(n)[1]
        counts = (
            training_counts - deleted_counts if retained_only else training_counts
        ).astype(float)[ngram_indices]
        yield n, ngram_indices, counts, context_counts
        context_counts = block.before(counts, size.documents)


def _build_deleted_interpolation_events(
    row: pa.Table,
    global_counts: pa.Table,
    order: int,
    retained_size: _CorpusSize,
    vocabulary: int,
) -> pa.Table:
    """Return one event per distinct n-gram in a block's deleted split, with probabilities from the retained split."""
    block = TokenBlock(row)
    positions = np.flatnonzero(block.roles == DELETED)
    buckets = np.zeros(len(positions), np.int32)
    estimates = [np.full(len(positions), 1 / (vocabulary + 1))]
    for n, ngram_indices, counts, context_counts in _iter_counts_by_order(
        block, global_counts, order, retained_size, retained_only=True
    ):
        buckets = np.where(
            context_counts[positions] > 0,
            assign_buckets(n, context_counts[positions]),
            buckets,
        )
        estimates.append(counts[positions] / np.maximum(context_counts[positions], 1))
    _, first_indices, event_counts = np.unique(
        ngram_indices[positions], return_index=True, return_counts=True
    )
    columns = {
        f"p{n}": estimate[first_indices].astype(np.float32)
        for n, estimate in enumerate(estimates)
    }
    return pa.table(
        {"bucket": buckets[first_indices], "count": event_counts, **columns}
    )


def _scores(
    row: pa.Table,
    global_counts: pa.Table,
    weights: np.ndarray,
    training_size: _CorpusSize,
    vocabulary: int,
) -> pa.Table:
    block = TokenBlock(row)
    order = weights.shape[1] - 1
    buckets, estimates = np.zeros(len(block.tokens), np.int32), [1 / (vocabulary + 1)]
    for n, _, counts, context_counts in _iter_counts_by_order(
        block, global_counts, order, training_size, retained_only=False
    ):
        buckets = np.where(
            context_counts > 0, assign_buckets(n, context_counts), buckets
        )
        estimates.append(counts / np.maximum(context_counts, 1))
        if n == 1:
            is_known = counts > 0
            add_one_probs = (counts + 1) / (training_size.tokens + vocabulary + 1)
    mixture_probs = sum(
        weights[buckets, n] * estimate for n, estimate in enumerate(estimates)
    )
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "held_out": block.roles[block.starts] == SCORED,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(is_known, block.starts, dtype=np.int64),
            "train_tokens": np.full(len(block.starts), training_size.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), block.starts),
            "score": np.add.reduceat(np.log10(mixture_probs), block.starts),
        }
    )
