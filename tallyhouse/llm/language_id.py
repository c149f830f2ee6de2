"""Language identification using multinomial naive Bayes over hashed character n-grams.

Fitting counts the n-grams of every labeled document. Each task pre-aggregates its partition, so the shuffle contains
at most one row per task, language and bucket. Prediction needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    to_code_points,
    make_text_udf,
)
from tallyhouse.llm.documents import (
    sanitize_text,
    make_temp_column_name,
    with_struct_fields,
)

UNDETERMINED = "und"
# Maximum languages x buckets allowed when fitting (256 MB), because the matrix is broadcast.
MAX_MATRIX_CELLS = 1 << 26

_CHUNK_BYTES = 1 << 18
# Fibonacci hashing multiplier: an odd constant based on the first 32 fractional bits of the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and hash bucket log probabilities for n-grams of up to ``longest`` characters."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest: int
    bits: int

    @classmethod
    def fit(
        cls, docs: DataFrame, longest: int = 4, bits: int = 17, smoothing: float = 0.5
    ) -> LanguageModel:
        """Fit a model with ``2 ** bits`` buckets on the full ``text`` and ``lang`` of all rows, including duplicates.

        Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model has no languages.
        """
        labeled_docs = docs.select(
            col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
        )
        labeled_docs = labeled_docs.filter(col("lang").isNotNull() & has_letter("text"))
        max_languages = MAX_MATRIX_CELLS >> bits
        language_counts = dict(
            labeled_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
        )
        if len(language_counts) > max_languages:
            raise ValueError(
                f"More than {max_languages} languages do not fit in a model of {bits} bits; use fewer bits."
            )

        counts = np.zeros((len(language_counts), 1 << bits), np.float32)
        for language, bucket_counts in _count_ngrams(labeled_docs, longest, bits):
            counts[list(language_counts).index(language)] = bucket_counts
        counts += smoothing
        counts /= counts.sum(axis=1, keepdims=True, dtype=np.float64)
        doc_counts = np.array(list(language_counts.values()), float)
        return cls(
            tuple(language_counts),
            np.log(doc_counts / doc_counts.sum()),
            np.log(counts, out=counts),
            longest,
            bits,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, replacing columns with the same names.

        Only ``text`` is read, without truncation. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages. Ties are broken by language name. Rows are scored independently, so
        duplicates are preserved and empty input gives empty output.
        """
        return with_struct_fields(docs, self._prediction(docs), ["lang_pred", "score"])

    def accept(
        self,
        docs: DataFrame,
        min_score: float = 0.65,
        languages: list[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted to be in one of ``languages`` (default: any) with at least ``min_score``.

        Rows are returned unchanged. If the model has no languages and ``languages`` is not given, only rows without
        letters are dropped, since there is no prediction to filter on.
        """
        if not self.languages and languages is None:
            return docs.filter(has_letter("text"))
        temp_col = make_temp_column_name()
        prediction = col(temp_col)
        allowlist = list(self.languages if languages is None else languages)
        is_accepted = (
            prediction["lang_pred"].isin(allowlist)
            & (prediction["score"] >= min_score)
            & has_letter("text")
        )
        return (
            docs.withColumn(temp_col, self._prediction(docs))
            .filter(is_accepted)
            .drop(temp_col)
        )

    def _prediction(self, docs: DataFrame) -> Column:
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        broadcast_matrix = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        labels = [*self.languages, UNDETERMINED]
        log_priors = self.log_priors
        longest = self.longest
        bits = self.bits

        def predict_batch(texts: pa.Array) -> pa.Array:
            log_joint = (
                _log_likelihoods(texts, broadcast_matrix.value, longest, bits)
                + log_priors[:, None]
            )
            has_text = pc.binary_length(texts).to_numpy() > 0
            label_indices = np.where(
                has_text, log_joint.argmax(axis=0), len(labels) - 1
            )
            score = has_text / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(label_indices), pa.array(score)],
                ["lang_pred", "score"],
            )

        input_text = when(has_letter("text"), sanitize_text()).otherwise("")
        return make_text_udf(
            predict_batch, "lang_pred string, score double", _CHUNK_BYTES
        )(input_text)


def has_letter(text: str | Column) -> Column:
    """Return whether the text contains a letter in any script. Null gives false."""
    return sanitize_text(text).rlike(r"\p{L}")


def iter_ngram_buckets(
    texts: pa.Array, longest: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse text-by-bucket matrix for each n, as n-gram bucket indices and per-text start offsets.

    Texts are lowercased and padded with spaces, so every text has n-grams and no n-gram spans two texts.
    """
    padding = " " * (longest - 1)
    padded = [f"{padding} {text.lower()}" for text in texts.to_pylist()]
    text_offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = to_code_points("".join([*padded, padding]))
    hashes = np.ones(text_offsets[-1], np.uint32)
    for offset in range(longest):
        hashes = (hashes + code_points[offset : offset + len(hashes)]) * np.uint32(
            _HASH_MULTIPLIER
        )
        yield (hashes >> np.uint32(32 - bits)).astype(np.intp), text_offsets[:-1]


def _log_likelihoods(
    texts: pa.Array, matrix: np.ndarray, longest: int, bits: int
) -> np.ndarray:
    totals = np.zeros((len(matrix), len(texts)))
    for buckets, starts in iter_ngram_buckets(texts, longest, bits):
        for total, log_probabilities in zip(totals, matrix):
            total += np.add.reduceat(
                log_probabilities.take(buckets), starts, dtype=np.float64
            )
    return totals


def _count_ngrams(
    labeled_docs: DataFrame, longest: int, bits: int
) -> Iterator[tuple[str, np.ndarray]]:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(1 << bits, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk_slice in iter_chunk_slices(texts):
                    for buckets, _ in iter_ngram_buckets(
                        texts[chunk_slice], longest, bits
                    ):
                        totals[language] += np.bincount(buckets, minlength=1 << bits)
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )

    partial_counts = labeled_docs.mapInArrow(
        count_partition, "lang string, bucket bigint, n bigint"
    )
    global_counts = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    for language in global_counts["lang"].unique().to_pylist():
        bucket_counts = global_counts.filter(pc.equal(global_counts["lang"], language))
        yield language, np.bincount(
            bucket_counts["bucket"].to_numpy(), bucket_counts["n"].to_numpy(), 1 << bits
        )
