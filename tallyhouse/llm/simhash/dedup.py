"""Group near-duplicate documents as connected components of similar SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so any number of exact duplicates adds only one point to the tree.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, struct, when

from tallyhouse.llm.batches import make_text_udf
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    sanitize_text,
    make_temp_column_name,
    join_document_results,
)
from tallyhouse.llm.simhash.search import SHARD_SIZE, find_spanning_edges
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import Lookup
from tallyhouse.sources.scratch import Workspace, workspace

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 2, 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: str | Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of all shingles; a tied bit is 0.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_size`` words is
    treated as a single shingle. Null text and text without words have fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("shingle must be at least 1.")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text, shingle_size)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            pa.int64(),
        )

    return make_text_udf(fingerprint_batch, "bigint")(sanitize_text(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``simhash`` and ``component_id`` for each input row.

    Documents are linked when their Hamming distance is at most ``max_distance``, and ``component_id`` is the smallest
    ID in the connected component.

    Other columns are ignored. Duplicate rows are preserved, and empty input gives empty output. Rows with a null ID
    are linked as usual, but ``component_id`` is null only if every ID in the group is null. All texts without words
    belong to the same group.
    """
    with workspace(docs.sparkSession, "simhash") as scratch:
        members_df = _assign_groups(
            docs, shingle_size, max_distance, shard_size, scratch
        )
        return scratch.keep(
            members_df.select(
                "doc_id", "simhash", col("first.doc_id").alias("component_id")
            ),
            "groups",
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest ID, per group from :func:`find_near_duplicate_groups`."""
    count_col = make_temp_column_name()
    is_canonical = col("first.doc_id").eqNullSafe(col("doc_id")) & (
        col("first.text_key") == col("text_key")
    )
    with workspace(docs.sparkSession, "simhash") as scratch:
        duplicates_df = _assign_groups(
            docs, shingle_size, max_distance, shard_size, scratch
        ).filter("has_company")
        canonical_counts_df = duplicates_df.groupBy(*DOCUMENT_KEY).agg(
            count_if(is_canonical).alias(count_col)
        )
        canonical_counts_df = scratch.keep(
            canonical_counts_df.filter(col(count_col) != 1), "duplicates"
        )

    joined_df = join_document_results(docs, canonical_counts_df)
    deduped_df = joined_df.filter(col(count_col).isNull())
    if not canonical_counts_df.filter(col(count_col) > 1).isEmpty():
        deduped_df = deduped_df.union(
            joined_df.filter(col(count_col) > 1).dropDuplicates(["doc_id", "text"])
        )
    return deduped_df.drop(count_col)


def _assign_groups(
    docs: DataFrame,
    shingle_size: int,
    max_distance: int,
    shard_size: int,
    scratch: Workspace,
) -> DataFrame:
    """Return each row's key, ``simhash``, canonical group key (``first``) and duplicate flag (``has_company``)."""
    hashes_df = scratch.stage(
        select_keyed_text(docs).select(
            *DOCUMENT_KEY, simhash("text", shingle_size).alias("simhash")
        ),
        "fingerprints",
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    points_df = scratch.stage(
        hashes_df.groupBy("simhash").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        ),
        "points",
    )

    roots_df = connected_components(
        find_spanning_edges(points_df, max_distance, shard_size)
    ).withColumnRenamed("node", "simhash")
    components_df = points_df.join(roots_df, "simhash", "left").withColumn(
        "root", coalesce("root", "simhash")
    )
    groups_df = components_df.groupBy("root").agg(
        F.min("first").alias("first"), (F.sum("rows") > 1).alias("has_company")
    )
    groups_df = groups_df.filter("has_company").select(
        "root",
        "has_company",
        col("first.doc_id").alias("first_id"),
        col("first.text_key").alias("first_key"),
    )

    members_df = (
        Lookup(roots_df, "simhash")
        .attach(hashes_df)
        .withColumn("root", coalesce("root", "simhash"))
    )
    members_df = Lookup(scratch.stage(groups_df, "groups"), "root").attach(members_df)
    canonical_key = struct(
        col("first_id").alias("doc_id"), col("first_key").alias("text_key")
    )
    return members_df.withColumn(
        "first",
        when(col("has_company"), canonical_key).otherwise(struct(*DOCUMENT_KEY)),
    )


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
