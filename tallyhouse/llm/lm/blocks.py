"""Tokenize a corpus into blocks. Each block is a row containing a few megabytes of complete documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallyhouse.llm.batches import lengths_to_offsets, iter_chunk_slices, to_list_array
from tallyhouse.llm.documents import get_doc_id_type
from tallyhouse.llm.hashing import BASE, mix_hashes, hash_words
from tallyhouse.llm.lm.packing import ByteShuffleCodec

BLOCK_BYTES = 6 << 20

# Document roles. SCORED documents are scored but not used for training. RETAINED and DELETED documents both contribute
# n-gram counts, but the DELETED counts are subtracted while fitting the interpolation weights.
SCORED, RETAINED, DELETED = 0, 1, 2

# End-of-document sentinel, safe because words are never empty.
_END_TOKEN = b""


def build_token_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize rows of ``doc_id``, ``text`` and ``role`` into blocks.

    Callers must stage the result, because the ``block`` id depends on the partitioning.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], block_bytes):
                yield _build_block_row(batch[chunk_slice])

    schema = f"doc_ids array<{get_doc_id_type(docs)}>, roles array<int>, lengths array<bigint>, words binary, tokens binary"
    return docs.mapInArrow(tokenize_partition, schema).withColumn(
        "block", monotonically_increasing_id()
    )


class TokenBlock:
    """A decoded row from :func:`build_token_blocks`, with the hash and document role of each token."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        codec = ByteShuffleCodec()
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.roles = np.repeat(
            row["roles"][0].values.to_numpy().astype(np.int8), self.lengths
        )
        self.tokens = codec.unpack(row["words"][0].as_py())[
            codec.unpack(row["tokens"][0].as_py())
        ]

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and, for each token, the index of the n-gram that ends there."""
        hashes = self.tokens
        for _ in range(order - 1):
            hashes = mix_hashes(self.before(hashes, 0) * np.uint64(BASE) + self.tokens)
        return np.unique(hashes, return_inverse=True)

    def before(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted


def _build_block_row(docs: pa.RecordBatch) -> pa.RecordBatch:
    codec = ByteShuffleCodec()
    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    tokens = [hash_words([*text.lower().split(), _END_TOKEN]) for text in texts]
    encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
    list_offsets = [0, len(docs)]
    return pa.record_batch(
        {
            "doc_ids": to_list_array(docs["doc_id"], list_offsets),
            "roles": to_list_array(docs["role"], list_offsets),
            "lengths": to_list_array(
                np.array([len(doc_tokens) for doc_tokens in tokens]), list_offsets
            ),
            "words": [codec.pack(encoded.dictionary.to_numpy())],
            "tokens": [codec.pack(encoded.indices.to_numpy())],
        }
    )
