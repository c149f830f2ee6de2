"""Encode unsigned integer arrays as compressed binary values. N-gram tables are several times larger as Spark rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard


class ByteShuffleCodec:
    """A Zstandard codec that groups bytes by position within each value, so counts and sorted hashes compress well."""

    def __init__(self):
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def pack(self, values: np.ndarray) -> bytes:
        """Encode an array of any shape as a compressed binary value."""
        downcast = np.ascontiguousarray(
            values, np.min_scalar_type(int(values.max(initial=0)))
        )
        byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
        return bytes([downcast.itemsize]) + self._compress(byte_planes.tobytes())

    def unpack(self, blob: bytes) -> np.ndarray:
        """Decode a binary value into a flat ``uint64`` array."""
        byte_planes = np.frombuffer(self._decompress(blob[1:]), np.uint8).reshape(
            blob[0], -1
        )
        return (
            np.stack(byte_planes, axis=1)
            .view(f"u{blob[0]}")
            .ravel()
            .astype(np.uint64, copy=False)
        )

    def unpack_all(self, blobs: pa.ChunkedArray) -> list[np.ndarray]:
        """Decode each value in a binary column."""
        return [self.unpack(blob) for blob in blobs.to_pylist()]
