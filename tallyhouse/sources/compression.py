"""Compression settings for large text-format tables."""

# DataFrameWriter options. Every consumer can read gzip, and its fastest level already gives most of the size
# reduction. Gzip is not splittable, so files are kept small.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "1000000",
}
