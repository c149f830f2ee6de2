"""String helpers for detecting missing values and normalizing whitespace and case."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, btrim, lit, lower, octet_length, split

# Missing-value sentinels used in CSV exports. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The code points with the Unicode property White_Space.
WHITE_SPACE = "".join(
    map(
        chr,
        [
            *range(9, 14),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def is_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Check whether a raw field is null or one of ``markers``. The result is never null."""
    # Check the length first: IDs and names are longer than any marker, and byte length needs no string scan.
    is_short = octet_length(text) <= max(len(marker.encode()) for marker in markers)
    return text.isNull() | (is_short & array_contains(text_array(markers), text))


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array from a single delimited literal, since each literal costs a JVM call."""
    separator = "\N{UNIT SEPARATOR}"
    return split(lit(separator.join(values)), separator)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_for_comparison(text: Column) -> Column:
    """Strip and lowercase a string so that comparisons ignore case and surrounding whitespace."""
    return lower(strip(text))
