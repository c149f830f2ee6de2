"""Normalize personal names so that different spellings of the same name match."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    concat,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.functions.binding import let

# ISO 9 transliteration of the Russian alphabet, without diacritics. The hard and soft signs are dropped.
CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщыэюяъь"
CYRILLIC_TRANSLITERATION = "abvgdeezzijklmnoprstufhccssyeua"

# Titles and suffixes, which people include inconsistently.
TITLES = ("mr", "mrs", "ms", "dr", "jr", "sr")

# Matches a quoted nickname, or a delivery note introduced by a line break, a backslash or "c/o".
_ANNOTATION_PATTERN = r'(?s)"[^"]*+"|(?:[\r\n\\]|\bc/o\b).*+'

_HASH_RANGE = 1 << 60

_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}


def strip_name_annotations(name: Column) -> Column:
    """Lowercase a name and strip likely nicknames and delivery notes. This may also remove real parts of the name."""
    return regexp_replace(lower(name), _ANNOTATION_PATTERN, " ")


def name_words(name: Column) -> Column:
    """Tokenize a name into distinct lowercase, transliterated words, removing accents and titles."""
    without_marks = regexp_replace(lower(name), r"\p{M}", "")
    latin = translate(
        without_marks,
        "".join(_BASE_LETTERS) + CYRILLIC,
        "".join(_BASE_LETTERS.values()) + CYRILLIC_TRANSLITERATION,
    )
    return array_except(
        regexp_extract_all(latin, lit(r"[\p{L}\p{N}]++"), 0), lit(list(TITLES))
    )


def typo_variants(text: Column) -> Column:
    """Return hashes of the string and of each of its single-character deletions.

    Two strings share a variant if they differ by one insertion, deletion, substitution or adjacent transposition.
    A string's hash is the sum of its character trigram hashes. A deletion affects only the three trigrams containing
    that character, so computing all variants takes linear time.
    """

    def hash_variants(chars: Column) -> Column:
        def hash_trigram(pos: Column, *offsets: int) -> Column:
            return pmod(
                xxhash64(*[chars[pos + offset] for offset in offsets]), lit(_HASH_RANGE)
            )

        def hash_deletion(pos: Column, full_hash: Column) -> Column:
            removed = (
                hash_trigram(pos, 0, 1, 2)
                + hash_trigram(pos, 1, 2, 3)
                + hash_trigram(pos, 2, 3, 4)
            )
            new_hash = pmod(
                full_hash
                - removed
                + hash_trigram(pos, 0, 1, 3)
                + hash_trigram(pos, 1, 3, 4),
                lit(_HASH_RANGE),
            )
            return when(pos + 4 < size(chars), new_hash).otherwise(full_hash)

        positions = sequence(lit(0), size(chars) - 3)
        zero = lit(0).cast("long")
        hash_sum = aggregate(
            positions,
            zero,
            lambda acc, pos: (acc + hash_trigram(pos, 0, 1, 2)) % _HASH_RANGE,
        )
        return let(
            hash_sum,
            lambda full_hash: array_distinct(
                transform(positions, lambda pos: hash_deletion(pos, full_hash))
            ),
        )

    return let(split(concat(lit("^^"), text, lit("$$")), ""), hash_variants)
