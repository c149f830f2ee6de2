"""Parse whole CSV documents stored in a string column; ``from_csv`` only handles a single record.

Every quantifier is possessive, so matching takes linear time and constant stack space on input of any length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_BLANK_LINES = r"(?:[ \t]*+(?:[\r\n]|\z))*+"

# Only a leading quote opens a quoted field, so this pattern skips from quote to quote. Valid in both Java and Python.
CLOSED_QUOTES = rf'{_FIELD}(?:[^"]++|(?<![,\r\n])"|"{_QUOTED_TEXT}")*+'
FIRST_RECORD = rf"(?:[ \t]*+(?:[\r\n]|\Z))*+(?!\Z)({_RECORD})(?=[\r\n]|\Z)"


def quotes_are_closed(text: Column) -> Column:
    """Check whether every quoted field in the document has a closing quote."""
    return text.rlike(rf"\A{_BYTE_ORDER_MARK}{CLOSED_QUOTES}\z")


def split_records(text: Column) -> Column:
    """Split a document into records, dropping blank lines and record terminators. Stops at an unclosed quote."""
    record_pattern = (
        rf"\G{_BYTE_ORDER_MARK}{_BLANK_LINES}(?!\z)({_RECORD})(?=[\r\n]|\z)"
    )
    return regexp_extract_all(text, lit(record_pattern), 1)


def extract_quoted_record_tail(text: Column) -> Column:
    """For text starting inside a quoted field, extract through the record terminator; empty if there is none."""
    return regexp_extract(text, rf'\A{_QUOTED_TEXT}"[^,\r\n]*+(?:,{_FIELD})*+[\r\n]', 0)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(rf",({_FIELD})"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes, keeping any text after the closing quote."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*+)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def parse_first_record(text: str) -> tuple[list[str], str] | None:
    """Return the first record's values and the remaining text, or None if it is absent or has an unclosed quote."""
    record_match = re.match(FIRST_RECORD, text)
    if record_match is None:
        return None
    fields = re.findall(rf',(?:"({_QUOTED_TEXT})")?([^,]*+)', f",{record_match[1]}")
    return [quoted.replace('""', '"') + unquoted for quoted, unquoted in fields], text[
        record_match.end() :
    ]
