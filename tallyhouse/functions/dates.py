"""Mixed-format date parsing and calendar month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    format_string,
    instr,
    lit,
    make_date,
    month,
    substring,
    substring_index,
    when,
    year,
)

# Date formats used by the source systems: 2024-01-15, 15/01/2024 and 01-15-2024, with or without leading zeros.
DATE_FORMAT_PATTERNS = {
    "ymd": r"(?!0000)\d\d\d\d-\d\d?-\d\d?",
    "dmy": r"\d\d?/\d\d?/(?!0000)\d\d\d\d",
    "mdy": r"\d\d?-\d\d?-(?!0000)\d\d\d\d",
}


def detect_date_format(text: Column) -> Column:
    """Return the name of the format that the string matches, without checking that the date is valid."""
    return coalesce(
        *[
            when(text.rlike(rf"\A{pattern}\z"), name)
            for name, pattern in DATE_FORMAT_PATTERNS.items()
        ]
    )


def parse_date(text: Column) -> Column:
    """Parse a date that fully matches one of :data:`DATE_FORMAT_PATTERNS`, returning null if it is invalid.

    The fields are put in ISO order and cast once, which is cheaper than trying each format in turn and does not
    depend on the session's parser policy.
    """
    part = substring_index
    dmy_as_iso = concat_ws(
        "-", part(text, "/", -1), part(part(text, "/", 2), "/", -1), part(text, "/", 1)
    )
    mdy_as_iso = concat_ws("-", part(text, "-", -1), part(text, "-", 2))
    iso = (
        when(instr(text, "-") == 5, text)
        .when(text.contains("/"), dmy_as_iso)
        .otherwise(mdy_as_iso)
    )
    return when(
        text.rlike(rf"\A(?:{'|'.join(DATE_FORMAT_PATTERNS.values())})\z"), iso
    ).try_cast("date")


def year_month(date: Column) -> Column:
    """Format a date as YYYY-MM."""
    return substring(date.cast("string"), 1, len("YYYY-MM"))


def month_index(date: Column) -> Column:
    """Convert a date to a sequential index for month arithmetic. A YYYY-MM string can be cast to a date first."""
    return year(date) * 12 + month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def month_label(index: Column) -> Column:
    """Format a :func:`month_index` as YYYY-MM, even beyond the maximum supported year."""
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timezone-naive timestamps, rounded towards negative infinity."""
    return floor((end - start).cast("decimal(20,6)")).cast("long")
