"""Parse, sum and compare monetary amounts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log10, when

# A decimal number with optional sign and exponent. A plain cast would also accept "12d", "0x1p3", "NaN" and "inf".
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)

# A median of medians of cent amounts has up to four decimal places; further digits in a sum are floating-point noise.
MONEY_DECIMALS = 4


def parse_amount(text: Column) -> Column:
    """Parse a string as a finite double, returning null if it is invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. NaN also fails, because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows that satisfy ``condition``, returning 0 if there are no values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def round_money(amount: Column | str) -> Column:
    """Round off floating-point noise so that rankings don't depend on summation order."""
    return F.round(amount, MONEY_DECIMALS)


def magnitude(amount: Column | str) -> Column:
    """Return an amount's order of magnitude in base 1000; never null.

    Sums that support retractions are bucketed by magnitude. In a single sum, an extreme outlier would absorb normal
    amounts through floating-point precision loss, and retracting the outlier would not restore them.
    """
    return coalesce(floor(log10(F.abs(amount)) / 3), lit(0)).alias("magnitude")
