"""The four canonical order statuses and their aliases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lower, map_from_arrays, try_element_at

from tallyhouse.functions.text import normalize_for_comparison, text_array

COMPLETED = "completed"
PENDING = "pending"
CANCELLED = "cancelled"
REFUNDED = "refunded"

# Maps each canonical status to its lowercase aliases.
STATUS_ALIASES = {
    COMPLETED: ("completed", "complete", "done"),
    PENDING: ("pending", "in progress", "waiting"),
    CANCELLED: ("cancelled", "canceled", "cancel"),
    REFUNDED: ("refunded", "refund", "money back"),
}


def parse_status(
    text: Column, spellings: Mapping[str, Sequence[str]] = STATUS_ALIASES
) -> Column:
    """Map a string to its canonical status, ignoring case and surrounding whitespace; null if unrecognized."""
    status_by_alias = {
        alias: status for status, aliases in spellings.items() for alias in aliases
    }
    lookup = map_from_arrays(
        text_array(status_by_alias), text_array(status_by_alias.values())
    )
    # Few values are padded, so only strip whitespace when the first lookup misses.
    return coalesce(
        try_element_at(lookup, lower(text)),
        try_element_at(lookup, normalize_for_comparison(text)),
    )


def has_status(status: str) -> Column:
    """Check whether a cleaned order has the given status."""
    return col("status") == status
