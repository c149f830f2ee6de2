"""Generic cleaning steps for string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.functions.text import MISSING_MARKERS, is_missing, strip


def sentinels_to_null(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    sentinels: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace missing-value sentinels with null. Applies to all string columns by default."""
    if columns is None:
        columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns(
        {name: when(~is_missing(col(name), sentinels), col(name)) for name in columns}
    )


def strip_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing whitespace from the given columns."""
    return rows.withColumns({name: strip(col(name)) for name in columns})
