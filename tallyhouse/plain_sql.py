"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each package keeps these in its ``sql`` folder. They favour clarity over speed, share no code with the Spark jobs and
are used to cross-check their results. ``${name}`` expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

# Maps a query to a differently named SQL statement that returns the same rows.
QUERY_ALIASES = {
    "cleaning_job": "clean_tables",
    "reporting_job": "report_figures",
    "full_refresh": "table_inventory",
    "csv_sink": "clean_orders",
    "stream_clean_orders": "clean_order_updates",
    "stream_regional_analysis": "regional_analysis",
    "stream_top_customers": "top_customers",
}

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def get_sql_for_query(query: str) -> str | None:
    """Return the reference SQL for the named query, or None if it has no SQL equivalent."""
    name = QUERY_ALIASES.get(query, query)
    return load_sql(name) if name in _SQL_FILES else None


def load_sql(name: str) -> str:
    """Load a SQL statement and expand its placeholders. It reads from views named after the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])}\n)", template)
