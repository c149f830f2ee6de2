"""Allow or block URLs using explicit rules, falling back to host reputation when no rule matches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.llm.documents import make_temp_column_name
from tallyhouse.llm.pages.urls import extract_host, extract_path, extract_site
from tallyhouse.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"
MAX_BAD_RATE = 0.5


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = MAX_BAD_RATE,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` columns.

    ``rules`` maps patterns such as ``example.org/news/`` to a verdict. A pattern matches by path prefix on its host and
    all subdomains. The longest pattern takes precedence, with ties broken by the longer host. If no rule matches, a URL
    is blocked when its host's ``bad_rate_bound`` in ``reputation`` exceeds ``max_bad_rate``. Unknown hosts are allowed.

    A null ``url``, or one without ``://``, has an empty host and path and matches no rule. URL length is not limited.
    Rows are classified independently, so duplicates are preserved and empty input yields no rows.
    """
    rules = rules or {}
    if any(
        "/" not in pattern or verdict not in (ALLOW, BLOCK)
        for pattern, verdict in rules.items()
    ):
        raise ValueError("A rule maps 'host/path' to 'allow' or 'block'.")
    site_col = make_temp_column_name()
    rate_cols = ["bad_rate", "bad_rate_bound"]
    parsed_df = pages.drop(*rate_cols).withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    parsed_df = parsed_df.withColumns(
        {site_col: extract_site(col("host")), "rule": _match_longest_rule(rules)}
    )
    joined_df = (
        Lookup(reputation.select("site", *rate_cols), "site")
        .attach(parsed_df, on=[site_col])
        .drop(site_col)
    )

    blocked_by_rule = col("rule").isin(
        [pattern for pattern, verdict in rules.items() if verdict == BLOCK]
    )
    is_blocked = when(
        col("rule").isNull(), col("bad_rate_bound") > max_bad_rate
    ).otherwise(blocked_by_rule)
    return joined_df.withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    def matches(pattern: str) -> Column:
        host, slash, path = pattern.partition("/")
        return ((col("host") == host) | col("host").endswith(f".{host}")) & col(
            "path"
        ).startswith(slash + path)

    ranked_patterns = sorted(
        rules, key=lambda pattern: (len(pattern), pattern.index("/")), reverse=True
    )
    return coalesce(
        *[when(matches(pattern), pattern) for pattern in ranked_patterns],
        lit(None).cast("string"),
    )
