"""Main-text extraction for web pages by removing the template text repeated across each host's pages.

A suffix array over the token stream of a host's pages finds long substrings shared by many distinct pages. Large hosts
are split into shards, each with its own suffix array. Any substring that is frequent on the host is frequent in at
least one shard, so counting the per-shard candidates over all of the host's pages gives the same result as a single
host-wide suffix array. The visible text is shuffled once, and all steps reuse that shuffle.

On a large host, one section's sidebar can appear on many pages without repeating within any shard. For these hosts,
the hashes of all substrings outside articles are also counted across shards.

Repetition alone cannot detect the comments under one article or the menu of a single-page host, and cannot distinguish
a quotation from a template. Semantic markup is therefore used as well: blocks marked as boilerplate are dropped, and
blocks marked as article content use a stricter template threshold.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.batches import make_text_udf
from tallyhouse.llm.documents import sanitize_text, with_struct_fields
from tallyhouse.llm.pages.token_stream import (
    PARSED_PAGE_SCHEMA,
    TokenStream,
    parse_pages,
)
from tallyhouse.llm.pages.urls import extract_host
from tallyhouse.operators.lookup import HotKeys, Lookup
from tallyhouse.sources.scratch import stage

SHARD_BYTES = 2 << 20

# Minimum page counts for text to qualify as template, outside and inside a marked article respectively.
_MIN_PAGES, _MIN_PAGES_IN_ARTICLE = 2, 5
# Keep shards large enough that the per-shard threshold is at least this many pages, to limit spurious candidates.
_MIN_PAGES_IN_SHARD = 5


def extract_main_text(
    pages: DataFrame,
    length: int = 8,
    min_share: float = 0.02,
    min_share_in_article: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
    enough_pages: int = 100,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_template_words`` for each input row.

    The input needs ``page_id``, ``url`` and ``html`` columns. A sequence of ``length`` tokens (words and block
    boundaries) is template text if it occurs on at least ``min_share`` of the host's pages, or outside a marked article
    on at least ``enough_pages`` of them. Article text is removed only if it reaches ``min_share_in_article``.
    ``text`` is the remaining blocks in page order, joined by single spaces. Duplicate pages keep their text.

    Null or empty HTML yields empty text, and pages are never truncated. Null URLs are grouped as one host. IDs may be
    null, duplicate rows are preserved, empty input yields no rows, and other columns are ignored.
    """
    if length < 1 or not 0 < min_share <= min_share_in_article:
        raise ValueError(
            "length must be at least 1, and min_share between 0 and min_share_in_article."
        )
    if enough_pages < _MIN_PAGES:
        raise ValueError(f"enough_pages must be at least {_MIN_PAGES}.")
    pages = pages.select(
        "page_id",
        "url",
        sanitize_text("html").alias("html"),
        extract_host(col("url")).alias("host"),
    )
    host_lookup = Lookup(
        stage(
            _plan_host_shards(pages, min_share, min_share_in_article, shard_bytes),
            "hosts",
        ),
        "host",
    )
    parsed_df = with_struct_fields(
        pages,
        make_text_udf(parse_pages, PARSED_PAGE_SCHEMA)("html"),
        ["tokens", "zones"],
    ).drop("html")
    shards = (
        host_lookup.attach(parsed_df, hot=HotKeys(pages, "host"))
        .withColumn(
            "shard", pmod(xxhash64("page_id", "url", "tokens"), col("n_shards"))
        )
        .groupBy("host", "shard")
    )

    def find_candidates(shard: pa.Table) -> pa.Table:
        substrings = TokenStream(shard, length).repeats(
            shard["min_pages_in_shard"][0].as_py()
        )
        return _with_host_metadata(shard, substring=substrings)

    def count_candidate_pages(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        substrings = candidates["substring"].combine_chunks()
        return _with_host_metadata(
            candidates,
            substring=substrings,
            pages=TokenStream(shard, length).page_counts(substrings),
        )

    def extract_shard_text(shard: pa.Table, template: pa.Table) -> pa.Table:
        texts = pa.array([], pa.string())
        n_template_words = pa.array([], pa.int64())
        if len(shard):
            substrings = template["substring"].combine_chunks()
            page_counts = template["pages"].to_numpy()
            thresholds = (
                shard["min_pages"][0].as_py(),
                shard["min_pages_in_article"][0].as_py(),
            )
            texts, n_template_words = TokenStream(shard, length).main_texts(
                substrings, page_counts, *thresholds
            )
        return pa.table(
            {
                "page_id": shard["page_id"],
                "url": shard["url"],
                "text": texts,
                "n_template_words": n_template_words,
            }
        )

    candidate_schema = (
        "host string, n_shards bigint, min_pages bigint, substring bigint"
    )
    candidates_df = shards.applyInArrow(find_candidates, candidate_schema).distinct()
    candidates_by_shard = _replicate_across_shards(candidates_df).groupBy(
        "host", "shard"
    )
    counts_df = shards.cogroup(candidates_by_shard).applyInArrow(
        count_candidate_pages, f"{candidate_schema}, pages bigint"
    )
    frequent_by_share_df = (
        counts_df.groupBy(*candidates_df.columns)
        .agg(F.sum("pages").alias("pages"))
        .filter("pages >= min_pages")
    )
    frequent_by_count_df = _find_frequent_substrings(shards, length, enough_pages)
    template_df = (
        frequent_by_count_df.union(
            _replicate_across_shards(frequent_by_share_df).select(
                *frequent_by_count_df.columns
            )
        )
        .groupBy("host", "shard", "substring")
        .agg(F.max("pages").alias("pages"))
    )
    id_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in pages.select("page_id", "url").dtypes
    )
    output_schema = f"{id_schema}, text string, n_template_words bigint"
    extracted_df = shards.cogroup(template_df.groupBy("host", "shard")).applyInArrow(
        extract_shard_text, output_schema
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_words")


def _plan_host_shards(
    pages: DataFrame, min_share: float, min_share_in_article: float, shard_bytes: int
) -> DataFrame:
    """Compute the page-count thresholds and number of shards for each host."""

    def at_least(minimum: int, value: Column) -> Column:
        return greatest(lit(minimum), value)

    shards_by_size = ceil(col("bytes") / shard_bytes)
    shards_by_pages = floor(col("min_pages") / _MIN_PAGES_IN_SHARD)
    return (
        pages.groupBy("host")
        .agg(
            F.sum(octet_length("html")).alias("bytes"),
            at_least(_MIN_PAGES, ceil(count("*") * min_share)).alias("min_pages"),
            at_least(
                _MIN_PAGES_IN_ARTICLE, ceil(count("*") * min_share_in_article)
            ).alias("min_pages_in_article"),
        )
        .withColumn("n_shards", at_least(1, least(shards_by_size, shards_by_pages)))
        .withColumn("min_pages_in_shard", ceil(col("min_pages") / col("n_shards")))
        .drop("bytes")
    )


def _find_frequent_substrings(
    shards: GroupedData, length: int, enough_pages: int
) -> DataFrame:
    """Find substrings outside articles on at least ``enough_pages`` of a host's pages, one row per matching shard."""

    def count_substring_pages(shard: pa.Table) -> pa.Table:
        substrings = page_counts = pa.array([], pa.int64())
        # If min_pages <= enough_pages, the share-based pass already finds all of these substrings.
        if shard["min_pages"][0].as_py() > enough_pages:
            substrings, page_counts = map(
                pa.array, TokenStream(shard, length).outside_articles()
            )
        shard_keys = shard.select(["host", "shard"]).take(pa.repeat(0, len(substrings)))
        return shard_keys.append_column("substring", substrings).append_column(
            "pages", page_counts
        )

    return (
        shards.applyInArrow(
            count_substring_pages,
            "host string, shard bigint, substring bigint, pages bigint",
        )
        .withColumn(
            "pages", F.sum("pages").over(Window.partitionBy("substring", "host"))
        )
        .filter(col("pages") >= enough_pages)
    )


def _with_host_metadata(source: pa.Table, **columns: pa.Array) -> pa.Table:
    """Build a table from ``columns``, prepending the host metadata from the first row of ``source``."""
    table = pa.table(columns)
    metadata = source.select(["host", "n_shards", "min_pages"]).take(
        pa.repeat(0, len(table))
    )
    return pa.table(
        metadata.columns + table.columns, metadata.column_names + table.column_names
    )


def _replicate_across_shards(df: DataFrame) -> DataFrame:
    shard_ids = explode(sequence(lit(0), col("n_shards") - 1))
    return df.withColumn("shard", shard_ids)
