import html
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.pages.extraction import extract_main_text
from tallyhouse.llm.pages.markup import FURNITURE, extract_visible_blocks
from tallyhouse.llm.pages.suffix_array import (
    find_repeated_substrings,
    build_suffix_array,
)
from tallyhouse.llm.queries import main_texts
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import generate_text

TOP = generate_text(1, 12)
BOTTOM = generate_text(2, 9)
PLEA = generate_text(3, 10)


def run_extraction(spark, rows, **options):
    pages = spark.createDataFrame(
        [row[:3] for row in rows], "page_id long, url string, html string"
    )
    pages = pages.withColumns(
        dict.fromkeys(["host", "text", "shard", "tokens"], lit("in the way"))
    )
    return extract_main_text(pages, **options)


def assert_extracts(spark, rows, **options):
    """Assert that each (page_id, url, html, expected_text) row yields its expected text."""
    result = run_extraction(spark, rows, **options).drop("n_template_words")
    assert_same_rows(
        result, [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None)
def test_suffix_array_is_sorted_lexicographically(tokens):
    assert build_suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@given(
    st.lists(
        st.lists(st.integers(0, 1), min_size=1, max_size=12), min_size=1, max_size=5
    ),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_repeated_substrings_and_page_counts_match_brute_force(pages, length):
    occurrences = defaultdict(list)
    for page_id, page in enumerate(pages):
        for start in range(len(page) - length + 1):
            occurrences[tuple(page[start : start + length])].append(page_id)
    tokens = np.concatenate(pages)
    page_ids = np.repeat(range(len(pages)), list(map(len, pages)))
    actual = [
        (tuple(tokens[start : start + length]), count)
        for start, count in zip(*find_repeated_substrings(tokens, page_ids, length))
    ]
    assert sorted(actual) == sorted(
        (ngram, len(set(ids))) for ngram, ids in occurrences.items() if len(ids) > 1
    )


@pytest.mark.parametrize(
    "markup, texts",
    [
        (
            "<p>a &amp;amp; <b>b</b>c\n d<br>e&#233;&nbsp;&lt;p&gt;",
            ["a &amp; bc d", "eé <p>"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c -->one < two",
            ["one < two"],
        ),
        (
            '<a title="a > b">menu</a><p class="ad">buy<p>kept <a href=x>link</a></div>',
            ["kept link"],
        ),
        (
            "<nav>m<article>teaser</article></nav><div id=comments><article>me too</article></div>",
            [],
        ),
        (
            "<form><label>x</label><article><header>Head</header>body<footer>by</footer></article>",
            ["Head", "body"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar">a<span hidden>b</span> c<svg/> d',
            ["a c d"],
        ),
        ("<ul><li class=promo>a<li>b</ul><!-- open", ["b"]),
        ("&#" + "9" * 5000 + ";&#000000000065;", ["\ufffdA"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a " * 20_000, ["deep"]),
    ],
    ids=range(9),
)
def test_extracts_visible_blocks_from_html(markup, texts):
    assert [
        text for zone, text in extract_visible_blocks(markup) if zone != FURNITURE
    ] == texts


@pytest.mark.parametrize("shard_bytes", [10**9, 1], ids=["whole", "sharded"])
def test_detects_boilerplate_by_repetition_without_semantic_tags(spark, shard_bytes):
    frequent = generate_text(4, 10)
    rare = generate_text(5, 10)
    rows = []
    for page_id in range(200):
        article = f"The {page_id} {generate_text(100 + page_id, 30)} {page_id}"
        extra = frequent if page_id < 20 else rare if page_id < 39 else ""
        page = f"<div>{TOP}</div><div>{article} {PLEA}</div><div>{extra}</div><div>{BOTTOM}</div>"
        rows.append(
            (
                page_id,
                f"https://a.example/{page_id}",
                page,
                f"{article} {rare}" if extra == rare else article,
            )
        )
    rows.append((200, "https://b.example/", f"<div>{TOP}</div>", TOP))
    assert_extracts(spark, rows, min_share=0.1, shard_bytes=shard_bytes)


@pytest.mark.parametrize(
    "enough, options",
    [(100, {}), (100, {"shard_bytes": 1}), (3, {"shard_bytes": 1, "enough_pages": 3})],
    ids=["whole", "sharded", "fewer-pages-than-shards"],
)
def test_removes_sidebar_from_small_section_of_large_host(spark, enough, options):
    sidebar = generate_text(4, 10)
    quote = generate_text(5, 10)
    duplicate_text = generate_text(6, 40)
    rows = []
    for page_id in range(6000):
        text = (
            f"{page_id} {quote} {quote} {page_id}"
            if enough < page_id < 2 * enough
            else f"{page_id} own {page_id}"
        )
        page = f"<div>{TOP}</div><div>{text}</div><div>{sidebar * (page_id < enough)}</div>"
        rows.append((page_id, f"https://a.example/{page_id}", page, text))
    rows += [
        (
            6000,
            "https://a.example/copy",
            f"<div>{TOP}</div><div>{duplicate_text} {TOP}</div>",
            duplicate_text,
        )
    ] * 110
    assert_extracts(spark, rows, **options)


def test_removes_per_language_notices_from_main_element(spark):
    texts = [f"{i} {generate_text(i, 20)} {i}" for i in range(10, 22)]
    pages = [
        f"<main><p>{notice}</p><p>{text}</p></main>"
        for notice, text in zip([TOP, BOTTOM, PLEA] * 4, texts)
    ]
    assert_extracts(
        spark,
        [(1, "http://a.example/", page, text) for page, text in zip(pages, texts)],
    )


def test_removes_article_text_only_if_repeated_on_nearly_all_pages(spark):
    texts = [
        f"{i} {generate_text(i, 20)}" + f" {BOTTOM}" * (i % 2) + f" {i}"
        for i in range(10, 20)
    ]
    page = "unmarked {0}<article><p>{0}</p><p>" + PLEA + "</p></article>"
    assert_extracts(
        spark, [(1, "http://a.example/", page.format(text), text) for text in texts]
    )


def test_preserves_text_of_duplicate_and_edge_case_pages(spark, nothing_is_small):
    duplicate_text = generate_text(6, 40)
    long_text = generate_text(7, 60_000)
    rows = [
        *[(1, "http://a.example/", f"<p>{TOP}<p>{duplicate_text}", duplicate_text)] * 3,
        (
            2,
            "http://A.example/",
            f"<p>{TOP}<p>{duplicate_text} edited",
            f"{duplicate_text} edited",
        ),
        (3, "http://a.example/", f"<p>{TOP}<p>{long_text}", long_text),
        (4, "http://a.example/", None, ""),
        (None, None, "plain \U0001f600", "plain \U0001f600"),
        (5, "no address", "", ""),
        (6, "http://b.example", "<nav>menu</nav>", ""),
    ]
    assert_extracts(spark, rows)
    assert_extracts(spark, [])


def test_extracts_sample_articles_and_parses_html_once(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected.append(
            (
                page["page_id"],
                " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()),
            )
        )
    result = main_texts(spark, sample_dir).select("page_id", "text")
    assert_same_rows(result, expected)
    assert (
        get_physical_plan(result)
        .partition("== Initial Plan ==")[0]
        .count("ArrowEvalPython")
        == 1
    )
