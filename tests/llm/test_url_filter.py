import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm.pages.reputation import (
    compute_host_reputation,
    beta_lower_bound,
    estimate_prior_strength,
)
from tallyhouse.llm.pages.url_filter import classify_urls
from tallyhouse.llm.pages.urls import (
    extract_public_suffix,
    extract_registered_domain,
    extract_site,
)
from tallyhouse.llm.queries import URL_RULES
from tests.compare import assert_same_rows, collect_rows

# Synthetic hosts mapped to their (bad, good) page counts.
HOST_OUTCOMES = {
    **{f"h{i}.spam.example": (28, 2) for i in range(8)},
    **{
        f"h{i}.fine{domain}.example": (1 + i, 29 - i)
        for i in range(3)
        for domain in range(6)
    },
    **{f"www.junk{i}.test": (19, 1) for i in range(12)},
    "new.spam.example": (0, 0),
    "new.fine0.example": (0, 0),
    "unlucky.fine1.example": (2, 0),
    "hacked.fine2.example": (3000, 100),
    "www.new.test": (0, 0),
    "www.new.example": (0, 0),
}


def pages(spark, rows):
    urls, labels = zip(*rows) if rows else ((), ())
    columns = {
        "url": pa.array(urls, pa.string()),
        "is_bad": pa.array(labels, pa.bool_()),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def reputation(spark):
    rows = [
        (f"https://{host}/", label)
        for host, (n_bad, n_good) in HOST_OUTCOMES.items()
        for label in [True] * n_bad + [False] * n_good + [None]
    ]
    return compute_host_reputation(
        pages(spark, [*rows, (None, None)]).withColumn("site", lit("in the way"))
    )


def test_hosts_with_few_labels_shrink_towards_domain_and_suffix_priors(reputation):
    bad_rates = dict(collect_rows(reputation.select("site", "bad_rate")))
    assert bad_rates["new.spam.example"] > 0.7 and bad_rates["new.fine0.example"] < 0.2
    assert bad_rates["www.new.test"] > 0.7 and bad_rates["www.new.example"] < 0.4
    assert bad_rates["unlucky.fine1.example"] < 0.7
    assert (
        bad_rates["hacked.fine2.example"] > 0.95 and bad_rates["h0.fine2.example"] < 0.2
    )


def test_blocks_only_high_confidence_bad_hosts_unless_rules_override(spark, reputation):
    hosts = [
        "h0.spam.example",
        "me@H1.spam.example.:80",
        "hacked.fine2.example",
        "unlucky.fine1.example",
        "unheard.of",
    ]
    classified = classify_urls(
        pages(spark, [(f"http://{host}/x", None) for host in hosts]), reputation
    )
    assert [row.verdict for row in classified.collect()] == ["block"] * 3 + [
        "allow"
    ] * 2
    overridden = classify_urls(
        classified, reputation, {"h0.spam.example/x": "allow", "of/": "block"}
    )
    assert [row.verdict for row in overridden.collect()] == [
        "allow",
        "block",
        "block",
        "allow",
        "block",
    ]


def test_longest_matching_rule_takes_precedence(spark, either_size, reputation):
    long_text = "x" * 100_000
    expected = [
        (
            "https://WWW.Example.org/es/É?q#f",
            "www.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        *[("a://com/de/b://c", "com", "/de/b://c", "com/de/", "block")] * 2,
        ("http://Ü.telecom/de/", "Ü.telecom", "/de/", None, "allow"),
        (
            f"http://{long_text}.com/fr/\n{long_text}",
            f"{long_text}.com",
            f"/fr/\n{long_text}",
            "com/fr/",
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in (None, "", "example.org/es/")],
    ]
    classified = classify_urls(
        pages(spark, [(row[0], None) for row in expected]), reputation, URL_RULES
    )
    assert_same_rows(
        classified.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = [
        ("a.b.example.com", "example.com", "com"),
        ("www.example.co.uk:8080", "example.co.uk", "co.uk"),
        ("ann.github.io", "ann.github.io", "github.io"),
        ("192.0.2.1", "192.0.2.1", ""),
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
    ]
    site = extract_site(col("host"))
    hosts = spark.createDataFrame([row[:1] for row in expected], "host string")
    assert (
        collect_rows(
            hosts.select(
                "host",
                extract_registered_domain(site, extract_public_suffix(site)),
                extract_public_suffix(site),
            )
        )
        == expected
    )


def test_recovers_beta_prior_strength(spark):
    rng = np.random.default_rng(0)
    parent_ids = np.arange(6000) % 3
    sizes = rng.integers(1, 60, 6000)
    means = np.array([0.2, 0.5, 0.7])[parent_ids]
    bad_counts = rng.binomial(sizes, rng.beta(20 * means, 20 * (1 - means)))
    observations = spark.createDataFrame(
        pa.table(
            {
                "parent": parent_ids.astype(str),
                "n": sizes * 1.0,
                "bad": bad_counts * 1.0,
            }
        )
    )
    assert estimate_prior_strength(observations, "parent") == pytest.approx(20, rel=0.1)


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (0.1, 5.0),
        (2.0, 8.0),
        (5.0, 1.0),
        (6.0, 3.0),
        (40.0, 25.0),
        (3.0, 0.3),
        (1e9, 3e9),
    ]
    bounds = spark.createDataFrame(shapes, "a double, b double").select(
        beta_lower_bound(col("a"), col("b"), 0.95)
    )
    quantiles = [
        np.quantile(np.random.default_rng(0).beta(*shape, 200_000), 0.05)
        for shape in shapes
    ]
    assert [bound for (bound,) in collect_rows(bounds)] == pytest.approx(
        quantiles, abs=0.01
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(
        pages(spark, []), compute_host_reputation(pages(spark, []))
    ).isEmpty()
