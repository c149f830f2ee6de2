"""Hierarchical empirical Bayes estimates of each host's bad-page rate.

A host's rate is modelled as a draw from a beta distribution centred on its registered domain's rate. The domain's rate
is in turn centred on its public suffix's, and the suffix's on the global rate. The prior strength at each level is
estimated from all the data. Hosts with few labels are therefore shrunk towards their parent's rate, while hosts with
many stay close to their observed rate. Pages are aggregated per host before any shuffle, and all downstream tables
have one row per host, domain or suffix.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, greatest, lit

from tallyhouse.llm.pages.urls import (
    HOSTING_SUFFIXES,
    extract_host,
    extract_public_suffix,
    extract_registered_domain,
    extract_site,
)
from tallyhouse.operators.lookup import Lookup
from tallyhouse.sources.scratch import workspace

# Prior strength as a pseudo-count of pages: the fallback when it cannot be estimated, and the bounds on the estimate.
DEFAULT_STRENGTH = 10.0
WEAKEST = 1.0
STRONGEST = 1000.0

_LEVELS = ("site", "domain", "suffix", "web")
_GRID_POINTS = 129


def compute_host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = HOSTING_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate per ``site`` from each page's ``url`` and ``is_bad`` label (null if unlabelled).

    ``bad_rate`` is the posterior mean, and ``bad_rate_bound`` is the lower credible bound at the given confidence.
    Duplicate rows are counted separately, null URLs map to the empty site name, and empty input yields no rows.
    """
    site = extract_site(extract_host(col("url"))).alias("site")
    with workspace(pages.sparkSession, "reputation") as scratch:
        counts_df = (
            pages.select(site, "is_bad")
            .groupBy("site")
            .agg(
                count("is_bad").cast("double").alias("n"),
                count_if("is_bad").cast("double").alias("bad"),
            )
            .withColumn("suffix", extract_public_suffix(col("site"), suffixes))
            .withColumns(
                {
                    "domain": extract_registered_domain(col("site"), col("suffix")),
                    "web": lit(""),
                }
            )
        )
        level_stats = []
        for depth, (level, parent_col) in enumerate(pairwise(_LEVELS)):
            counts_df = scratch.stage(counts_df, level)
            strength = estimate_prior_strength(counts_df, parent_col)
            level_stats.append((counts_df, parent_col, strength))
            weighted_sums = [
                F.sum(col(name) * _effective_page_weight(strength)).alias(name)
                for name in ("n", "bad")
            ]
            counts_df = counts_df.groupBy(*_LEVELS[depth + 1 :]).agg(*weighted_sums)

        posterior_df = _with_beta_posterior(counts_df, lit(0.5), 2.0)
        for counts_df, parent_col, strength in reversed(level_stats):
            parent_df = posterior_df.select(
                parent_col,
                col("alpha").alias("parent_alpha"),
                col("beta").alias("parent_beta"),
            )
            # Leave each child's own pages out of its prior to avoid double counting.
            prior_bad = col("parent_alpha") - col("bad") * _effective_page_weight(
                strength
            )
            prior_total = (
                col("parent_alpha")
                + col("parent_beta")
                - col("n") * _effective_page_weight(strength)
            )
            joined_df = Lookup(scratch.stage(parent_df, parent_col), parent_col).attach(
                counts_df
            )
            posterior_df = _with_beta_posterior(
                joined_df, prior_bad / prior_total, strength
            )

        alpha, beta = col("alpha"), col("beta")
        reputation_df = posterior_df.select(
            "site",
            col("n").cast("long").alias("n_labelled"),
            (alpha / (alpha + beta)).alias("bad_rate"),
            beta_lower_bound(alpha, beta, confidence).alias("bad_rate_bound"),
        )
        return scratch.keep(reputation_df, "reputation")


def estimate_prior_strength(counts_df: DataFrame, parent_col: str) -> float:
    """Estimate the strength of the parent prior, in pages, from each child's ``bad`` count out of ``n``.

    The method-of-moments estimate is the binomial variance within children divided by the true variance between
    children of the same parent (Kleinman, 1973). Weights saturate with sample size so that no large child dominates.
    """
    n, rate = col("n"), col("bad") / col("n")
    weight = n / (n + DEFAULT_STRENGTH)

    def expected_sum_squares(variance: Column) -> Column:
        return F.sum(weight * variance) - F.sum(weight**2 * variance) / F.sum(weight)

    parent_stats_df = (
        counts_df.filter(n > 0)
        .groupBy(parent_col)
        .agg(
            (
                F.sum(weight * rate**2) - F.sum(weight * rate) ** 2 / F.sum(weight)
            ).alias("scatter"),
            expected_sum_squares(lit(1)).alias("per_spread"),
            expected_sum_squares(1 / n).alias("per_noise"),
            F.sum(weight * rate * (1 - rate)).alias("within"),
            F.sum(weight * (n - 1) / n).alias("freedom"),
        )
    )
    between_ss, between_coef, within_coef, within_ss, dof = (
        parent_stats_df.drop(parent_col).groupBy().sum().first()
    )
    if between_ss is None or min(between_coef, dof) < 1e-6:
        return DEFAULT_STRENGTH
    within_variance = within_ss / dof
    between_variance = (between_ss - within_coef * within_variance) / between_coef
    return (
        STRONGEST
        if between_variance <= 0
        else min(max(within_variance / between_variance, WEAKEST), STRONGEST)
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value that a Beta(alpha, beta) variable exceeds with probability ``confidence``."""

    def compute_quantiles(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        return pa.array(
            _beta_quantiles(
                alphas.to_numpy()[:, None], betas.to_numpy()[:, None], 1 - confidence
            )
        )

    return arrow_udf(compute_quantiles, "double")(alpha, beta)


def _beta_quantiles(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    """Approximate beta quantiles by numerical integration on a grid that is finest at the mode.

    Integration is over the log odds, where the density is smooth for any shape parameters.
    """
    stddev = np.sqrt(1 / a + 1 / b)
    grid_scale = np.minimum(stddev, 1)
    half_width = 10 * (stddev + stddev**2)
    grid = np.log(a / b) + grid_scale * np.sinh(
        np.arcsinh(half_width / grid_scale) * np.linspace(-1, 1, _GRID_POINTS)
    )
    log_density = a * grid - (a + b) * np.logaddexp(0, grid)
    density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
    areas = (density[:, 1:] + density[:, :-1]) * np.diff(grid)
    excess_area = areas.cumsum(axis=1) - probability * areas.sum(axis=1, keepdims=True)
    cell = np.arange(len(grid)), (excess_area >= 0).argmax(axis=1)
    log_odds = grid[:, 1:][cell] - np.diff(grid)[cell] * excess_area[cell] / areas[cell]
    return (1 + np.tanh(log_odds / 2)) / 2


def _effective_page_weight(strength: float) -> Column:
    """Return the weight of a child's page in its parent's estimate.

    Large children are downweighted because each child is only one draw from the parent distribution.
    """
    return (strength + 1) / (strength + col("n"))


def _with_beta_posterior(
    counts_df: DataFrame, prior_mean: Column, strength: float
) -> DataFrame:
    n_good = greatest(col("n") - col("bad"), lit(0.0))
    return counts_df.withColumns(
        {
            "alpha": strength * prior_mean + col("bad"),
            "beta": strength * (1 - prior_mean) + n_good,
        }
    )
