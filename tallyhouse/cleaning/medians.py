"""Impute missing order amounts with exact medians."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.schemas import NUMBER, TEXT, make_schema
from tallyhouse.sources.scratch import workspace

_MEDIAN_QUANTILE = {"median_amount": 0.5}
_MEDIANS_SCHEMA = make_schema(product=TEXT, median_amount=NUMBER)


@dataclass(frozen=True)
class Medians:
    """Imputation values for missing amounts: a ``median_amount`` per product, and an overall median as a fallback."""

    by_product: Lookup
    overall: float | None

    def save(self, path: str, mode: str = "errorifexists") -> None:
        """Save the medians, so that later batches and restarted streams impute the same values."""
        product_medians = self.by_product.rows
        overall_median = product_medians.sparkSession.range(1).select(
            lit(None).cast(TEXT), lit(self.overall).cast(NUMBER)
        )
        product_medians.union(overall_median).write.mode(mode).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Medians:
        """Read medians stored by :meth:`save`."""
        df = spark.read.schema(_MEDIANS_SCHEMA).parquet(path)
        is_overall = col("product").isNull()
        return cls(
            Lookup(df.filter(~is_overall), "product"),
            df.filter(is_overall).first().median_amount,
        )


def amount_frequencies(orders: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Count orders (``frequency``) by product and amount (``value``, null if the amount is missing).

    Prices repeat, so the result grows more slowly than the orders, and a high-volume product is spread over many tasks.
    """
    grouped = orders.filter(col("product").isNotNull()).groupBy(
        "product", col("amount").alias("value")
    )
    return grouped.agg(count("*").alias("frequency"), *extra_aggregates)


def compute_medians(orders: DataFrame) -> Medians:
    """Compute the medians in a single pass over typed orders of all statuses.

    The overall median is computed over orders with a product, after imputing their missing amounts by product median.
    """
    value = col("value")
    frequency = col("frequency")
    observation = Observation()
    with workspace(orders.sparkSession, "medians") as scratch:
        frequencies = scratch.stage(
            amount_frequencies(orders).observe(observation, count("*").alias("rows")),
            "frequencies",
        )
        num_rows = observation.get["rows"]
        non_null = frequencies.filter(value.isNotNull())
        by_product = Lookup.staged(
            exact_quantiles(non_null, ["product"], _MEDIAN_QUANTILE, num_rows),
            "product",
        )

        imputed = by_product.attach(frequencies.filter(value.isNull()), "inner", hot=())
        combined = non_null.select(value, frequency).union(
            imputed.select("median_amount", frequency)
        )
        return Medians(
            by_product,
            exact_quantiles(combined, [], _MEDIAN_QUANTILE, num_rows)
            .first()
            .median_amount,
        )


def fill_amounts(
    orders: DataFrame, medians: Medians, keep_ungrouped: bool = False
) -> DataFrame:
    """Impute missing amounts with the product median, falling back to the overall median."""
    return fill_amounts_with_source(orders, medians, keep_ungrouped).drop(
        "amount_source"
    )


def fill_amounts_with_source(
    orders: DataFrame, medians: Medians, keep_ungrouped: bool = False
) -> DataFrame:
    """Impute missing amounts and record the source of each amount in ``amount_source``.

    An order without a product gets the overall median even if it has an amount, unless ``keep_ungrouped`` is set.
    """
    has_usable_amount = col("amount").isNotNull()
    if not keep_ungrouped:
        has_usable_amount &= col("product").isNotNull()
    return fill_from_product_medians(orders, medians).withColumns(
        {
            "amount": when(has_usable_amount, col("amount")).otherwise(
                lit(medians.overall).cast(NUMBER)
            ),
            "amount_source": when(has_usable_amount, col("amount_source")).otherwise(
                "overall_median"
            ),
        }
    )


def fill_from_product_medians(orders: DataFrame, medians: Medians) -> DataFrame:
    """Impute missing amounts for products that have a median, and add ``amount_source``."""
    has_amount = col("amount").isNotNull()
    if medians.by_product.is_small:
        joined = medians.by_product.attach(orders)
    else:
        # This join requires a shuffle, so limit it to the few orders with a missing amount.
        missing_amounts = medians.by_product.attach(orders.filter(~has_amount))
        joined = orders.filter(has_amount).unionByName(
            missing_amounts, allowMissingColumns=True
        )
    source = when(has_amount, "stated").when(
        col("median_amount").isNotNull(), "product_median"
    )
    imputed = joined.withColumns(
        {"amount": coalesce("amount", "median_amount"), "amount_source": source}
    )
    return imputed.drop("median_amount")
