"""Predict categories for ordered products that have none in the catalogue, so that their revenue can be reported."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, mode, regexp_extract_all

from tallyhouse.functions.text import normalize_for_comparison
from tallyhouse.products.catalogue import unlisted_products
from tallyhouse.sources.scratch import cached

_MAX_TRIGRAM_VOCAB_SIZE = 2**31 - 1


def predict_categories(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each product text without a categorised listing, with its orders and a ``predicted_category``.

    A text that is a listed name apart from case and padding takes that name's category. The others are classified by
    a logistic regression on their letter triples, which survive typos, trained on the catalogue.
    """
    labelled = products.dropna(subset=["product_name", "category"])
    examples = labelled.select(
        normalize_for_comparison(col("product_name")).alias("text"), "category"
    )
    unlabelled = unlisted_products(orders, labelled).withColumn(
        "text", normalize_for_comparison(col("product"))
    )
    category_lookup = examples.groupBy("text").agg(
        mode("category", deterministic=True).alias("listed_category")
    )
    return (
        _classify(unlabelled, examples.distinct())
        .join(category_lookup, "text", "left")
        .select(
            "product",
            "num_orders",
            coalesce("listed_category", "guess").alias("predicted_category"),
        )
    )


def _classify(unlabelled: DataFrame, examples: DataFrame) -> DataFrame:
    with cached(
        examples.withColumn("triples", _char_trigrams(col("text")))
    ) as training_df:
        min_category, max_category = training_df.agg(
            F.min("category"), F.max("category")
        ).first()
        if min_category == max_category:
            return unlabelled.withColumn("guess", lit(min_category).cast("string"))
        stages = [
            StringIndexer(inputCol="category", outputCol="label"),
            CountVectorizer(
                inputCol="triples",
                outputCol="features",
                binary=True,
                vocabSize=_MAX_TRIGRAM_VOCAB_SIZE,
            ),
            LogisticRegression(
                regParam=0.001, standardization=False, maxIter=30, tol=1e-3
            ),
        ]
        model = Pipeline(stages=stages).fit(training_df)
    predictions = model.transform(
        unlabelled.withColumn("triples", _char_trigrams(col("text")))
    )
    return IndexToString(
        inputCol="prediction", outputCol="guess", labels=model.stages[0].labels
    ).transform(predictions)


def _char_trigrams(text: Column) -> Column:
    return regexp_extract_all(
        concat(lit("  "), text, lit(" ")), lit(r"(?s)(?=(...))."), 1
    )
