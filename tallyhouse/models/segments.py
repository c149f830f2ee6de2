"""Behavioural segmentation of buyers using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, greatest, lit, log1p

from tallyhouse.sources.scratch import cached

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("recency_days", "num_orders", "total_spend")

# A poor initialization can leave a cluster empty; the next seed is tried only in that case.
_SEEDS = (1, 2, 3)


def segment_buyers(buyers: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each buyer's ``segment``, numbered from 0 in ascending order of spend.

    The features are long-tailed, so they are log-transformed and standardized before clustering.
    """
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))
    log_features = array(*[log1p(greatest(name, lit(0))) for name in FEATURE_COLUMNS])
    assembled = buyers.withColumn("traits", array_to_vector(log_features))
    scaled = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    with cached(scaled.select("features")) as train:
        model = _fit_kmeans(train, num_segments)

    centroid_spends = [
        centroid[FEATURE_COLUMNS.index("total_spend")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(scaled).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )


def _fit_kmeans(train: DataFrame, num_segments: int) -> KMeansModel:
    for seed in _SEEDS:
        model = KMeans(k=num_segments, seed=seed, tol=0.01, maxIter=100).fit(train)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model
