"""K-means client segmentation on the indicators, complementing the fixed health tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ModelSettings
from cardpulse.functions.aggregates import row_count
from cardpulse.models.examples import repartition_deterministically, build_training_set

NUM_CLUSTERS = 4

# K-means has converged when the centroids move by less than this many standard deviations.
_TOLERANCE = 0.002
_MAX_ITERATIONS = 200
# A standard deviation this small relative to the mean is floating-point error on a constant feature.
_MIN_RELATIVE_STDDEV = 1e-12


def aggregate_client_features(scored: DataFrame, settings: ModelSettings) -> DataFrame:
    """Return the count of complete rows and the mean of each feature per client."""
    examples = build_training_set(scored, settings, ["client_id"]).dropna(
        subset="client_id"
    )
    means = (F.avg(name).alias(name) for name in settings.features)
    return examples.groupBy("client_id").agg(row_count().alias("row_count"), *means)


def _standardise(name: str, mean: float, stddev: float) -> Column:
    return (
        (F.col(name) - mean) / stddev
        if stddev > abs(mean) * _MIN_RELATIVE_STDDEV
        else F.lit(0.0)
    )


def with_clusters(
    features_df: DataFrame, settings: ModelSettings, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add each client's ``cluster``. The input is read several times, so it should be cached or materialised.

    Features are standardised first; otherwise income, in rupees, would dominate the other features.
    """
    moments = (F.struct(F.avg(name), F.stddev_pop(name)) for name in settings.features)
    num_rows, *feature_stats = features_df.agg(row_count(), *moments).first()
    if not num_rows:
        return features_df.withColumn("cluster", F.lit(0))
    scaled_features = F.array(
        *(
            _standardise(name, *stats)
            for name, stats in zip(settings.features, feature_stats)
        )
    )
    vector_column = {"_point": array_to_vector(scaled_features)}
    k_means = KMeans(
        featuresCol="_point",
        predictionCol="cluster",
        k=num_clusters,
        # The block solver fails when there are fewer distinct points than centroids.
        solver="row",
        initSteps=num_clusters,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        seed=settings.seed,
    )
    model = k_means.fit(
        repartition_deterministically(features_df, ["client_id"], num_rows).withColumns(
            vector_column
        )
    )
    return model.transform(features_df.withColumns(vector_column)).drop("_point")


def cluster_centres(clustered: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each cluster's client count and its centroid in the original feature units."""
    means = (F.avg(name).alias(name) for name in features)
    return clustered.groupBy("cluster").agg(row_count().alias("clients"), *means)
