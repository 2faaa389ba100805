"""Cluster hosts by request behaviour using k-means."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.sources.scratch import checkpoint, materialize

logger = logging.getLogger(__name__)

_FEATURE_EXPRESSIONS = ("ln(hits)", "ln(endpoints)", "error_share", "non_get_share")


def build_host_profiles(requests: DataFrame) -> DataFrame:
    """Aggregate hits, distinct endpoints, error share and non-GET share per host."""
    return requests.groupBy("host").agg(
        F.count("*").alias("hits"),
        F.count_distinct("endpoint").alias("endpoints"),
        F.expr("count_if(status >= 400) / count(*) AS error_share"),
        F.expr("count_if(method <> 'GET') / count(*) AS non_get_share"),
    )


def cluster_hosts(
    requests: DataFrame, num_clusters: int = 5, max_runs: int = 4
) -> DataFrame:
    """Return ``build_host_profiles`` with a k-means ``cluster`` over the standardized features.

    Many hosts share a profile, so feature vectors are deduplicated and weighted by host count.
    K-means can converge to a poor local optimum, so it is rerun with a new seed while more than a
    third of the variance remains within clusters. The best of at most ``max_runs`` runs is used.
    """
    profiles = materialize(build_host_profiles(requests), "host-profiles")
    scaled_features, total_sum_squares = _standardize_features(profiles)
    if total_sum_squares == 0:
        return profiles.withColumn("cluster", F.lit(0))

    weighted_points = profiles.groupBy(scaled_features.alias("point")).agg(
        F.count("*").alias("hosts")
    )
    training_df = checkpoint(
        weighted_points.select(array_to_vector("point").alias("features"), "hosts")
    )
    models: list[KMeansModel] = []
    for seed in range(max_runs):
        k_means = KMeans(
            k=num_clusters, weightCol="hosts", predictionCol="cluster", seed=seed
        )
        models.append(k_means.setMaxIter(100).setTol(0.005).fit(training_df))
        if _get_training_cost(models[-1]) <= total_sum_squares / 3:
            break
    best_model = min(models, key=_get_training_cost)
    logger.info(
        "Share of the variance left within clusters: %.3f",
        _get_training_cost(best_model) / total_sum_squares,
    )
    return best_model.transform(
        profiles.withColumn("features", array_to_vector(scaled_features))
    ).drop("features")


def _standardize_features(profiles: DataFrame) -> tuple[Column, int]:
    """Return an array column of standardized features and their total sum of squares."""
    stat_exprs = [
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in map(F.expr, _FEATURE_EXPRESSIONS)
    ]
    host_count, *feature_stats = profiles.agg(F.count("*"), *stat_exprs).first()
    scaled_features = [
        (F.expr(feature_sql) - mean) / stddev
        for feature_sql, (mean, stddev, has_variance) in zip(
            _FEATURE_EXPRESSIONS, feature_stats, strict=True
        )
        if has_variance
    ]
    return F.array(*scaled_features), host_count * len(scaled_features)


def _get_training_cost(model: KMeansModel) -> float:
    return model.summary.trainingCost
