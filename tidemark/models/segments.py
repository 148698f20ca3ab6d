"""Segment users by request volume, error rate and response time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from tidemark.functions.measures import is_error
from tidemark.operators.selection import filter_not_null, filter_response_range
from tidemark.scratch import checkpoint_to_scratch

# Restart k-means with a new seed if more than this fraction of the variance is unexplained.
_ACCEPTABLE_SCORE = 0.45
_MAX_INITIALISATIONS = 5


def segment_users(logs: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster users with k-means on log-scaled volume, error rate and log-scaled mean latency.

    The three features are standardised across users so that they carry equal weight.
    """
    user_stats = checkpoint_to_scratch(
        filter_not_null(filter_response_range(logs), "user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("total_logs"),
            (count_if(is_error()) / count("*")).alias("error_rate"),
            avg("response_time_ms").alias("avg_response_time_ms"),
        )
    )
    features = [log("total_logs"), col("error_rate"), log1p("avg_response_time_ms")]
    num_users, *feature_stats = user_stats.select(
        count("*"),
        *[struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, feature_stats)
        if has_variance
    ]
    if not scaled_features:
        return user_stats.withColumn("segment", lit(0))

    points = user_stats.withColumn("features", array_to_vector(array(*scaled_features)))
    models = []
    for seed in range(_MAX_INITIALISATIONS):
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.02, predictionCol="segment"
        )
        models.append(kmeans.fit(points))
        if models[-1].summary.trainingCost <= _ACCEPTABLE_SCORE * num_users * len(
            scaled_features
        ):
            break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
