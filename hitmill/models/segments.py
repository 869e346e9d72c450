"""Unsupervised segmentation of hosts by behaviour, using k-means clustering."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions import measures
from hitmill.workspace import materialize

log = logging.getLogger(__name__)

_MAGNITUDE_FEATURES = ("requests", "distinct_paths")
_RATIO_FEATURES = ("failed_requests", "head_requests", "page_views")


def host_behaviour_clusters(
    records: DataFrame,
    k: int = 5,
    max_attempts: int = 5,
    target_unexplained: float = 0.45,
) -> DataFrame:
    """Return each host's request counts and `cluster`, by volume, distinct paths and request mix.

    K-means can converge to a poor local optimum, so it runs with up to `max_attempts` seeds,
    stopping early once the fraction of variance unexplained is at most `target_unexplained`.
    """
    hosts = materialize(
        records.groupBy("host").agg(
            F.count("*").alias("requests"),
            F.count_distinct("path").alias("distinct_paths"),
            measures.count_failures().alias("failed_requests"),
            F.count_if(F.col("method") == "HEAD").alias("head_requests"),
            F.count("page").alias("page_views"),
        )
    )
    log_counts = [F.log1p(name) for name in _MAGNITUDE_FEATURES]
    ratios = [F.col(name) / F.col("requests") for name in _RATIO_FEATURES]
    features = F.array(*log_counts, *ratios)
    num_hosts, num_distinct_vectors = hosts.agg(
        F.count("*"), F.count_distinct(features)
    ).first()
    k = min(k, num_distinct_vectors)
    if k < 2:
        return hosts.withColumn("cluster", F.lit(0))

    vectorized = hosts.withColumn("traits", array_to_vector(features))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True).fit(
        vectorized
    )
    total_sum_squares = (num_hosts - 1) * scaler.std.numNonzeros()
    scaled = scaler.transform(vectorized)

    best_model, best_unexplained = None, float("inf")
    for seed in range(max_attempts):
        model = KMeans(k=k, seed=seed, tol=0.01, predictionCol="cluster").fit(scaled)
        if (
            unexplained := model.summary.trainingCost / total_sum_squares
        ) < best_unexplained:
            best_model, best_unexplained = model, unexplained
        if best_unexplained <= target_unexplained:
            break
    log.info(
        "%d clusters leave %.1f%% of the variance unexplained",
        k,
        100 * best_unexplained,
    )
    return best_model.transform(scaled).select(*hosts.columns, "cluster")
