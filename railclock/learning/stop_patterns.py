"""Cluster stops by their time-of-day lateness profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, row_number

from railclock.functions.times import local_hour
from railclock.operators.delays import DELAY
from railclock.settings import TOLERANCE_SECONDS
from railclock.storage.scratch import materialize

BAND_HOURS = 4
NUM_CLUSTERS = 4
MOST_ITERATIONS = 500
SEEDS = range(20)


def late_shares(latest_df: DataFrame, tolerance: int = TOLERANCE_SECONDS) -> DataFrame:
    """Compute each stop's share of late arrivals per four-hour band of local time.

    Bands with no arrivals fall back to the stop's overall share.
    """
    arrivals = latest_df.select(
        "stop_id",
        floor(local_hour("predicted_arrival_time") / BAND_HOURS).alias("band"),
        (col(DELAY) > tolerance).cast("double").alias("late"),
    )
    shares = (
        expr(f"coalesce(avg(late) FILTER (WHERE band = {band}), avg(late))")
        for band in range(24 // BAND_HOURS)
    )
    return arrivals.groupBy("stop_id").agg(array(*shares).alias("late_shares"))


def cluster_stops(profiles: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add a k-means ``cluster_id`` to the output of :func:`late_shares`.

    Clusters are numbered in order of their smallest ``stop_id``. If there are at most
    ``num_clusters`` distinct profiles, each becomes its own cluster.
    """
    profiles = materialize(profiles)
    if profiles.select("late_shares").distinct().count() <= num_clusters:
        clustered = profiles.withColumn("cluster", col("late_shares"))
    else:
        features_df = profiles.withColumn("features", array_to_vector("late_shares"))
        clustered = _fit_kmeans_to_convergence(features_df, num_clusters).transform(
            features_df
        )
    cluster_ids = (
        clustered.groupBy("cluster")
        .agg(F.min("stop_id").alias("first_stop"))
        .withColumn("cluster_id", row_number().over(Window.orderBy("first_stop")) - 1)
    )
    return clustered.join(cluster_ids, "cluster").select(
        "stop_id", "late_shares", "cluster_id"
    )


def _fit_kmeans_to_convergence(
    features_df: DataFrame, num_clusters: int
) -> KMeansModel:
    """Fit k-means, retrying with new seeds until it converges with no empty clusters."""
    kmeans = KMeans(
        predictionCol="cluster", k=num_clusters, maxIter=MOST_ITERATIONS, tol=1e-9
    )
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_nonempty == num_clusters and model.summary.numIter < MOST_ITERATIONS:
            return model
    raise RuntimeError(
        f"k-means found no {num_clusters} clusters from {len(SEEDS)} starts"
    )
