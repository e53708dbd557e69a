"""Cluster samples on the x1 and x2 features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.learning.kmeans import (
    Clustering,
    Distance,
    fit_bisecting_kmeans,
    city_block,
    fit_kmeans,
    run_lloyd,
)
from tallyworks.operators.overall import create_small_dataframe
from tallyworks.plans.models.samples import read_samples
from tallyworks.registry import job

CLUSTER_FEATURES = ("x1", "x2")


@job
def kmeans_clusters(
    spark: SparkSession, data_dir: str, k: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means to convergence and return each sample's cluster, centroid and distance to that centroid."""
    points = read_samples(spark, data_dir, *CLUSTER_FEATURES)
    return (
        fit_kmeans(points, CLUSTER_FEATURES, k, seed)
        .label(points)
        .drop(*CLUSTER_FEATURES)
    )


@job
def bisecting_kmeans_clusters(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster samples with bisecting k-means, which is less sensitive to initialization than standard k-means.

    ``half_no`` is a sample's cluster after the first split, and ``trial_sse`` is the total sum of squared
    errors if that cluster were split again. The cluster with the lower value is split next.
    """
    points = read_samples(spark, data_dir, *CLUSTER_FEATURES)
    steps = fit_bisecting_kmeans(points, CLUSTER_FEATURES, k, seed)
    trial_sse = F.lit(steps[0].trial_sse).cast("array<double>")
    first_split = points.withColumn("half_no", steps[0].clustering.assignment)
    return (
        steps[-1]
        .clustering.label(
            first_split.withColumn("trial_sse", F.get(trial_sse, "half_no"))
        )
        .drop(*CLUSTER_FEATURES)
    )


@job
def kmeans_custom_distance(
    spark: SparkSession,
    data_dir: str,
    distance: Distance = city_block,
    start: Sequence[Sequence[float]] | None = None,
    k: int = 4,
    max_rounds: int = 20,
) -> DataFrame:
    """Run k-means with a custom distance function and initial centroids, which default to the first ``k`` samples."""
    points = read_samples(spark, data_dir, *CLUSTER_FEATURES)
    if start is None:
        first_points = points.orderBy("sample_id").select(*CLUSTER_FEATURES).take(k)
        start = first_points if len(first_points) == k else []
    return _build_cluster_table(
        spark, run_lloyd(points, CLUSTER_FEATURES, start, distance, max_rounds)
    )


@job
def bisecting_custom_distance(
    spark: SparkSession,
    data_dir: str,
    distance: Distance = city_block,
    k: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Run bisecting k-means with a custom distance function, initializing each split with random centroids.

    ``settled`` is false if a split stopped without converging because its cluster assignments were cycling.
    """
    clustering = fit_bisecting_kmeans(
        read_samples(spark, data_dir, *CLUSTER_FEATURES),
        CLUSTER_FEATURES,
        k,
        seed,
        distance,
    )[-1].clustering
    return _build_cluster_table(spark, clustering).withColumn(
        "settled", F.lit(clustering.settled)
    )


def _build_cluster_table(spark: SparkSession, clustering: Clustering) -> DataFrame:
    rows = [
        (index, *cluster.centre, cluster.n_rows, cluster.sse)
        for index, cluster in enumerate(clustering.clusters)
    ]
    schema = "cluster_no int, centre_x1 double, centre_x2 double, n_rows long, cluster_sse double"
    return create_small_dataframe(spark, rows, schema)
