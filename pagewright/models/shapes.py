"""Clustering of loads by the shape of their progress curves, normalized for size and speed."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.functions.times import epoch_millis
from pagewright.operators.ordered import group_aggregate
from pagewright.operators.progress import line_ordering
from pagewright.schemas import DOUBLE, INT

# Percentages of a run's duration at which progress is sampled to build its shape features.
SHAPE_PERCENTS = (25, 50, 75)

_SHARE_COLUMNS = [f"share_{percent}" for percent in SHAPE_PERCENTS]

# K-means can produce an empty cluster, in which case it is retried with other initial centroids.
_MAX_KMEANS_ATTEMPTS = 10


def progress_shares(points: DataFrame) -> DataFrame:
    """Return the fraction of pages loaded at each sample point, per run with a positive rate."""
    progress = points.select(
        "run_id", "line_no", epoch_millis("ts").alias("ms"), "total_pages"
    )
    point = F.struct("line_no", "ms", "total_pages")
    first = F.col("first")
    last = F.col("last")
    with_bounds = line_ordering().scan(
        progress,
        first=group_aggregate(F.min, point),
        last=group_aggregate(F.max, point),
    )

    run_ms = last["ms"] - first["ms"]
    run_pages = last["total_pages"] - first["total_pages"]
    share = (F.col("total_pages") - first["total_pages"]) / run_pages
    elapsed_ms = F.col("ms") - first["ms"]
    shares = [
        F.max_by(
            share, F.when(100 * elapsed_ms <= percent * run_ms, F.col("line_no"))
        ).alias(name)
        for percent, name in zip(SHAPE_PERCENTS, _SHARE_COLUMNS)
    ]
    return (
        with_bounds.where((run_ms > 0) & (run_pages > 0)).groupBy("run_id").agg(*shares)
    )


def _centres(clustered: DataFrame) -> list[Row]:
    """Collect the small set of cluster centroids, ordered by each cluster's smallest run id."""
    mean = F.array(*map(F.avg, _SHARE_COLUMNS))
    centroids = clustered.groupBy("group").agg(
        F.min("run_id").alias("first_run"), mean.alias("mean")
    )
    return sorted(centroids.collect(), key=lambda row: row["first_run"])


def _fit_kmeans(runs: DataFrame, clusters: int) -> tuple[DataFrame, list[Row]]:
    if runs.select("shape").distinct().limit(clusters + 1).count() <= clusters:
        clustered = runs.withColumn("group", F.xxhash64("shape"))
        return clustered, _centres(clustered)
    vectors = runs.withColumn("features", array_to_vector(F.col("shape")))
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        k_means = KMeans(
            k=clusters, seed=attempt, initSteps=2 + attempt, maxIter=100, tol=0.0
        )
        clustered = k_means.setPredictionCol("group").fit(vectors).transform(vectors)
        if len(centroids := _centres(clustered)) == clusters:
            return clustered, centroids
    raise RuntimeError(
        f"K-means left a cluster empty in each of {_MAX_KMEANS_ATTEMPTS} starts"
    )


def cluster_shapes(shares: DataFrame, clusters: int = 4) -> DataFrame:
    """Add each run's ``cluster``, numbered from 1, and its ``distance`` to the cluster centroid."""
    runs = storage.materialize(shares).withColumn("shape", F.array(*_SHARE_COLUMNS))
    clustered, centroids = _fit_kmeans(runs, clusters)

    cluster = F.lit(None).cast(INT)
    distance = F.lit(None).cast(DOUBLE)
    for cluster_id, centroid in enumerate(centroids, start=1):
        in_cluster = F.col("group") == centroid["group"]
        squared_diffs = [
            (F.col(name) - mean) ** 2
            for name, mean in zip(_SHARE_COLUMNS, centroid["mean"])
        ]
        cluster = F.when(in_cluster, cluster_id).otherwise(cluster)
        distance = F.when(in_cluster, F.sqrt(sum(squared_diffs))).otherwise(distance)
    return clustered.select(
        "run_id", *_SHARE_COLUMNS, cluster.alias("cluster"), distance.alias("distance")
    )
