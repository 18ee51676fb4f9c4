"""Cluster sessions into light, moderate and hard using k-means on heart-rate mean and standard deviation.

MLlib's k-means uses random initialisation and can waste a cluster on a few outliers. Initialising from the
tertiles of mean heart rate makes the result reproducible and no worse than a plain tertile split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.plans.fitness import SESSION_START
from pulselake.storage.scratch import materialize

NUM_CLUSTERS = 3
# Training stops when at most this fraction of sessions changes cluster in an iteration.
CONVERGENCE_TOLERANCE = 0.005

Centroid = tuple[float, float]


def cluster_by_intensity(session_readings: DataFrame) -> DataFrame:
    """Return each session's `avg_bpm`, `sd_bpm` and `cluster`, numbered from 0 by ascending mean heart rate."""
    points_df = materialize(
        session_readings.groupBy(*SESSION_START).agg(
            F.avg("heartrate").alias("avg_bpm"),
            F.stddev_pop("heartrate").alias("sd_bpm"),
        )
    )
    return points_df.withColumn("cluster", _fit_kmeans(points_df))


def _distance_to_centroid(centre: Centroid) -> Column:
    return F.hypot(F.col("avg_bpm") - centre[0], F.col("sd_bpm") - centre[1])


def _nearest_centroid_index(centroids: list[Centroid]) -> Column:
    distances = F.array(*map(_distance_to_centroid, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_kmeans(points: DataFrame) -> Column:
    """Run Lloyd's algorithm, which always converges. Each iteration is one aggregation returning a row per cluster."""
    quantiles = points.approxQuantile(
        "avg_bpm", [i / NUM_CLUSTERS for i in range(1, NUM_CLUSTERS)], 1e-4
    )
    if not quantiles:
        return F.lit(0)
    prev_assignment = F.lit(-1)
    assignment = sum(
        (F.col("avg_bpm") > quantile).cast("int") for quantile in quantiles
    )
    while True:
        clusters = (
            points.groupBy(assignment.alias("cluster"))
            .agg(
                F.struct(F.avg("avg_bpm"), F.avg("sd_bpm")).alias("centre"),
                F.count("*").alias("size"),
                F.count_if(assignment != prev_assignment).alias("moved"),
            )
            .collect()
        )
        means = [tuple(row.centre) for row in sorted(clusters)]
        centroids = sorted(_reseed_empty_clusters(points, means))
        in_order = centroids == means and max(clusters).cluster == len(clusters) - 1
        if in_order and sum(
            row.moved for row in clusters
        ) <= CONVERGENCE_TOLERANCE * sum(row.size for row in clusters):
            return assignment
        prev_assignment = assignment
        assignment = _nearest_centroid_index(centroids)


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Reseed each empty cluster with the point farthest from its nearest centroid, while distinct points remain."""
    centroids = list(centroids)
    while len(centroids) < NUM_CLUSTERS:
        nearest_distance = F.array_min(F.array(*map(_distance_to_centroid, centroids)))
        distance, *point = points.agg(
            F.max(F.struct(nearest_distance, "avg_bpm", "sd_bpm"))
        ).first()[0]
        if distance < 1e-9:
            break
        centroids.append(tuple(point))
    return centroids
