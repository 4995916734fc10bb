"""Segment lots by daily utilization profile using k-means clustering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    lit,
    struct,
    when,
)

from curbrate.workspace import materialize

# Inclusive hour range of each period in a daily profile.
PERIODS = {
    "morning": (0, 9),
    "midday": (10, 13),
    "afternoon": (14, 17),
    "evening": (18, 23),
}

# Round profiles and centroids to this precision so summation order doesn't affect comparisons.
_DECIMALS = 12

Centroids = Sequence[Sequence[float]]


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each lot's mean utilization per period, using its overall mean for empty periods."""
    means = [
        coalesce(
            avg(when(hour("ts").between(*hours), col("utilization"))),
            avg("utilization"),
        ).alias(name)
        for name, hours in PERIODS.items()
    ]
    return readings.groupBy("lot_id").agg(*means)


def lot_segments(
    profiles: DataFrame, num_segments: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Add a `segment` to the output of `compute_daily_profiles`, numbered by ascending utilization.

    Runs Lloyd's algorithm, with one aggregation per iteration, until the fraction of reassigned
    lots is at most `tolerance`. Starts with one cluster and, while there are too few, seeds another
    at the farthest point of the cluster with the largest sum of squared distances. The algorithm
    is deterministic, so the result doesn't depend on partitioning.
    """
    point = array(*(F.round(name, _DECIMALS) for name in PERIODS))
    profiles = materialize(profiles.withColumn("point", point), "lot-profiles")
    # `prev_centroids` is set only if the previous iteration neither added nor dropped a cluster.
    prev_centroids = None
    centroids = [[0.0] * len(PERIODS)]
    while True:
        clusters = _aggregate_clusters(profiles, centroids, prev_centroids or centroids)
        num_lots = sum(c.lots for c in clusters)
        num_reassigned = sum(c.moved for c in clusters)
        if not clusters or (prev_centroids and num_reassigned <= tolerance * num_lots):
            return profiles.withColumn(
                "segment", _segment_label(prev_centroids or centroids)
            ).drop("point")
        means = [cluster.centre for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.is_mixed]
        if len(means) < num_segments and splittable:
            prev_centroids = None
            centroids = [*means, max(splittable, key=lambda c: c.scatter).farthest]
        else:
            prev_centroids = centroids if len(means) == len(centroids) else None
            centroids = means


def _squared_distances(centroids: Centroids) -> Column:
    def build_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(point[{i}] - {value!r}D, 2)" for i, value in enumerate(centroid)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _segment_label(centroids: Centroids) -> Column:
    sorted_centroids = sorted(centroids, key=sum)
    return lit([sorted_centroids.index(c) for c in centroids])[
        _nearest_centroid(centroids)
    ]


def _aggregate_clusters(
    profiles: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[Row]:
    """Assign lots to their nearest centroid and collect statistics for each non-empty cluster."""
    squared_distance = array_min(_squared_distances(centroids))
    means = [F.round(avg(name), _DECIMALS) for name in PERIODS]
    clusters = (
        profiles.withColumn("segment", _nearest_centroid(centroids))
        .groupBy("segment")
        .agg(
            count("*").alias("lots"),
            count_if(col("segment") != _nearest_centroid(prev_centroids)).alias(
                "moved"
            ),
            array(*means).alias("centre"),
            F.round(F.sum(squared_distance), _DECIMALS).alias("scatter"),
            F.max(struct(squared_distance, "point"))["point"].alias("farthest"),
            (F.min("point") != F.max("point")).alias("is_mixed"),
        )
    )
    return sorted(clusters.collect())
