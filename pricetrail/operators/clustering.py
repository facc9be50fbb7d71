"""K-means with cluster count and convergence guarantees that MLlib alone does not provide."""

from __future__ import annotations

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    from_json,
    lit,
    sqrt,
    transform,
    zip_with,
)

from pricetrail.sources.scratch import checkpointed

Point = list[float]

# MLlib only provides the initial centroids. Refinement then continues until convergence.
_INIT_MAX_ITERATIONS = 300


def k_means(
    df: DataFrame, vector_col: str, k: int, tol: float = 1e-3, seed: int = 1
) -> DataFrame:
    """Add a zero-based ``cluster``, its size as ``members``, and the ``distance`` to its centroid.

    Produces exactly ``k`` non-empty clusters, or one per distinct vector if there are fewer. Each
    row's distance to its own centroid is within ``tol`` of its distance to the nearest centroid.
    """
    points = checkpointed(df)
    centroids = _initial_centroids(points, vector_col, k, tol, seed)
    while True:
        assigned = points.withColumn(
            "cluster", _nearest_centroid(vector_col, centroids)
        )
        clusters = _summarize_clusters(assigned, vector_col, centroids)
        means = [cluster.mean for cluster in clusters]
        splittable = [
            cluster for cluster in clusters if cluster.least != cluster.greatest
        ]
        max_shift = max(map(math.dist, means, centroids), default=0)
        if len(clusters) < k and splittable:
            largest = max(splittable, key=lambda cluster: cluster.members)
            means.remove(largest.mean)
            means += [largest.least, largest.greatest]
        elif len(means) == len(centroids) and max_shift <= tol / 2:
            cluster_id = col("cluster")
            size = lit([cluster.members for cluster in clusters]).cast("array<bigint>")[
                cluster_id
            ]
            distance = sqrt(_squared_distances(vector_col, means)[cluster_id])
            return assigned.withColumns({"members": size, "distance": distance})
        centroids = means


def _initial_centroids(
    points: DataFrame, vector_col: str, k: int, tol: float, seed: int
) -> list[Point]:
    distinct_sample = [
        row[0] for row in points.select(vector_col).distinct().take(k + 1)
    ]
    if len(distinct_sample) <= k or k == 1:
        return sorted(distinct_sample)[:k]
    features = points.select(array_to_vector(col(vector_col)).alias("features"))
    model = KMeans(k=k, seed=seed, tol=tol / 4, maxIter=_INIT_MAX_ITERATIONS).fit(
        features
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _summarize_clusters(
    assigned: DataFrame, vector_col: str, centroids: list[Point]
) -> list[Row]:
    """Collect each non-empty cluster's size and mean, min and max vector, sorted by cluster ID."""
    dimensions = range(len(centroids[0]) if centroids else 0)
    summary = assigned.groupBy("cluster").agg(
        count("*").alias("members"),
        array(*(avg(col(vector_col)[axis]) for axis in dimensions)).alias("mean"),
        F.min(vector_col).alias("least"),
        F.max(vector_col).alias("greatest"),
    )
    return sorted(summary.collect())


def _nearest_centroid(vector_col: str, centroids: list[Point]) -> Column:
    distances = _squared_distances(vector_col, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(vector_col: str, centroids: list[Point]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(vector_col, centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    return transform(centroid_array, squared_distance)
