"""Cluster positions with k-means, using Euclidean distance in degrees.

MLlib's k-means ignores weights when initialising centroids. On per-cell counts, the many cells that hold a single
outlier would pull the centroids away from the few dense cells.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    desc,
    expr,
    floor,
    lit,
    log,
)

from millrace.functions.geo import STEPS_PER_DEGREE
from millrace.sources.workspace import materialize

Point = tuple[float, float]

_AXES = ("longitude", "latitude")
_CENTROID_SCHEMA = pa.schema(
    {
        "cluster": pa.int32(),
        "longitude": pa.float64(),
        "latitude": pa.float64(),
        "size": pa.int64(),
    }
)


def cluster_positions(
    positions: DataFrame, k: int, tolerance: float = 0.1
) -> DataFrame:
    """Return ``k`` centroids with their cluster ``size``, or one per distinct position if there are fewer.

    No cluster is empty, and every centroid lies within ``tolerance`` degrees of its cluster's mean. K-means
    first runs on grid cells, whose count is bounded regardless of input size. The centroids are then refined on
    the raw positions, which usually takes a single iteration.
    """
    positions = materialize(positions.select(*_AXES)).withColumn("size", lit(1))
    grid_keys = [floor(col(axis) * STEPS_PER_DEGREE) for axis in _AXES]
    cells = materialize(
        positions.groupBy(*grid_keys)
        .agg(*_centroid_aggregates())
        .select(*_AXES, "size")
    )

    centroids, _ = _run_kmeans(cells, [], k, tolerance)
    centroids, sizes = _run_kmeans(positions, centroids, k, tolerance)
    columns = [
        range(len(centroids)),
        [x for x, _ in centroids],
        [y for _, y in centroids],
        sizes,
    ]
    return positions.sparkSession.createDataFrame(
        pa.table(columns, schema=_CENTROID_SCHEMA)
    )


def _run_kmeans(
    points: DataFrame, centroids: list[Point], k: int, tolerance: float
) -> tuple[list[Point], list[int]]:
    """Run Lloyd's algorithm on weighted points, sampling new centroids for missing or empty clusters."""
    while True:
        while len(centroids) < k and (sampled := _sample_centroid(points, centroids)):
            centroids = [*centroids, sampled]
        if not centroids:
            return [], []
        means, sizes = _update_centroids(points, centroids)
        if (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= tolerance
        ):
            return centroids, sizes
        centroids = means


def _sample_centroid(points: DataFrame, centroids: list[Point]) -> Point | None:
    """Sample a non-centroid point with probability proportional to its size times squared distance (k-means++).

    A hash replaces the random draw, so sampling is deterministic across runs and task retries.
    """
    min_squared_distance = (
        array_min(_squared_distances(centroids)) if centroids else lit(1.0)
    )
    point_hash = F.hash(lit(len(centroids)), *(F.round(axis, 9) for axis in _AXES))
    exponential_sample = -log((point_hash + 0.5) / 2**32 + 0.5)
    scored = points.withColumn(
        "score", col("size") * min_squared_distance / exponential_sample
    )
    best = scored.orderBy(desc("score"), *_AXES).first()
    return (best.longitude, best.latitude) if best and best.score > 0 else None


def _update_centroids(
    points: DataFrame, centroids: list[Point]
) -> tuple[list[Point], list[int]]:
    """Return the means and sizes of non-empty clusters in ``centroids`` order. Ties go to the first centroid."""
    nearest = array_position("distances", array_min("distances"))
    with_distances = points.withColumn("distances", _squared_distances(centroids))
    clusters = sorted(
        with_distances.groupBy(nearest).agg(*_centroid_aggregates()).collect()
    )
    return [(row.longitude, row.latitude) for row in clusters], [
        row.size for row in clusters
    ]


def _centroid_aggregates() -> list[Column]:
    """Build weighted mean and size aggregates. Means are clamped to the input range so identical values stay exact."""
    means = [
        f"least(greatest(sum({axis} * size) / sum(size), min({axis})), max({axis})) AS {axis}"
        for axis in _AXES
    ]
    return [*map(expr, means), F.sum("size").alias("size")]


def _squared_distances(centroids: list[Point]) -> Column:
    distances = (
        f"pow(longitude - {x!r}D, 2) + pow(latitude - {y!r}D, 2)" for x, y in centroids
    )
    return expr(f"array({', '.join(distances)})")
