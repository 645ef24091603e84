"""Exact triangle counts and clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    try_divide,
)

from millrace.operators.joins import Lookup
from millrace.sources.workspace import materialize


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``neighbour_count``, ``triangle_count`` and ``clustering`` per vertex ``id``, ignoring edge direction.

    ``clustering`` is the local clustering coefficient, or null for a vertex with fewer than two neighbours.

    Each edge is oriented towards its higher-degree endpoint. This bounds the out-degree by sqrt(2 * edge count),
    even for hubs, and each triangle is found once by intersecting the adjacency lists of one edge's endpoints.
    """
    undirected = materialize(
        edges.selectExpr("least(src, dst) AS a", "greatest(src, dst) AS b")
        .dropna()
        .distinct()
    )
    endpoints = undirected.select("*", explode(array("a", "b")).alias("id"))
    degrees = Lookup.of(
        endpoints.groupBy("id").agg(
            count_if(col("a") != col("b")).alias("neighbour_count")
        )
    )

    with_degrees = undirected.filter("a != b")
    for endpoint in ("a", "b"):
        with_degrees = degrees.named(endpoint, f"degree_{endpoint}").join_to(
            with_degrees, [endpoint]
        )
    oriented = materialize(
        with_degrees.selectExpr(
            "if(degree_a <= degree_b, a, b) AS low",
            "if(degree_a <= degree_b, b, a) AS high",
        )
    )
    adjacency = Lookup.of(
        oriented.groupBy("low").agg(collect_list("high").alias("onward"))
    )
    for endpoint in ("low", "high"):
        oriented = adjacency.named(endpoint, f"from_{endpoint}").join_to(
            oriented, [endpoint]
        )

    triangles = oriented.select(
        "low", "high", explode(array_intersect("from_low", "from_high")).alias("third")
    )
    counts = (
        triangles.select(explode(array("low", "high", "third")).alias("id"))
        .groupBy("id")
        .count()
    )
    degree = col("neighbour_count")
    triangle_count = coalesce("count", lit(0))
    clustering = try_divide(2 * triangle_count, degree.cast("double") * (degree - 1))
    vertex_stats = degrees.table.join(counts, "id", "left")
    return vertex_stats.select(
        "id",
        degree,
        triangle_count.alias("triangle_count"),
        clustering.alias("clustering"),
    )
