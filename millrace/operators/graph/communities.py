"""Community detection by synchronous label propagation (Raghavan, Albert and Kumara, 2007)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nvl, struct, when

from millrace.operators.graph.links import (
    HUB_DEGREE,
    ITERATIONS_PER_PLAN,
    Links,
    symmetrize_edges,
)
from millrace.operators.joins import lookup_join
from millrace.sources.workspace import materialize


def label_propagation(
    edges: DataFrame, weight: Column, iterations: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return each vertex ``id`` with its ``community`` and ``community_size``.

    Each vertex starts with its own id as its label. An edge gives each endpoint ``weight`` votes for the other's
    label (self-loops count once). The label with the most votes wins, with ties broken by the lowest label.
    """
    weighted_edges = (
        symmetrize_edges(edges.select("src", "dst", weight.alias("votes")))
        .groupBy("src", "dst")
        .agg(F.sum("votes").alias("votes"))
    )
    adjusted_weight = when(col("src") == col("dst"), col("votes") / 2).otherwise(
        col("votes")
    )
    links = Links(weighted_edges, adjusted_weight, hub_degree)

    # The synthetic self-loop has no weight, so its label wins only if the vertex receives no other.
    negated_votes = (-nvl(F.sum("weight"), lit(0))).alias("votes_behind")
    top_label = F.min(struct("votes_behind", "community"))["community"].alias(
        "community"
    )
    labels = links.vertices().withColumn("community", col("id"))
    for iteration in range(1, iterations + 1):
        labels = (
            links.send(labels)
            .groupBy("id", "community")
            .agg(negated_votes)
            .groupBy("id")
            .agg(top_label)
        )
        if iteration % ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            labels = materialize(labels)
    sizes = labels.groupBy("community").agg(count("*").alias("community_size"))
    return lookup_join(labels, sizes, ["community"]).select(
        "id", "community", "community_size"
    )
