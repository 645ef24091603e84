"""Shortest and minimum-cost paths to a target. All searches run backwards from the target, one hop at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat,
    element_at,
    inline,
    lit,
    size,
    struct,
    when,
)

from millrace.operators.graph.links import ITERATIONS_PER_PLAN
from millrace.operators.graph.property_graph import Graph
from millrace.operators.joins import Lookup, fits_in_memory
from millrace.sources.workspace import materialize, release

# Approximate minimum number of edges that justifies a task in each hop.
_MIN_EDGES_PER_TASK = 50_000


def shortest_paths(edges: DataFrame, target: int | str, max_hops: int) -> DataFrame:
    """Return the ``distance`` and a shortest ``path`` to ``target`` for each other vertex ``id`` within ``max_hops``.

    Ties are broken in favour of the path through the lowest ids.
    """
    initial_value = struct(lit(0).alias("distance"), array("dst").alias("path"))
    candidate_value = struct(
        (col("best.distance") + 1).alias("distance"),
        concat(array("src"), "best.path").alias("path"),
    )
    return _relax(
        edges.select("src", "dst"), target, initial_value, candidate_value, max_hops
    ).select("id", "best.*")


def cheapest_routes(
    edges: DataFrame, cost: Column, target: int | str, max_hops: int
) -> DataFrame:
    """Return the minimum total ``cost`` from each other vertex ``id`` to ``target`` in at most ``max_hops`` edges."""
    weighted_edges = edges.select("src", "dst", cost.alias("cost"))
    return _relax(
        weighted_edges, target, lit(0.0), col("best") + col("cost"), max_hops
    ).toDF("id", "cost")


def _relax(
    edges: DataFrame,
    target: int | str,
    initial_value: Column,
    candidate_value: Column,
    max_hops: int,
) -> DataFrame:
    """Run Bellman-Ford relaxation: each vertex keeps its ``best`` value and propagates it only after an improvement.

    The frontier of improved vertices is materialized, and broadcast while small to avoid shuffling the edges. If the
    edges are small enough to broadcast, several hops share one query plan. The search ends when the frontier is empty.
    """
    valid_edges = Lookup.of(edges.dropna().filter(col("src") != target))
    edges, num_partitions = (
        valid_edges.table,
        valid_edges.measured["rows"] // _MIN_EDGES_PER_TASK + 1,
    )
    hops_per_plan = (
        ITERATIONS_PER_PLAN
        if fits_in_memory(edges.sparkSession, valid_edges.measured["bytes"])
        else 1
    )
    current = col("dst"), col("best"), lit(True).alias("known")
    candidate = (
        col("src").alias("dst"),
        candidate_value.alias("best"),
        lit(False).alias("known"),
    )
    best = F.min("best")
    previous_best = F.min(when(col("known"), col("best")))
    aggregates = best.alias("best"), (~best.eqNullSafe(previous_best)).alias("improved")

    def select_best(values: DataFrame) -> DataFrame:
        return values.coalesce(num_partitions).groupBy("dst").agg(*aggregates)

    def run_hops(values: DataFrame, hops_left: int) -> Lookup:
        """Finish the hop that produced ``values``, run as many more as fit in one query plan, and return the state."""
        state = select_best(values)
        for _ in range(min(hops_per_plan, hops_left) - 1):
            frontier = state.withColumn("via", when(col("improved"), col("dst")))
            reached = frontier.join(
                broadcast(edges.withColumnRenamed("dst", "via")), "via", "left"
            )
            state = select_best(
                reached.select(
                    inline(array(struct(*current), struct(*candidate)))
                ).dropna()
            )
        return Lookup.of(state, only=col("improved"))

    target_edges = edges.filter((col("dst") == target) & lit(max_hops > 0))
    state = run_hops(
        target_edges.withColumn("best", initial_value).select(*candidate), max_hops
    )
    for hops_left in range(max_hops - hops_per_plan, 0, -hops_per_plan):
        if not state.measured["rows"]:
            break
        previous = state.table
        state = run_hops(
            state.join_to(edges, ["dst"])
            .select(*candidate)
            .union(previous.select(*current)),
            hops_left,
        )
        release(previous)
    release(edges)
    return state.table.select(col("dst").alias("id"), "best")


def nearest_starts(
    graph: Graph, is_start: Column, is_target: Column, max_hops: int
) -> DataFrame:
    """Run a breadth-first search between two vertex predicates, stopping at the first depth that connects them.

    Returns one row per start ``id`` with a path of that length: the ``distance``, one such ``path``, and the
    ``target`` it leads to. The result is empty if no path of at most ``max_hops`` edges exists.
    """
    vertex_flags = materialize(
        graph.vertices.select(
            "id", is_start.alias("is_start"), is_target.alias("is_target")
        )
    )
    edges = materialize(graph.edges.select("src", "dst").distinct())
    found = bool_or("is_start")
    frontier = Lookup.of(
        vertex_flags.filter("is_target").select(
            "id", array("id").alias("path"), "is_start"
        ),
        found=found,
    )
    visited = frontier.table.select("id")
    for _ in range(max_hops):
        if frontier.measured["found"] or not frontier.measured["rows"]:
            break
        reached = (
            frontier.named("dst", "path", "is_start")
            .join_to(edges, ["dst"])
            .groupBy(col("src").alias("id"))
            .agg(F.min("path").alias("path"))
            .join(visited, "id", "left_anti")
            .join(vertex_flags, "id")
            .select("id", concat(array("id"), "path").alias("path"), "is_start")
        )
        frontier = Lookup.of(reached, found=found)
        visited = visited.union(frontier.table.select("id"))
    return frontier.table.filter("is_start").select(
        "id",
        element_at("path", -1).alias("target"),
        (size("path") - 1).alias("distance"),
        "path",
    )
