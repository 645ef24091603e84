"""Strongly connected components (SCCs) by forward-backward search and splitting (Hong, Rodia and Olukotun, 2013)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    xxhash64,
)

from millrace.operators.graph.components import connected_components
from millrace.operators.joins import Lookup
from millrace.operators.tasks import in_parts, runs_in_tasks
from millrace.sources.workspace import materialize, materialize_with_metrics, release

# Maximum number of edges in a weakly connected subgraph that a single task solves locally.
TASK_EDGES = 200_000


def strong_components(edges: DataFrame, max_local_edges: int = TASK_EDGES) -> DataFrame:
    """Return each vertex ``id`` with its ``component``, the lowest id in its SCC.

    The graph is split into weakly connected subgraphs, and those with up to ``max_local_edges`` edges are solved
    within a task. In each larger subgraph, a search from a pivot finds its forward and backward reachable sets. Their
    intersection is an SCC, and no other SCC crosses the boundary of either set, so the subgraph can be split further.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    vertices = edges.select(explode(array("src", "dst")).alias("id")).dropna()
    components = vertices.select("id", col("id").alias("component"))
    remaining = edges.where("src != dst")
    while not remaining.isEmpty():
        subgraphs = Lookup.of(
            connected_components(remaining).selectExpr(
                "id AS src", "component AS piece"
            )
        )
        tagged = subgraphs.join_to(remaining, ["src"])
        sizes = Lookup.of(
            tagged.groupBy("piece").agg(
                (count("*") > max_local_edges).alias("is_large")
            )
        )
        tagged, metrics = materialize_with_metrics(
            sizes.join_to(tagged, ["piece"]), large=bool_or("is_large")
        )
        components = components.union(
            _find_components_locally(tagged.where("NOT is_large"))
        )
        if not metrics["large"]:
            break
        pivot_components, remaining = _split_at_pivots(tagged.where("is_large"))
        components = components.union(pivot_components)
    return components.groupBy("id").agg(F.min("component").alias("component"))


def _split_at_pivots(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the SCC of each subgraph's pivot, and the edges that may belong to other SCCs.

    The pivot is the source of a pseudorandom edge, so it most likely lies in the subgraph's largest SCC.
    """
    pivots = edges.groupBy("piece").agg(
        min_by("src", xxhash64("piece", "src", "dst")).alias("id")
    )
    adjacency = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, id, next)"
    )
    initial_frontier = pivots.selectExpr(
        "explode(array(true, false)) AS forward", "id", "piece", "true AS is_new"
    )
    reached = Lookup.of(initial_frontier, only=col("is_new"))
    while reached.measured["rows"]:
        visited = reached.table
        neighbours = reached.join_to(adjacency, ["forward", "id"]).selectExpr(
            "forward", "next AS id", "piece", "is_new"
        )
        combined = neighbours.unionByName(visited.withColumn("is_new", lit(False)))
        deduplicated = combined.groupBy("forward", "id", "piece").agg(
            bool_and("is_new").alias("is_new")
        )
        reached = Lookup.of(deduplicated, only=col("is_new"))
        release(visited)

    # ``side`` is a bitmask: 1 if the vertex is reachable from the pivot, 2 if it can reach the pivot, and 3 if both.
    reachability = Lookup.of(
        reached.table.groupBy("id", "piece").agg(expr("sum(if(forward, 1, 2)) AS side"))
    )
    scc_vertices = reachability.table.where("side = 3")
    component_ids = Lookup.of(
        scc_vertices.groupBy("piece").agg(F.min("id").alias("component"))
    )
    for endpoint in ("src", "dst"):
        edges = reachability.named(
            endpoint, f"{endpoint}_piece", f"{endpoint}_side"
        ).join_to(edges, [endpoint], "left")
    remaining = edges.where("src_side <=> dst_side AND NOT src_side <=> 3").select(
        "src", "dst"
    )
    return component_ids.join_to(scc_vertices, ["piece"]).select(
        "id", "component"
    ), materialize(remaining)


def _find_components_locally(edges: DataFrame) -> DataFrame:
    def solve_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row for batch in batches for row in batch.itertuples(index=False, name=None)
        )
        component_mappings = (
            _tarjan(row[1:] for row in subgraph)
            for _, subgraph in groupby(rows, itemgetter(0))
        )
        for chunk in in_parts(component_mappings, TASK_EDGES):
            yield pd.DataFrame(
                [item for mapping in chunk for item in mapping.items()],
                columns=["id", "component"],
            )

    id_type = edges.schema["src"].dataType.simpleString()
    partitioned_edges = (
        edges.select("piece", "src", "dst")
        .repartition("piece")
        .sortWithinPartitions("piece")
    )
    return partitioned_edges.mapInPandas(
        solve_partition, f"id {id_type}, component {id_type}"
    )


@runs_in_tasks
def _tarjan(edges: Iterable[tuple]) -> dict:
    """Map each vertex to the lowest vertex in its SCC, using an iterative version of Tarjan's algorithm."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    component, lowlink, scc_stack = {}, {}, []

    def visit(vertex) -> tuple:
        lowlink[vertex] = len(scc_stack)
        scc_stack.append(vertex)
        return vertex, lowlink[vertex], iter(adjacency.get(vertex, ()))

    for root in adjacency:
        dfs_stack = [] if root in lowlink else [visit(root)]
        while dfs_stack:
            vertex, stack_index, neighbours = dfs_stack[-1]
            unvisited = next(
                (neighbour for neighbour in neighbours if neighbour not in lowlink),
                None,
            )
            if unvisited is not None:
                dfs_stack.append(visit(unvisited))
                continue
            dfs_stack.pop()
            on_stack = (
                neighbour
                for neighbour in adjacency.get(vertex, ())
                if neighbour not in component
            )
            lowlink[vertex] = min([stack_index, *map(lowlink.get, on_stack)])
            if lowlink[vertex] == stack_index:
                component.update(
                    dict.fromkeys(scc_stack[stack_index:], min(scc_stack[stack_index:]))
                )
                del scc_stack[stack_index:]
    return component
