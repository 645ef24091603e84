"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from millrace.operators.joins import Lookup, lookup_join
from millrace.operators.tasks import in_parts, runs_in_tasks
from millrace.sources.workspace import materialize_with_metrics

# Approximate minimum number of edges that justifies a task, and the maximum a task holds in memory at once.
_MIN_EDGES_PER_TASK = 50_000
_EDGE_BATCH_SIZE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex ``id`` with its ``component`` (the component's lowest id) and ``component_size``.

    Edge direction is ignored. In each iteration, tasks find the components of their local edges, and every
    vertex takes the lowest-hash candidate from any task as its leader. This shrinks any graph by a constant
    factor, so the number of iterations is logarithmic in graph size regardless of diameter.
    """
    non_null_edges = edges.selectExpr(
        "nvl(src, dst) AS src", "nvl(dst, src) AS dst"
    ).dropna()
    remaining, _ = _materialize_edges(non_null_edges)
    leader_mappings: list[Lookup] = []
    while True:
        leader_mappings.append(
            Lookup.of(_select_leaders(remaining, seed=len(leader_mappings)))
        )
        remaining, edge_count = _materialize_edges(
            _contract_edges(remaining, leader_mappings[-1])
        )
        if not edge_count:
            break

    leaders = _resolve_final_leaders(leader_mappings)
    components = leaders.groupBy("leader").agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(leaders, components, ["leader"]).select(
        "id", "component", "component_size"
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized edges, coalesced into partitions large enough for local contraction, and their count."""
    edges, metrics = materialize_with_metrics(edges, count=count("*"))
    return edges.coalesce(metrics["count"] // _MIN_EDGES_PER_TASK + 1), metrics["count"]


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    id_type = edges.schema["src"].dataType.simpleString()
    candidates = edges.mapInPandas(
        lambda batches: (
            _merge_connected(pd.concat(chunk), seed)
            for chunk in in_parts(batches, _EDGE_BATCH_SIZE)
        ),
        f"id {id_type}, leader {id_type}, priority bigint",
    )
    return candidates.groupBy("id").agg(min_by("leader", "priority").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint, leader_column in (("src", "a"), ("dst", "b")):
        edges = leaders.named(endpoint, leader_column).join_to(edges, [endpoint])
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
        .distinct()
    )


def _resolve_final_leaders(leader_mappings: list[Lookup]) -> DataFrame:
    """Resolve each vertex's final leader by composing the mappings from the last (smallest) back to the first."""
    resolved = leader_mappings[-1]
    for mapping in reversed(leader_mappings[:-1]):
        joined = resolved.named("leader", "later").join_to(
            mapping.table, ["leader"], "left"
        )
        resolved = Lookup.of(joined.selectExpr("id", "nvl(later, leader) AS leader"))
    return resolved.table


@runs_in_tasks
def _merge_connected(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Map each vertex to the lowest-hash vertex of its component within ``edges``, using union-find."""
    endpoint_codes, ids = pd.factorize(np.concatenate([edges["src"], edges["dst"]]))
    priority = pd.util.hash_array(pd.util.hash_array(ids) + seed).astype(np.int64)
    priority_order = priority.argsort()
    src, dst = priority_order.argsort()[endpoint_codes].reshape(2, -1)
    root = np.arange(len(ids))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    leader = priority_order[root]
    return pd.DataFrame(
        {"id": ids[priority_order], "leader": ids[leader], "priority": priority[leader]}
    )
