"""Test graph algorithms against Python references on a graph with a hub, chains, cycles and null endpoints."""

import random
from collections import Counter
from itertools import count, pairwise
from math import inf

import pytest
from pyspark.sql.functions import col, expr

from millrace.operators import graph
from tests.building import create_df
from tests.comparing import assert_same_rows, rows

_rng = random.Random(5)
_PAIRS = {
    *((_rng.randrange(12), _rng.randrange(12)) for _ in range(30)),
    *((0, spoke) for spoke in range(20, 50)),
    *((spoke, 0) for spoke in range(20, 50, 2)),
    *pairwise([*range(114, 99, -1), 1]),
    (200, 201),
    (300, 300),
}
EDGES = [(src, dst, _rng.randint(1, 9)) for src, dst in sorted(_PAIRS)]
NULL_ENDPOINT_EDGES = [(400, None, 1), (None, 401, 1), (None, None, 1)]
VERTICES = sorted(
    {endpoint for edge in EDGES + NULL_ENDPOINT_EDGES for endpoint in edge[:2]} - {None}
)


@pytest.fixture(scope="module")
def edges(spark):
    return create_df(
        spark, "src long, dst long, weight long", EDGES + NULL_ENDPOINT_EDGES
    )


def brute_force_pagerank(iterations=None, tolerance=-1.0):
    out_weight = Counter()
    for src, _, weight in EDGES:
        out_weight[src] += weight
    ranks = dict.fromkeys(VERTICES, 1.0)
    for iteration in count(1):
        prev_ranks, ranks = ranks, dict.fromkeys(VERTICES, 0.15)
        for src, dst, weight in EDGES:
            ranks[dst] += 0.85 * prev_ranks[src] * weight / out_weight[src]
        if iteration == iterations or all(
            abs(ranks[v] - prev_ranks[v]) <= tolerance for v in VERTICES
        ):
            return [
                (vertex, rank * len(ranks) / sum(ranks.values()))
                for vertex, rank in ranks.items()
            ]


def brute_force_costs(target, max_hops, weighted):
    costs = {target: 0}
    for _ in range(max_hops):
        prev_costs = dict(costs)
        for src, dst, weight in EDGES:
            if dst in prev_costs:
                costs[src] = min(
                    costs.get(src, inf), prev_costs[dst] + (weight if weighted else 1)
                )
    return {vertex: cost for vertex, cost in costs.items() if vertex != target}


@pytest.mark.parametrize(
    "until", [{"iterations": 12}, {"tolerance": 0.01}, {"tolerance": 100.0}], ids=str
)
def test_pagerank(edges, until):
    assert_same_rows(
        rows(graph.pagerank(edges, col("weight"), **until)),
        brute_force_pagerank(**until),
    )


def test_pagerank_converges_without_broadcast_joins(edges, no_broadcasts):
    assert_same_rows(
        rows(graph.pagerank(edges, col("weight"), tolerance=0.5)),
        brute_force_pagerank(tolerance=0.5),
    )


def test_pagerank_with_split_hubs(edges):
    ranks_df = graph.pagerank(edges, col("weight"), iterations=3, hub_degree=3)
    assert_same_rows(rows(ranks_df), brute_force_pagerank(iterations=3))


def test_pagerank_ignores_edges_without_positive_weight(spark):
    edges_df = create_df(
        spark,
        "src string, dst string, fare double",
        [("a", "b", 0.0), ("a", "c", -1.0), ("b", "c", None)],
    )
    assert_same_rows(
        rows(graph.pagerank(edges_df, col("fare"), iterations=2)),
        [("a", 1.0), ("b", 1.0), ("c", 1.0)],
    )


@pytest.mark.parametrize(
    "until",
    [{}, {"iterations": 1, "tolerance": 0.1}, {"iterations": 0}, {"tolerance": 0}],
)
def test_pagerank_requires_exactly_one_valid_stopping_criterion(edges, until):
    with pytest.raises(ValueError):
        graph.pagerank(edges, col("weight"), **until)


@pytest.mark.parametrize(
    ("max_hops", "joins"),
    [(3, "no_broadcasts"), (0, "spark"), (13, "spark"), (10**6, "spark")],
)
def test_shortest_paths(request, edges, max_hops, joins):
    request.getfixturevalue(joins)
    actual = rows(graph.shortest_paths(edges, 1, max_hops))
    assert {vertex: distance for vertex, distance, _ in actual} == brute_force_costs(
        1, max_hops, weighted=False
    )
    for vertex, distance, path in actual:
        assert (path[0], path[-1], len(path)) == (vertex, 1, distance + 1)
        assert set(pairwise(path)) <= _PAIRS


def test_cheapest_routes(edges):
    assert dict(
        rows(graph.cheapest_routes(edges, col("weight"), 1, 4))
    ) == brute_force_costs(1, 4, weighted=True)


def test_cheapest_routes_excludes_paths_exceeding_max_hops(spark):
    edges_df = create_df(
        spark,
        "src long, dst long, price long",
        [(1, 2, 1), (2, 3, 1), (3, 4, 1), (1, 4, 50)],
    )
    assert dict(rows(graph.cheapest_routes(edges_df, col("price"), 4, 2))) == {
        1: 50,
        2: 2,
        3: 1,
    }


@pytest.mark.parametrize(
    ("start", "target", "max_hops", "expected"),
    [
        ("id IN (102, 105, 200)", "id = 1", 10, [(102, 1, 3, [102, 101, 100, 1])]),
        (
            "id IN (101, 200)",
            "id IN (100, 201)",
            10,
            [(101, 100, 1, [101, 100]), (200, 201, 1, [200, 201])],
        ),
        ("id >= 300", "id = 300", 10, [(300, 300, 0, [300])]),
        ("id = 102", "id = 100", 1, []),
        ("id = 201", "id = 200", 10, []),
    ],
)
def test_bfs_stops_at_first_depth_with_a_path(
    spark, edges, start, target, max_hops, expected
):
    input_graph = graph.Graph(
        create_df(spark, "id long", zip(VERTICES)), edges.dropna()
    )
    assert (
        sorted(
            rows(graph.nearest_starts(input_graph, expr(start), expr(target), max_hops))
        )
        == expected
    )


def with_group_sizes(group_by_vertex: dict) -> list[tuple]:
    sizes = Counter(group_by_vertex.values())
    return [(vertex, group, sizes[group]) for vertex, group in group_by_vertex.items()]


def test_connected_components(edges):
    expected = {
        vertex: 0 if vertex < 200 else 200 if vertex < 300 else vertex
        for vertex in VERTICES
    }
    assert_same_rows(
        rows(graph.connected_components(edges)), with_group_sizes(expected)
    )


def test_connected_components_with_long_chains_across_partitions(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(graph.components, "_MIN_EDGES_PER_TASK", 1000)
    vertex_id_expr = "format_string('v%05d', {})".format
    chains_df = (
        spark.range(9000)
        .filter("id % 3000 != 2999")
        .selectExpr(f"{vertex_id_expr('id')} src", f"{vertex_id_expr('id + 1')} dst")
    )
    expected = {
        f"v{vertex:05d}": f"v{vertex // 3000 * 3000:05d}" for vertex in range(9000)
    }
    assert_same_rows(
        rows(graph.connected_components(chains_df.repartition(8, "src"))),
        with_group_sizes(expected),
    )


@pytest.mark.parametrize("hub_degree", [3, 1000])
def test_label_propagation(edges, hub_degree):
    labels = {vertex: vertex for vertex in VERTICES}
    for _ in range(3):
        votes = {vertex: Counter() for vertex in VERTICES}
        for src, dst, weight in EDGES:
            for endpoint, neighbor in {(src, dst), (dst, src)}:
                votes[endpoint][labels[neighbor]] += weight
        labels = {
            v: max(sorted(label_weights), key=label_weights.get, default=labels[v])
            for v, label_weights in votes.items()
        }
    assert_same_rows(
        rows(graph.label_propagation(edges, col("weight"), 3, hub_degree)),
        with_group_sizes(labels),
    )


def test_enriched_edges_include_src_and_dst_attributes(spark):
    vertices_df = create_df(spark, "name string, id long", [("one", 1), ("two", 2)])
    input_graph = graph.Graph(
        vertices_df, create_df(spark, "src long, dst long", [(1, 2), (2, 2), (2, 3)])
    )
    enriched_df = input_graph.enriched_edges()
    assert enriched_df.columns == ["src", "dst", "src_name", "dst_name"]
    assert_same_rows(
        rows(enriched_df),
        [(1, 2, "one", "two"), (2, 2, "two", "two"), (2, 3, "two", None)],
    )
    assert rows(input_graph.self_loops()) == [(2, 2)]


@pytest.mark.parametrize("task_edges", [25, 1000])
def test_strongly_connected_components(edges, task_edges):
    reachable = {vertex: {vertex} for vertex in VERTICES}
    for _ in VERTICES:
        for src, dst in _PAIRS:
            reachable[src] |= reachable[dst]
    expected = {
        vertex: min(other for other in reachable[vertex] if vertex in reachable[other])
        for vertex in VERTICES
    }
    assert sorted(rows(graph.strong_components(edges, task_edges))) == sorted(
        expected.items()
    )


def test_triangle_counts(edges, no_broadcasts):
    neighbors = {
        v: {endpoint for pair in _PAIRS if v in pair for endpoint in pair} - {v}
        for v in VERTICES
    }
    expected = [
        (
            v,
            len(neighbors[v]),
            sum(len(neighbors[v] & neighbors[n]) for n in neighbors[v]) // 2,
        )
        for v in VERTICES
    ]
    assert sorted(rows(graph.triangle_counts(edges).drop("clustering"))) == expected
