"""PageRank in DuckDB SQL, shared by the reference queries used in tests."""


def pagerank(
    vertices: str,
    edges: str,
    iterations: int | None = None,
    tolerance: float | None = None,
) -> str:
    """Build SQL returning ``id`` and ``pagerank`` from queries for the vertices (id) and edges (src, dst, weight)."""
    loop_condition = (
        f"step < {iterations}" if tolerance is None else f"moved > {tolerance}"
    )
    return f"""
WITH RECURSIVE nodes AS MATERIALIZED ({vertices}),
shares AS MATERIALIZED (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM ({edges}) WHERE weight > 0
    UNION ALL
    SELECT id, id, NULL FROM nodes
),
ranks(step, id, rank, moved) AS (
    SELECT 0, id, 1::DOUBLE, 'infinity'::DOUBLE FROM nodes
    UNION ALL
    SELECT step + 1, dst, new_rank, max(abs(new_rank - old_rank)) OVER ()
    FROM (
        SELECT step, dst, 0.15 + 0.85 * coalesce(sum(rank * share), 0) AS new_rank,
               max(rank) FILTER (share IS NULL) AS old_rank
        FROM ranks JOIN shares ON id = src
        WHERE {loop_condition}
        GROUP BY step, dst
    )
)
SELECT id, rank / avg(rank) OVER () AS pagerank FROM ranks WHERE step = (SELECT max(step) FROM ranks)
"""
