"""Weighted PageRank."""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, lit, nvl, when

from millrace.operators.graph.links import HUB_DEGREE, ITERATIONS_PER_PLAN, Links
from millrace.sources.workspace import materialize_with_metrics


def pagerank(
    edges: DataFrame,
    weight: Column,
    *,
    iterations: int | None = None,
    tolerance: float | None = None,
    reset_probability: float = 0.15,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Compute the ``pagerank`` of every vertex ``id``, normalised to sum to the number of vertices.

    ``edges`` must have one row per vertex pair. Ranks start at 1, and each vertex distributes its rank proportionally
    over its outgoing edges with positive ``weight``; dangling vertices contribute nothing. Specify either a fixed
    number of ``iterations``, or a ``tolerance`` to stop after the first iteration in which no rank changes by more.
    """
    if (iterations is None) == (tolerance is None):
        raise ValueError("Give either iterations or tolerance.")
    if (
        tolerance if iterations is None else iterations
    ) <= 0 or not 0 < reset_probability <= 1:
        raise ValueError(
            "Iterations and tolerance must be positive, and the reset probability in (0, 1]."
        )

    links = Links(edges, when((weight > 0) & (weight < math.inf), weight), hub_degree)
    state = links.out_weights().withColumn("rank", lit(1.0))
    mean = 1.0
    incoming_rank = nvl(
        F.sum(col("rank") * col("weight") / col("out_weight")), lit(0.0)
    )
    update_exprs = [
        _self_loop_value("out_weight").alias("out_weight"),
        (reset_probability + (1 - reset_probability) * incoming_rank).alias("rank"),
    ]
    if links.vertex_count and iterations:
        state, mean = _run_fixed_iterations(links, state, update_exprs, iterations)
    elif links.vertex_count:
        state, mean = _run_until_converged(links, state, update_exprs, tolerance)
    return state.select("id", (col("rank") / mean).alias("pagerank"))


def _self_loop_value(column: str) -> Column:
    """Return the value of ``column`` carried by a vertex's synthetic self-loop."""
    return F.max(when(isnull("weight"), col(column)))


def _materialize_with_mean(state: DataFrame) -> tuple[DataFrame, float]:
    materialized, metrics = materialize_with_metrics(state, mean=avg("rank"))
    return materialized, metrics["mean"]


def _run_fixed_iterations(
    links: Links, state: DataFrame, update_exprs: list[Column], iterations: int
) -> tuple[DataFrame, float]:
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            state, _ = _materialize_with_mean(state)
        state = links.send(state).groupBy("id").agg(*update_exprs)
    return _materialize_with_mean(state)


def _run_until_converged(
    links: Links, start_state: DataFrame, update_exprs: list[Column], tolerance: float
) -> tuple[DataFrame, float]:
    """Run several iterations per query plan, observing the maximum rank delta of each.

    If the ranks converge partway through a plan, rerun it up to that iteration only.
    """
    aggregates = [*update_exprs, _self_loop_value("rank").alias("previous")]
    max_delta = F.max(F.abs(col("rank") - col("previous"))).alias("move")
    planned_iterations = ITERATIONS_PER_PLAN
    while True:
        state, observations = start_state, [
            Observation() for _ in range(planned_iterations)
        ]
        for observation in observations:
            state = (
                links.send(state)
                .groupBy("id")
                .agg(*aggregates)
                .observe(observation, max_delta)
            )
        state, mean = _materialize_with_mean(state)
        deltas = [observation.get["move"] for observation in observations]
        converged_at = next(
            (
                iteration
                for iteration, delta in enumerate(deltas, start=1)
                if delta <= tolerance
            ),
            None,
        )
        if converged_at == planned_iterations:
            return state, mean
        if converged_at:
            planned_iterations = converged_at
        else:
            start_state, planned_iterations = state, _estimate_remaining_iterations(
                deltas, tolerance
            )


def _estimate_remaining_iterations(deltas: list[float], tolerance: float) -> int:
    """Estimate the iterations still needed at the latest convergence rate, capped at ``ITERATIONS_PER_PLAN``."""
    if len(deltas) < 2 or deltas[-1] >= deltas[-2]:
        return min(2 * len(deltas), ITERATIONS_PER_PLAN)
    estimate = math.ceil(math.log(tolerance / deltas[-1], deltas[-1] / deltas[-2]))
    return max(1, min(estimate, ITERATIONS_PER_PLAN))
