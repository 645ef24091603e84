"""Tests for the general-purpose operators against plain Python reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    repeat,
    spark_partition_id,
)

from millrace.operators import ordered, ranking
from millrace.operators.counting import partial_counts
from millrace.operators.joins import BROADCAST_LIMIT, HotKeys, Lookup, lookup_join
from millrace.operators.nearest import with_nearest_site
from millrace.operators.regression import fit_least_squares, fit_ridge_per_group
from millrace.operators.similarity import most_similar_sets
from millrace.operators.sketches import frequent_values
from millrace.session import configured
from tests.building import create_df
from tests.comparing import assert_same_rows, get_physical_plan, rows


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE so that small partitions are not coalesced and partition sizes reflect the work distribution."""
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def largest_partition_fraction(df) -> float:
    sizes = Counter(
        partition for partition, *_ in rows(df.select(spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, no_broadcasts, how):
    hot_matched = [(1, 0)] * 40 + [(1, n) for n in range(40)]
    hot_unmatched = [(-1, n) for n in range(50)]
    other_rows = [(None, 0), *((key, key) for key in range(60))]
    facts = create_df(
        spark, "key long, n long", hot_matched + hot_unmatched + other_rows
    )
    names = create_df(
        spark,
        "key long, name string",
        [(None, "none"), *((key, f"#{key}") for key in range(1, 90, 2))],
    )
    assert_same_rows(
        rows(lookup_join(facts, names, ["key"], how)),
        rows(facts.join(names, "key", how)),
    )


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, no_broadcasts, fixed_partitions
):
    facts = spark.range(12_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    joined = lookup_join(
        facts, spark.range(12_000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    assert largest_partition_fraction(joined) < 0.25


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert (
        HotKeys.of(spark.range(1000).selectExpr("id % 100 AS key"), "key").slices
        is None
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, no_broadcasts
):
    spark.conf.set(BROADCAST_LIMIT, "100000")
    keys = spark.range(100)
    small, large = (
        Lookup.of(keys.withColumn("text", repeat(lit("x"), length)))
        for length in (10, 10_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(small.join_to(keys, ["id"]))
    assert "BroadcastHashJoin" not in get_physical_plan(large.join_to(keys, ["id"]))


def test_sort_by_date_puts_nulls_first(spark):
    days = [
        date(2024, 1, 2),
        None,
        date(1969, 12, 31),
        date(2024, 1, 2),
        date(9999, 12, 31),
        None,
        date(1970, 1, 1),
    ]
    result = ordered.sort_by_date(create_df(spark, "day date", zip(days)), col("day"))
    assert rows(result) == list(zip([None, None, *sorted(filter(None, days))]))


def test_sort_by_date_spreads_duplicates_across_partitions(spark, fixed_partitions):
    duplicates = spark.range(0, 8000, numPartitions=16).select(
        lit(date(2024, 1, 1)).alias("day")
    )
    assert (
        largest_partition_fraction(ordered.sort_by_date(duplicates, col("day"))) <= 0.25
    )


def test_prefix_aggregates_span_chunks_and_reset_per_key(spark):
    rng = random.Random(1)
    data = [
        (key, step, rng.randint(-9, 9))
        for key in "ab"
        for step in rng.sample(range(100), 30)
    ]
    df = create_df(spark, "key string, step int, v long", data)
    chunk = floor(col("step") / 7)
    value = col("v")
    df = ordered.with_prefix_sum(df, ["step"], chunk, value, "total", keys=["key"])
    df = ordered.with_prefix_max(df, ["step"], chunk, value, "peak", keys=["key"])
    prefixes = {
        row: [v for key, step, v in data if key == row[0] and step < row[1]]
        for row in data
    }
    assert_same_rows(
        rows(df),
        [
            (*row, sum(prefix), max(prefix, default=None))
            for row, prefix in prefixes.items()
        ],
    )


def test_tied_scores_get_same_rank(spark):
    scores = [1.0, 1.0000001, 1.0, -2.0, 0.0, 1e12, 1.0, -2.0]
    result = ordered.with_rank(
        create_df(spark, "score double", zip(scores)), col("score"), "place"
    )
    assert_same_rows(
        rows(result),
        [(score, 1 + sum(other > score for other in scores)) for score in scores],
    )


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = [
        [1.0],
        [1.0, 1e9],
        [-3.0, 0.0, 5.0],
        [2.0] * 50,
        [1.0, 1.0, 2.0, 2.0],
        [1.0, 2.0, 2.0, 3.0],
    ]
    groups += [
        [rng.gauss(10, stddev) for _ in range(size)]
        for stddev in (1e-6, 50)
        for size in (30, 31)
    ]
    df = create_df(
        spark,
        "key int, v double",
        [(key, v) for key, values in enumerate(groups) for v in values],
    )
    expected = [
        (key, statistics.median(values))
        for key, values in enumerate(groups)
        if len(values) >= 2
    ]
    assert sorted(rows(ordered.exact_medians(df, ["key"], "v", min_rows=2))) == expected


def test_top_k_ranks_rows_in_sort_order(spark):
    df = create_df(
        spark,
        "team string, name string, n int",
        [("a", "x", 1), ("a", "y", 2), ("b", "z", 2)],
    )
    order = [desc("n"), "name"]
    assert rows(ranking.top_k(df, order, 2)) == [(1, "a", "y", 2), (2, "b", "z", 2)]
    assert_same_rows(
        rows(ranking.top_k_per_group(df, ["team"], order, 1)),
        [("a", "y", 2, 1), ("b", "z", 2, 1)],
    )


def test_greatest_per_key_does_not_mix_values_across_rows(spark):
    df = create_df(
        spark,
        "key int, a int, b int",
        [(1, None, 9), (1, 2, None), (1, 1, 5), (2, None, None)],
    )
    assert_same_rows(
        rows(ranking.greatest_per_key(df, ["key"], ["a", "b"])),
        [(1, 2, None), (2, None, None)],
    )


def test_weighted_least_squares_handles_constant_feature(spark):
    x, y, weight = np.random.default_rng(4).uniform(1, 5, size=(3, 30))
    df = create_df(
        spark, "x double, y double, weight double", zip(x, y, weight)
    ).withColumn("same", lit(7.0))
    fitted = [
        value
        for (value,) in rows(
            df.select(fit_least_squares(df, ["x", "same"], "y", "weight"))
        )
    ]
    assert fitted == pytest.approx(
        np.polyval(np.polyfit(x, y, 1, w=np.sqrt(weight)), x)
    )


def test_ridge_regression_solves_the_normal_equations(spark):
    points = {
        key: np.random.default_rng(key).normal(size=(count, 3))
        for key, count in ((1, 1), (2, 40))
    }
    df = create_df(
        spark,
        "key int, a double, b double, y double",
        [(key, *p) for key in points for p in points[key]],
    )
    for key, *weights in rows(
        fit_ridge_per_group(df, "key", ["1", "a", "b"], "y", penalty=0.5)
    ):
        x = np.insert(points[key][:, :2], 0, 1, axis=1)
        y = points[key][:, 2]
        assert weights == pytest.approx(
            np.linalg.solve(x.T @ x + 0.5 * np.eye(3), x.T @ y)
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value = expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 201 = 2 THEN -3 ELSE id END"
    )
    actual = dict(rows(frequent_values(spark.range(99_000), value, share=0.01)))
    assert actual == pytest.approx({-1: 33_000, -2: 1_000}, abs=99_000 * 0.01 / 4)


def brute_force_neighbours(memberships, k, min_size):
    sets = defaultdict(set)
    for item, member in memberships:
        sets[item].add(member)
    sets = {item: members for item, members in sets.items() if len(members) >= min_size}
    for item, a in sets.items():
        scored = [
            (other, len(a & b), len(a & b) / len(a | b))
            for other, b in sets.items()
            if other != item
        ]
        neighbours = sorted(
            (entry for entry in scored if entry[1]),
            key=lambda entry: (-entry[2], entry[0]),
        )[:k]
        yield from (
            (item, rank, *entry) for rank, entry in enumerate(neighbours, start=1)
        )


@pytest.mark.parametrize(
    ("max_basket", "max_entries"),
    [(999, 9999), (999, 100), (12, 9999), (12, 40), (3, 9999), (1, 9999)],
)
def test_most_similar_sets_are_exact_regardless_of_partitioning(
    spark, max_basket, max_entries
):
    rng = random.Random(3)
    clustered = [
        (member % 4 * 10 + rng.randrange(10), member)
        for member in range(120)
        for _ in range(5)
    ]
    hot_members = [
        (item, member)
        for member in (-1, -2)
        for item in range(50)
        if rng.random() < 0.8
    ]
    large_set = [(77, member) for member in range(0, 120, 2)]
    identical_sets = [
        (item, member) for item in (60, 61, 62, 63, 64) for member in (500, 501)
    ]
    unmatched_sets = [(70, 600), (70, 601), (71, 0)]
    memberships = clustered + hot_members + large_set + identical_sets + unmatched_sets
    df = create_df(spark, "item long, member long", memberships)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = rows(most_similar_sets(df, 3, 2, max_basket, max_entries))
    assert_same_rows(actual, list(brute_force_neighbours(memberships, 3, 2)))


@pytest.mark.parametrize(
    "sets", [20, 400], ids=["few sets of many members", "many sets of few members"]
)
def test_most_similar_sets_are_exact_whether_tasks_hold_counters_or_baskets(
    spark, sets
):
    rng = random.Random(sets)
    memberships = [
        (rng.randrange(sets), member) for member in range(600) for _ in range(3)
    ]
    memberships += [(-1, member) for member in range(0, 600, 3)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        actual = rows(
            most_similar_sets(
                create_df(spark, "item long, member long", memberships),
                3,
                2,
                max_entries=100,
            )
        )
    assert_same_rows(actual, list(brute_force_neighbours(memberships, 3, 2)))


def test_sets_sharing_only_hot_members_are_most_similar_to_smallest_sets(spark):
    unique_members = [
        (item, item * 10 + n) for item in range(60) for n in range(item * 7 % 5 + 1)
    ]
    memberships = (
        unique_members
        + [(item, -1) for item in range(60)]
        + [(item, -2) for item in range(0, 60, 3)]
    )
    result = most_similar_sets(
        create_df(spark, "item long, member long", memberships), 3, 2, max_basket=10
    )
    assert_same_rows(rows(result), list(brute_force_neighbours(memberships, 3, 2)))


def test_member_shared_by_all_sets_does_not_cause_quadratic_work(spark):
    memberships = spark.range(100_000).selectExpr("id", "explode(array(id, -1))")
    neighbour_counts = (
        most_similar_sets(memberships, k=1, min_size=2)
        .groupBy("partner", "similarity")
        .count()
    )
    assert_same_rows(rows(neighbour_counts), [(0, 1 / 3, 99_999), (1, 1 / 3, 1)])


def test_finds_nearest_site_for_dense_and_distant_points(spark):
    rng = random.Random(3)

    def sample_points(count):
        return [
            (rng.gauss(0, stddev), rng.gauss(0, stddev))
            for stddev in (0.01, 1, 50)
            for _ in range(count)
        ]

    sites = [
        (*xy, rng.randrange(99))
        for xy in [*sample_points(100), (300.0, 1.0), (300.0, -1.0), (300.0, 1.0)]
    ]
    points = [*sample_points(40), sites[0][:2], (900.0, 0.0)]
    expected = []
    for point in points:
        distance, label = min((math.dist(point, site[:2]), site[2]) for site in sites)
        expected.append((*point, label, distance))
    dfs = create_df(spark, "x double, y double", points), create_df(
        spark, "x double, y double, label long", sites
    )
    assert_same_rows(rows(with_nearest_site(*dfs, leaf_sites=20)), expected)


def test_partial_counts_preserve_totals_and_preaggregate_hot_key(spark):
    values = [(7 if n % 2 else n or None, n % 3 or None) for n in range(20_000)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "250"}):
        counts = partial_counts(
            create_df(spark, "key bigint, kind int", values).coalesce(1),
            "key",
            rows_per_task=1000,
        )
        actual = rows(counts.withColumn("task", spark_partition_id()))
    assert Counter(
        (key, kind) for key, kind, count, _ in actual for _ in range(count)
    ) == Counter(values)
    assert len({(key, task) for key, _, _, task in actual}) == len(
        {key for key, _ in values}
    )
    # Each of the 20 chunks emits one row for each of the hot key's three `kind` values.
    assert sum(key == 7 for key, *_ in actual) == 20 * 3
    assert max(Counter(task for *_, task in actual).values()) <= 1000
