"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from millrace.plans.ratings import queries as ratings
from millrace.plans.ratings.reports import build_calendar_cube, build_user_profiles
from millrace.plans.taxi import queries as taxi
from millrace.plans.tweets import queries as tweets
from tests.comparing import get_physical_plan


def get_operator_names(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (tweets.tweet_above_average_days, {"local_time", "timezone"}),
        (tweets.tweet_top_locations, {"longitude", "latitude", "timezone"}),
        (ratings.top_raters, {"user_id"}),
        (ratings.top_rated_movies, {"movie_id", "rating", "title"}),
        (taxi.area_pair_fares, {"pickup_area", "dropoff_area", "fare"}),
        (taxi.avg_fare_by_hour, {"fare", "trip_miles", "trip_seconds", "trip_start"}),
    ],
)
def test_scans_prune_unused_columns(spark, tiny_dir, query, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(query(spark, tiny_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


def test_filters_are_pushed_down_to_scan(spark, tiny_dir):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", get_physical_plan(taxi.area_pair_fares(spark, tiny_dir))
    )
    assert (
        "IsNotNull(pickup_area)" in pushed_filters
        and "IsNotNull(dropoff_area)" in pushed_filters
    )


@pytest.mark.parametrize(
    "query",
    [ratings.top_rated_movies, ratings.top_movies_per_genre, ratings.genre_year_trends],
)
def test_ratings_are_aggregated_before_shuffle_and_join(
    spark, no_broadcasts, tiny_dir, query
):
    operators = get_operator_names(get_physical_plan(query(spark, tiny_dir)))
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("SortMergeJoin")
    )


@pytest.mark.parametrize(
    "query", [tweets.tweet_top_locations, ratings.top_raters, ratings.top_rated_movies]
)
def test_top_k_avoids_global_sort(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query", [tweets.tweet_daily_top_cells, ratings.top_movies_per_genre]
)
def test_top_k_per_group_applies_limit_before_shuffle(spark, tiny_dir, query):
    assert re.search(
        r"row_number\(\), 10, Partial", get_physical_plan(query(spark, tiny_dir))
    )


@pytest.mark.parametrize("millions", [10, 40])
def test_calendar_cube_shuffles_by_user_into_one_partition_per_million_ratings(
    spark, millions
):
    ratings_df = spark.range(millions * 10**6).selectExpr(
        "id AS user_id", "id % 10 / 2 AS rating", "id AS rated_at"
    )
    plan = get_physical_plan(build_calendar_cube(ratings_df))
    operators = get_operator_names(plan)
    assert re.findall(r"hashpartitioning\(user_id.*, (\d+)\)", plan) == [str(millions)]
    assert operators.index("Exchange") < operators.index("HashAggregate")


@pytest.mark.parametrize(
    ("user", "shuffles"),
    [
        ("id % 1000", ["user_id"]),
        (
            "if(id % 5 = 0, 0, id)",
            ["user_id", "user_id, movie_id, genre_bits", "user_id"],
        ),
    ],
    ids=["even users", "one hot user"],
)
def test_profiles_shuffle_once_and_repartition_only_hot_users_by_movie(
    spark, user, shuffles
):
    df = spark.range(9000).selectExpr(
        f"{user} AS user_id", "id % 99 AS movie_id", "3D AS rating", "id AS rated_at"
    )
    plan = get_physical_plan(
        build_user_profiles(
            df, spark.range(99).selectExpr("id AS movie_id", "'War' AS genres")
        )
    )
    assert (
        re.findall(r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan))
        == shuffles
    )
