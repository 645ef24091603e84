"""Tests for the models on held-out data and on empty or minimal training sets."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest

from millrace.models.places import cluster_positions
from millrace.plans.logs import queries as logs
from millrace.plans.logs import sql as log_sql
from millrace.plans.ratings import queries as ratings
from millrace.plans.taxi import queries as taxi
from millrace.plans.taxi import sql as taxi_sql
from millrace.plans.tweets import queries as tweets
from millrace.plans.tweets import sql as tweet_sql
from millrace.sources.tables import BLOCK_LABELS, MOVIES, RATINGS, TAXI_TRIPS
from tests.building import (
    at,
    append_rows,
    append_log_lines,
    create_df,
    make_log_line,
    get_sample_dir,
    read_table_rows,
    make_trip,
)
from tests.comparing import assert_same_rows, rows, fetch_sql_rows

EXPECTED_SCHEMAS = {
    ratings.rating_predictions: "user_id bigint, movie_id bigint, rating double, prediction double",
    ratings.movie_recommendations: "user_id bigint, place int, movie_id bigint",
    taxi.fare_predictions: "trip_id bigint, fare double, prediction double",
    taxi.area_demand_forecast: "area bigint, trip_date date, pickups bigint, forecast double",
    tweets.tweet_location_clusters: "cluster int, longitude double, latitude double, tweet_count bigint",
    logs.block_fault_scores: "block_id string, line_count bigint, score double",
    logs.log_message_templates: (
        "template string, line_count bigint, first_seen timestamp, last_seen timestamp, example_line_id bigint, "
        "likely_whole string, percentage double, is_rare boolean"
    ),
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert (", ".join(map(" ".join, result.dtypes)), rows(result)) == (
        EXPECTED_SCHEMAS[query],
        [],
    )


def split_leave_last_out(events) -> tuple[dict, dict]:
    """Split rating events into training and held-out sets, both keyed by user.

    Keeps the latest rating per user and movie, then holds out the last (movie, rating) of each user with at least
    five rated movies.
    """
    history = defaultdict(dict)
    for user, movie, rating, _ in sorted(
        events, key=lambda event: (event[3], event[1], event[2])
    ):
        history[user].pop(movie, None)
        history[user][movie] = rating
    return history, {
        user: rated.popitem() for user, rated in history.items() if len(rated) >= 5
    }


def test_rating_predictions_beat_movie_mean_baseline(spark, sample_dir):
    events = [
        event
        for event in read_table_rows(sample_dir, RATINGS)
        if None not in event and 0.5 <= event[2] <= 5
    ]
    training, held_out = split_leave_last_out(events)
    ratings_by_movie = defaultdict(list)
    for movie, rating in (
        entry for rated in training.values() for entry in rated.items()
    ):
        ratings_by_movie[movie].append(rating)
    all_ratings = [
        rating
        for movie_ratings in ratings_by_movie.values()
        for rating in movie_ratings
    ]

    actual = rows(ratings.rating_predictions(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in actual], [(user, *last) for user, last in held_out.items()]
    )
    _, movies, labels, predictions = zip(*actual)
    baseline = [
        statistics.fmean(ratings_by_movie[movie] or all_ratings) for movie in movies
    ]
    assert all(0.5 <= prediction <= 5 for prediction in predictions)
    assert math.dist(labels, predictions) < 0.95 * math.dist(labels, baseline)


def test_held_out_ratings_do_not_influence_predictions(spark, tmp_path):
    def predict(last_rating):
        training = [
            (user, movie, 1.0 + (user * movie) % 4, movie)
            for user in range(3)
            for movie in range(4)
        ]
        held_out = [(user, 99, last_rating, 99) for user in range(3)]
        data_dir = append_rows(
            tmp_path / str(last_rating), RATINGS, training + held_out
        )
        return rows(ratings.rating_predictions(spark, data_dir).drop("rating"))

    assert_same_rows(predict(0.5), predict(5.0))


def test_recommendations_exclude_seen_movies_and_beat_popularity_baseline(
    spark, sample_dir
):
    movie_ids = {movie for movie, _, _ in read_table_rows(sample_dir, MOVIES)}
    events = [
        (u, m, 0, ts)
        for u, m, _, ts in read_table_rows(sample_dir, RATINGS)
        if m in movie_ids and ts is not None
    ]
    training, held_out = split_leave_last_out(events)
    viewer_counts = Counter(movie for seen in training.values() for movie in seen)
    popular = sorted(viewer_counts, key=lambda movie: (-viewer_counts[movie], movie))

    recommendations = defaultdict(list)
    for user, rank, movie in sorted(
        rows(ratings.movie_recommendations(spark, sample_dir))
    ):
        assert rank == len(recommendations[user]) + 1
        assert (
            movie in viewer_counts
            and movie not in training[user]
            and movie not in recommendations[user]
        )
        recommendations[user].append(movie)
    assert {
        user: len(movies) for user, movies in recommendations.items()
    } == dict.fromkeys(held_out, 10)

    def count_hits(recommend) -> int:
        return sum(movie in recommend(user) for user, (movie, _) in held_out.items())

    assert count_hits(recommendations.get) > 1.5 * count_hits(
        lambda user: islice((m for m in popular if m not in training[user]), 10)
    )


def test_recommends_all_unseen_movies_when_few_remain(spark, no_broadcasts, tmp_path):
    append_rows(tmp_path, MOVIES, [(movie, None, None) for movie in range(100)])
    events = [(1, movie, None, movie) for movie in range(50)] + [
        (2, 60, None, 0),
        (2, 61, None, 0),
        (3, 61, None, 0),
    ]
    result = ratings.movie_recommendations(
        spark, append_rows(tmp_path, RATINGS, events)
    )
    assert sorted(rows(result)) == [(1, 1, 61), (1, 2, 60)]


def test_fare_prediction_error_is_under_half_of_median_baseline(spark, sample_dir):
    trips = fetch_sql_rows(taxi_sql.PAID_TRIPS, sample_dir)
    median = statistics.median(fare for _, fare, day in trips if day < 25)
    actual = rows(taxi.fare_predictions(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        [(trip_id, fare) for trip_id, fare, day in trips if day >= 25],
    )
    assert all(0 <= prediction < math.inf for _, _, prediction in actual)
    assert (
        sum(abs(fare - pred) for _, fare, pred in actual)
        < sum(abs(fare - median) for _, fare, _ in actual) / 2
    )


def test_outlier_and_held_out_fares_do_not_bias_fare_model(spark, tmp_path):
    readings = enumerate(product(range(1, 11), range(300, 1800, 300)))
    metered = [
        make_trip(n, 1, 2, 3 + 2 * miles + seconds / 100, miles, seconds)
        for n, (miles, seconds) in readings
    ]
    outliers = [
        make_trip(-1, 1, 2, 9000.0),
        make_trip(-2, None, None, 777.0, 5.0, 1000, "01/25/2024 01:15:00 PM"),
    ]
    actual = rows(
        taxi.fare_predictions(
            spark, append_rows(tmp_path, TAXI_TRIPS, metered + outliers)
        )
    )
    assert actual == [(-2, 777.0, pytest.approx(23, abs=0.2))]


@pytest.mark.parametrize("short_trips", [0, 2000])
def test_fare_predictions_are_accurate_for_long_trips(spark, tmp_path, short_trips):
    def make_metered_trip(trip_id, miles, day=2):
        seconds = int(miles * (60 + trip_id % 40))
        return make_trip(
            trip_id,
            1,
            2,
            3 + 2 * miles + seconds / 100,
            miles,
            seconds,
            f"01/{day:02d}/2024 01:15:00 PM",
        )

    long_trips = [
        make_metered_trip(-miles, float(miles), day=25 if miles % 7 == 0 else 2)
        for miles in range(310, 900)
    ]
    data_dir = append_rows(
        tmp_path,
        TAXI_TRIPS,
        long_trips + [make_metered_trip(n, 1.0 + n % 9) for n in range(short_trips)],
    )
    _, fares, predictions = zip(*rows(taxi.fare_predictions(spark, data_dir)))
    assert predictions == pytest.approx(fares, rel=1e-3)


def test_fare_model_is_robust_to_extreme_and_infinite_values(spark, tmp_path):
    metered = [
        make_trip(n, 1, 2, 3.0 + 2 * n, float(n), 100 * n + n % 3) for n in range(1, 40)
    ]
    outliers = [
        make_trip(-1, 1, 2, math.inf),
        make_trip(-2, 1, 2, 1e308),
        make_trip(-3, 1, 2, 15.0, math.inf, 600),
    ]
    bad_mileage = [
        make_trip(
            -n, 1, 2, 3.0 + 2 * n, 1e300, 100 * n, f"01/{20 + n}/2024 01:15:00 PM"
        )
        for n in (4, 5)
    ]
    actual = rows(
        taxi.fare_predictions(
            spark, append_rows(tmp_path, TAXI_TRIPS, metered + outliers + bad_mileage)
        )
    )
    assert actual == [(-5, 13.0, pytest.approx(13, abs=0.5))]


def test_forecast_covers_every_area_and_day_and_beats_daily_mean_baseline(spark):
    data_dir = get_sample_dir("sf0.1")
    forecast_start = date(2024, 12, 1)
    pickups = {
        (area, day): n
        for area, day, n in fetch_sql_rows(taxi_sql.DAILY_PICKUPS, data_dir)
    }
    history = Counter()
    past_days = {day for _, day in pickups if day < forecast_start}
    for (area, day), n in pickups.items():
        history.update({area: n} if day < forecast_start else {})
    expected_keys = product(
        history, (forecast_start + timedelta(offset) for offset in range(28))
    )

    actual = rows(taxi.area_demand_forecast(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, pickups.get(key, 0)) for key in expected_keys
    )
    areas, _, labels, forecast = zip(*actual)
    assert min(forecast) >= 0
    assert math.dist(labels, forecast) < 0.95 * math.dist(
        labels, [history[area] / len(past_days) for area in areas]
    )


def test_future_trips_do_not_influence_forecast(spark, tmp_path):
    future = [
        make_trip(n, 1 + n % 2, 2, start="12/01/2024 12:00:00 AM") for n in range(1, 9)
    ]
    actual = sorted(
        rows(
            taxi.area_demand_forecast(
                spark, append_rows(tmp_path, TAXI_TRIPS, [make_trip(0, 1, 2), *future])
            )
        )
    )
    assert actual == [
        (1, date(2024, 12, day), 4 if day == 1 else 0, pytest.approx(1))
        for day in range(1, 29)
    ]


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], []), ([make_trip(1, 1, 2, 8.0)], [8.0])],
    ids=["none", "one"],
)
def test_fare_predictions_with_zero_or_one_training_trip(
    spark, tmp_path, training, expected
):
    data_dir = append_rows(
        tmp_path,
        TAXI_TRIPS,
        [*training, make_trip(2, 1, 2, start="01/31/2024 01:15:00 PM")],
    )
    assert [
        row[2] for row in rows(taxi.fare_predictions(spark, data_dir))
    ] == pytest.approx(expected, abs=0.01)


def converged_clusters_squared_error(
    clusters: list[tuple], positions: list[tuple]
) -> float:
    points = np.array(positions)
    centroids = np.array([row[1:3] for row in sorted(clusters)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(row[0] for row in clusters) == list(range(len(clusters)))
    for cluster, *centroid, size in clusters:
        members = points[squared_distances.argmin(axis=1) == cluster]
        assert len(members) == size > 0
        assert math.dist(members.mean(axis=0), centroid) <= 0.1
    return squared_distances.min(axis=1).sum()


def test_ten_clusters_explain_most_of_the_variance(spark, sample_dir):
    positions = fetch_sql_rows(tweet_sql.POSITIONS, sample_dir)
    clusters = rows(tweets.tweet_location_clusters(spark, sample_dir))
    assert len(clusters) == 10
    assert (
        converged_clusters_squared_error(clusters, positions)
        < np.var(positions, axis=0).sum() * len(positions) / 4
    )


def test_outliers_do_not_shift_centroids_of_dense_clusters(spark):
    centroids = [(-100.0, 40.0), (-90.0, 40.0), (-80.0, 40.0)]
    dense_df = spark.range(3_000_000).selectExpr(
        "id % 3 * 10 - 100D AS longitude", "40D AS latitude"
    )
    outliers_df = spark.range(2000).selectExpr("id % 100 - 140D", "id div 100 * 3D")
    clusters = rows(cluster_positions(dense_df.union(outliers_df), k=4))
    assert all(
        min(math.dist(centroid, cluster[1:3]) for cluster in clusters) < 0.2
        for centroid in centroids
    )


@pytest.mark.parametrize("distinct", [1, 2, 6])
def test_positions_within_one_grid_cell_form_separate_clusters(spark, distinct):
    positions = [(0.11 + step / 100, 0.3) for step in range(distinct)] * 3
    clusters = rows(
        cluster_positions(
            create_df(spark, "longitude double, latitude double", positions), k=3
        )
    )
    assert len(clusters) == min(distinct, 3)
    assert converged_clusters_squared_error(clusters, positions) < 0.01


def test_fault_scores_meet_auc_threshold_on_held_out_blocks(spark, sample_dir):
    actual = rows(logs.block_fault_scores(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        fetch_sql_rows(log_sql.BLOCK_LINE_COUNTS, sample_dir),
    )
    scores = {block: score for block, _, score in actual}
    assert all(0 <= score <= 1 for score in scores.values())
    labels = read_table_rows(sample_dir, BLOCK_LABELS)
    test_set = [
        (scores[block], label)
        for block, label, held_out in labels
        if held_out and block in scores
    ]
    faulty, healthy = (
        np.array([score for score, label in test_set if label == target])
        for target in (True, False)
    )
    assert (np.sign(faulty[:, None] - healthy).mean() + 1) / 2 >= 0.85


def test_held_out_labels_do_not_influence_fault_scores(spark, tmp_path):
    append_log_lines(
        tmp_path,
        make_log_line(0, "sealed blk_1"),
        make_log_line(0, "lost blk_2", level="ERROR"),
    )
    data_dir = append_rows(
        tmp_path, BLOCK_LABELS, [("blk_1", False, True), ("blk_2", True, True)]
    )
    assert sorted(rows(logs.block_fault_scores(spark, data_dir))) == [
        ("blk_1", 1, 0.5),
        ("blk_2", 1, 0.5),
    ]


def test_templates_mask_variables_and_link_truncated_lines_to_full_template(
    spark, tmp_path
):
    sent = [
        make_log_line(n, f"sent blk_{n - 9} to /10.0.0.{n}:80") for n in range(1000)
    ]
    logins = [
        make_log_line(5, f"user {letter * 3} signed in") for letter in ascii_lowercase
    ]
    block_lists = [
        make_log_line(6, "dropping" + " blk_7" * length) for length in (1, 2, 200)
    ]
    # These two lines are intentionally truncated.
    truncated = [make_log_line(7, "sent bl"), make_log_line(7, "sent blk_-")]
    data_dir = append_log_lines(
        tmp_path,
        *sent,
        *logins,
        *block_lists,
        *truncated,
        make_log_line(8, "on fire", "FATAL"),
    )
    result = logs.log_message_templates(spark, data_dir)
    full_template = "INFO store.DataNode: sent blk_<*> to /<*>"
    assert rows(
        result.select("template", "line_count", "likely_whole", "first_seen", "is_rare")
    ) == [
        (full_template, 1000, None, at(0), False),
        ("INFO store.DataNode: user <*> signed in", 26, None, at(5), False),
        ("INFO store.DataNode: dropping blk_<*>", 3, None, at(6), False),
        ("FATAL store.DataNode: on fire", 1, None, at(8), True),
        ("INFO store.DataNode: sent bl", 1, full_template, at(7), True),
        ("INFO store.DataNode: sent blk_-", 1, full_template, at(7), True),
    ]


def test_rare_prefix_of_common_template_is_not_merged(spark, tmp_path):
    recovered = [
        make_log_line(n, f"check of blk_{n} failed then passed") for n in range(1500)
    ]
    result = logs.log_message_templates(
        spark,
        append_log_lines(
            tmp_path, *recovered, make_log_line(0, "check of blk_5 failed")
        ),
    )
    rare = rows(
        result.filter("is_rare").select("template", "line_count", "example_line_id")
    )
    assert rare == [("INFO store.DataNode: check of blk_<*> failed", 1, 1500)]


def test_templates_cover_all_lines_and_top_templates_cover_most(spark, sample_dir):
    counts = [
        row.line_count
        for row in logs.log_message_templates(spark, sample_dir).collect()
    ]
    assert sum(counts) == len(fetch_sql_rows(log_sql.LINES_WITH_EVENT_TIME, sample_dir))
    assert sum(counts[:30]) > 0.98 * sum(counts)
