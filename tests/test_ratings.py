"""Tests for the ratings reports against reference SQL and hand-computed results on small datasets."""

from datetime import date

import pytest

from millrace.plans.ratings import queries, reports, sql
from millrace.plans.ratings.job import rating_analysis_job
from millrace.session import configured
from millrace.sources.tables import MOVIES, RATINGS
from tests.building import append_rows, create_df, read_saved_csv
from tests.comparing import assert_matches_sql, assert_same_rows, rows, fetch_sql_rows

REFERENCE_SQL = {
    rating_analysis_job: sql.RATING_ANALYSIS,
    queries.rating_user_count: sql.RATING_AND_USER_COUNT,
    queries.ratings_by_date: sql.DATED_RATINGS,
    queries.rating_band_counts: sql.BAND_COUNTS,
    queries.rating_half_year_counts: sql.HALF_YEAR_COUNTS,
    queries.rating_yearly_share: sql.YEARLY_SHARE,
    queries.genre_rating_counts: sql.GENRE_COUNTS,
    queries.top_rated_movies: sql.TOP_MOVIES,
    queries.top_movies_per_genre: sql.TOP_MOVIES_PER_GENRE,
    queries.weighted_top_movies: sql.WEIGHTED_TOP_MOVIES,
    queries.rating_revisions: sql.REVISIONS,
    queries.top_raters: sql.TOP_USERS,
    queries.rater_class_counts: sql.USER_CLASS_COUNTS,
    queries.genre_year_trends: sql.GENRE_TRENDS,
    queries.rater_profiles: sql.USER_PROFILES,
    queries.rater_cohort_activity: sql.COHORT_ACTIVITY,
    queries.rating_calendar_totals: sql.CALENDAR_CUBE,
    queries.similar_movies: sql.SIMILAR_MOVIES,
    queries.stream_genre_ratings: sql.GENRE_TOTALS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize("query", [queries.rater_profiles, queries.similar_movies])
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, no_broadcasts, sample_dir, query
):
    assert_matches_sql(query(spark, sample_dir), REFERENCE_SQL[query], sample_dir)


def test_approx_rater_counts_are_close_to_exact_counts(spark, data_dir):
    expected = {
        (genre, year): n
        for genre, year, n in fetch_sql_rows(sql.RATERS_BY_GENRE_AND_YEAR, data_dir)
    }
    actual = {
        (genre, year): n
        for genre, year, n in rows(queries.approx_raters_by_genre_year(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=3)


def test_ratings_are_sorted_by_date_with_nulls_first(spark, sample_dir):
    dates = [
        row.rating_date for row in queries.ratings_by_date(spark, sample_dir).collect()
    ]
    assert dates[0] is None
    assert dates == [None] * dates.count(None) + sorted(filter(None, dates))


def test_duplicate_genre_is_counted_twice(spark):
    ratings = create_df(
        spark,
        RATINGS.schema,
        [(1, 1, 4.0, None), (2, 1, None, None), (1, 2, 1.0, 0), (1, 9, 5.0, 0)],
    )
    movies = create_df(
        spark, MOVIES.schema, [(1, "A", "War|War|Drama"), (2, "B", "War|war")]
    )
    totals = reports.aggregate_by_genre(reports.aggregate_by_movie(ratings), movies)
    assert_same_rows(rows(totals), [("Drama", 2, 4), ("War", 5, 3)])


def test_top_movies_are_ordered_by_the_rounded_mean(spark):
    stars = {1: [3.345] * 2, 2: [3.35] * 2, 3: [3.346] * 3, 4: [None] * 9, 5: [5.0]}
    ratings = create_df(
        spark,
        RATINGS.schema,
        [(0, movie, rating, 0) for movie in stars for rating in stars[movie]],
    )
    movies = create_df(spark, MOVIES.schema, [(movie, None, None) for movie in stars])
    result = reports.get_top_movies(
        reports.aggregate_by_movie(ratings), movies, min_ratings=2
    ).drop("title")
    assert rows(result) == [
        (1, 3, 3.35, 3),
        (2, 1, 3.35, 2),
        (3, 2, 3.35, 2),
        (4, 4, None, 9),
    ]


@pytest.fixture
def few_ratings(tmp_path) -> str:
    """Write ratings for two known movies and one unmatched movie ID, and return the data directory.

    Ratings are dated 2001-01-01, 2002-07-01 or 2004-01-01, except for one with a null timestamp.
    """
    early_2001 = 978_307_200
    late_2002 = 1_025_481_600
    early_2004 = 1_072_915_200
    append_rows(tmp_path, MOVIES, [(1, "A", "War|War|Drama"), (2, "B", "War")])
    first_user = [
        (1, 1, 5.0, early_2001),
        (1, 2, 3.0, late_2002),
        (1, 9, 1.0, late_2002),
    ]
    other_users = [(2, 2, None, early_2001), (3, 1, 4.0, early_2004), (4, 9, 2.0, None)]
    return append_rows(tmp_path, RATINGS, first_user + other_users)


def test_weighted_means_shrink_towards_global_mean(spark, few_ratings):
    expected = [(1, 1, "A", (9 + 300) / 102, 2), (2, 2, "B", 3.0, 2)]
    assert_same_rows(rows(queries.weighted_top_movies(spark, few_ratings)), expected)


def test_genre_trends_compare_only_consecutive_years(spark, few_ratings):
    assert sorted(rows(queries.genre_year_trends(spark, few_ratings))) == [
        (2001, "Drama", 1, 5, 50, None),
        (2001, "War", 2, 5, 100, None),
        (2002, "War", 1, 3, 50, -1),
        (2004, "Drama", 1, 4, 100, None),
        (2004, "War", 1, 4, 100, None),
    ]


def test_profiles_ignore_missing_values(spark, few_ratings):
    assert sorted(rows(queries.rater_profiles(spark, few_ratings))) == [
        (1, 3, 3, 3, date(2001, 1, 1), date(2002, 7, 1), "Infrequent Rater", "War"),
        (2, 1, 1, None, date(2001, 1, 1), date(2001, 1, 1), "Infrequent Rater", "War"),
        (3, 1, 1, 4, date(2004, 1, 1), date(2004, 1, 1), "Infrequent Rater", "Drama"),
        (4, 1, 1, 2, None, None, "Infrequent Rater", None),
    ]


@pytest.mark.parametrize(
    "bystanders", [0, 1000], ids=["as hot users", "as ordinary users"]
)
def test_profiles_count_null_ids_duplicates_and_out_of_range_timestamps(
    spark, bystanders
):
    # Synthetic rows that are intentionally invalid.
    bad_rows = [
        (None, 1, 4.0, -1),
        (None, None, 2.0, 86_399),
        (1, 2, float("nan"), -(2**63)),
        (1, None, None, 0),
    ] * 2
    bad_rows += [(2, 1, 1.0, 86_400), (2, 1, 2.0, 2**63 - 1)]
    ratings = create_df(
        spark,
        RATINGS.schema,
        bad_rows + [(10 + user, 1, 3.0, 0) for user in range(bystanders)],
    )
    movies = create_df(
        spark,
        MOVIES.schema,
        [(1, "A", None), (2, "B", "War"), (2, "B", "Drama|War"), (None, "C", "War")],
    )
    expected = [
        (None, 4, 2, 3, date(1969, 12, 31), date(1970, 1, 1), "Infrequent Rater", None),
        (1, 6, 3, None, None, date(1970, 1, 1), "Infrequent Rater", "War"),
        (2, 2, 1, 1.5, date(1970, 1, 2), None, "Infrequent Rater", None),
    ]
    assert_same_rows(
        rows(
            reports.build_user_profiles(ratings, movies).filter("nvl(user_id, 0) < 10")
        ),
        expected,
    )


def test_cohort_activity_reports_retention_by_year(spark, few_ratings):
    actual = sorted(rows(queries.rater_cohort_activity(spark, few_ratings)))
    assert actual == [
        (2001, 2001, 2, 2, 100),
        (2001, 2002, 1, 2, 50),
        (2004, 2004, 1, 1, 100),
    ]


def test_calendar_cube_sums_rating_counts_and_counts_distinct_users(spark, few_ratings):
    actual = {
        row[:3]: row[3:]
        for row in rows(queries.rating_calendar_totals(spark, few_ratings))
    }
    expected = {
        ("All", "All", "All"): (6, 4),
        ("2002", "All", "All"): (2, 1),
        ("All", "Late Year", "All"): (3, 2),
        ("All", "Late Year", "Low"): (2, 2),
        ("Unknown", "Late Year", "Low"): (1, 1),
        ("2001", "Early Year", "Unknown"): (1, 1),
    }
    assert (
        expected.items() <= actual.items()
        and sum(count for count, _ in actual.values()) == 8 * 6
    )


def test_calendar_cube_matches_reference_sql_with_many_partitions(spark, sample_dir):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        result = reports.build_calendar_cube(
            RATINGS.read(spark, sample_dir), rows_per_task=1000
        )
        assert_matches_sql(result, sql.CALENDAR_CUBE, sample_dir)


def test_every_rating_change_counts_as_a_revision(spark, tmp_path):
    reverted = [
        (1, 1, 1.0, 0),
        (1, 1, 5.0, 10),
        (1, 1, 5.0, 10),
        (1, 1, None, 11),
        (1, 1, 1.0, 10**6),
    ]
    same_timestamp = [(2, 1, 4.0, 7), (2, 1, 3.0, 7)]
    unrevised = (2, 2, 1.0, 8)
    result = queries.rating_revisions(
        spark, append_rows(tmp_path, RATINGS, [*reverted, *same_timestamp, unrevised])
    )
    assert sorted(rows(result)) == [
        ("High", "Low", 1, -4),
        ("Low", "High", 1, 4),
        ("Medium", "Medium", 1, 1),
    ]


def test_job_reads_csv_and_overwrites_output_on_rerun(spark, tiny_dir, tmp_path):
    rating_analysis_job(spark, tiny_dir, str(tmp_path))
    (tmp_path / "movies.csv").write_text(
        'movieId,title,genres\n1,"One, ""Two""",War|Drama\n2,Three,War\n'
    )
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n1,1,5.0,1719791999\n1,2,3,1719792000\n2,2,4.5,1735689600\n2,3,4,1735689600\n"
    )
    assert ("users", "all", 2, None) in rows(
        rating_analysis_job(spark, str(tmp_path), str(tmp_path))
    )
    expected = {
        "rating_band_counts": [
            ["rating_group", "rating_count"],
            ["Medium", "3"],
            ["High", "1"],
        ],
        "rating_half_year_counts": [
            ["time_of_year", "rating_count"],
            ["Early Year", "3"],
            ["Late Year", "1"],
        ],
        "rating_yearly_share": [
            ["year", "rating_count", "percentage"],
            ["2024", "2", "50.0"],
            ["2025", "2", "50.0"],
        ],
        "genre_rating_counts": [
            ["genre", "rating_count"],
            ["War", "3"],
            ["Drama", "1"],
        ],
        "rater_class_counts": [
            ["user_category", "user_count"],
            ["Infrequent Rater", "2"],
        ],
    }
    assert {name: read_saved_csv(tmp_path / name) for name in expected} == expected
