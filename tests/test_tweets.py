"""Test the tweet reports against reference SQL and hand-computed results for small datasets."""

from datetime import date, datetime

import pytest

from millrace.plans.tweets import queries, reports, sql
from millrace.plans.tweets.job import tweet_analysis_job
from millrace.sources.tables import TWEETS
from tests.building import append_rows, create_df, read_saved_csv
from tests.comparing import assert_matches_sql, assert_same_rows, rows, fetch_sql_rows

REFERENCE_SQL = {
    tweet_analysis_job: sql.TWEET_ANALYSIS,
    queries.tweet_weekday_rows: sql.WEEKDAY_ROWS,
    queries.tweet_period_rows: sql.PERIOD_ROWS,
    queries.tweet_grid_counts: sql.GRID_COUNTS,
    queries.tweet_time_of_day_counts: sql.TIME_OF_DAY_COUNTS,
    queries.tweet_weekday_totals: sql.WEEKDAY_TOTALS,
    queries.tweet_above_average_days: sql.ABOVE_AVERAGE_DAYS,
    queries.tweet_top_locations: sql.TOP_LOCATIONS,
    queries.tweet_cell_local_periods: sql.CELL_LOCAL_PERIODS,
    queries.tweet_timezone_conflicts: sql.TIMEZONE_CONFLICTS,
    queries.tweet_daily_top_cells: sql.DAILY_TOP_CELLS,
    queries.tweet_cell_bursts: sql.CELL_BURSTS,
    queries.tweet_hotspot_regions: sql.HOTSPOT_REGIONS,
    queries.stream_tweet_cell_hours: sql.CELL_HOUR_COUNTS,
}

MONDAY_NOON = "20240226120000"


def create_posts_df(spark, tweets):
    return reports.parse_posts(create_df(spark, TWEETS.schema, tweets))


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_approx_heavy_hitters_are_within_error_bound(spark, data_dir):
    exact_counts = {
        (x, y): n
        for x, y, n in fetch_sql_rows(sql.GRID_COUNTS, data_dir)
        if None not in (x, y)
    }
    error_bound = sum(exact_counts.values()) / 1000
    approx_counts = {
        (x, y): n for x, y, n in rows(queries.approx_heavy_cells(spark, data_dir))
    }
    assert {
        cell for cell, n in exact_counts.items() if n >= 2 * error_bound
    } <= approx_counts.keys()
    assert all(
        exact_counts[cell] >= error_bound and abs(n - exact_counts[cell]) <= error_bound
        for cell, n in approx_counts.items()
    )


def test_weekday_rows_are_filtered_and_sorted_by_utc_date(spark, tmp_path):
    friday_evening = "20240301190000"
    early_saturday = "20240302003000"
    sunday_evening = "20240225180000"
    tweets = [
        ("x", None, friday_evening, "-5"),
        ("x", None, early_saturday, "+01"),
        ("x", None, sunday_evening, "-6"),
    ]
    assert rows(
        queries.tweet_weekday_rows(spark, append_rows(tmp_path, TWEETS, tweets))
    ) == [
        ("x", None, sunday_evening, -6, "2024-02-26 00:00:00", "2024-02-26", "Monday"),
        ("x", None, early_saturday, 1, "2024-03-01 23:30:00", "2024-03-01", "Friday"),
    ]


def test_invalid_timestamps_count_as_night_unless_dropped(spark):
    posts_df = create_posts_df(
        spark, [("1", "1", MONDAY_NOON, "0"), ("1", "1", "soon", "0")]
    )
    assert_same_rows(
        rows(reports.count_by_time_of_day(posts_df)),
        [("Afternoon", 2, 1), ("Night", 4, 1)],
    )
    assert rows(reports.count_by_time_of_day(posts_df, drop_untimed=True)) == [
        ("Afternoon", 2, 1)
    ]


def test_thousands_round_down_and_equal_totals_are_not_above_average(spark):
    totals_df = reports.count_by_weekday(
        create_posts_df(
            spark,
            [("1", "1", MONDAY_NOON, utc_offset) for utc_offset in ("0", "24")] * 1999,
        )
    )
    assert_same_rows(rows(totals_df), [("Monday", 1999, 1, 1), ("Sunday", 1999, 1, 7)])
    assert rows(reports.find_above_average_days(totals_df)) == []


def test_hotspots_merge_diagonally_without_coordinate_wraparound(spark):
    hotspot_cells = [
        ("0", "0.1"),
        ("0.1", "0"),
        ("0.3", "0"),
        ("180", "0"),
        ("-180", "0"),
        ("5", "90"),
        ("5.1", "-90"),
    ]
    tweets = [(*cell, None, "0") for cell in hotspot_cells * 3 + [("0.2", "0")]]
    single_cell_regions = [(float(x), float(y), 1, 3) for x, y in hotspot_cells[2:]]
    assert_same_rows(
        rows(reports.find_hotspot_regions(create_posts_df(spark, tweets))),
        [(0.0, 0.1, 2, 6), *single_cell_regions],
    )


@pytest.fixture
def two_cells(tmp_path) -> str:
    """Write tweets for two cells: one with six in a single evening hour, one with four hourly tweets around noon."""
    evening_tweets = [("1", "1", "20240226201500", "-6")] * 6
    midday_tweets = [
        ("2", "2", f"20240226{hour}0000", utc_offset)
        for hour, utc_offset in ((10, "1"), (11, "1"), (12, "0"), (13, "0"))
    ]
    return append_rows(
        tmp_path,
        TWEETS,
        [*evening_tweets, *midday_tweets, ("x", "1", MONDAY_NOON, "0")],
    )


def test_burst_baseline_uses_all_hours_with_posts(spark, two_cells):
    assert rows(queries.tweet_cell_bursts(spark, two_cells)) == [
        (1, 1, datetime(2024, 2, 27, 2), 6, 6 / 5)
    ]


def test_top_cells_are_grouped_by_utc_date(spark, two_cells):
    actual = sorted(rows(queries.tweet_daily_top_cells(spark, two_cells)))
    assert actual == [
        (date(2024, 2, 26), 1, 2, 2, 4, 100),
        (date(2024, 2, 27), 1, 1, 1, 6, 100),
    ]


def test_periods_use_local_time_and_break_ties_by_earliest_period(spark, two_cells):
    actual = sorted(rows(queries.tweet_cell_local_periods(spark, two_cells)))
    assert actual == [(1, 1, 0, 0, 6, 0, "Evening"), (2, 2, 2, 2, 0, 0, "Morning")]


def test_most_common_timezone_breaks_ties_by_lowest_offset(spark, two_cells):
    assert rows(queries.tweet_timezone_conflicts(spark, two_cells)) == [(2, 2, 0, 4, 2)]


def test_job_reads_csv_and_overwrites_output_on_rerun(spark, tiny_dir, tmp_path):
    tweet_analysis_job(spark, tiny_dir, str(tmp_path))
    (tmp_path / "tweets.csv").write_text(
        "timezone,timestamp,longitude,latitude\n"
        "0,20240227060000,1.04,2\n-6,20240226120000,-87.65,41.9\n-6,20240226120000,-87.7,41.94\nlocal,,,\n"
    )
    assert ("entries", "all", 4) in rows(
        tweet_analysis_job(spark, str(tmp_path), str(tmp_path))
    )
    assert read_saved_csv(tmp_path / "tweet_grid_counts") == [
        ["longitude_rounded", "latitude_rounded", "tweet_count"],
        ["-87.7", "41.9", "2"],
        ["1.0", "2.0", "1"],
    ]
    assert read_saved_csv(tmp_path / "tweet_time_of_day_counts")[1:] == [
        ["Morning", "1", "1"],
        ["Evening", "3", "2"],
    ]
    assert read_saved_csv(tmp_path / "tweet_weekday_totals")[1:] == [
        ["Monday", "2", "0", "1"],
        ["Tuesday", "1", "0", "2"],
    ]
