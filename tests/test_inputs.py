"""Tests for loading and merging deliveries: results, quarantine and reruns after failure. All lines are synthetic."""

import pytest

from millrace.plans.inputs import deliveries, queries, sql
from millrace.plans.inputs.job import delivery_load_job
from millrace.sources.tables import CSV_LINES, MOVIES, RATINGS, TAXI_TRIPS, TWEETS
from tests.building import (
    append_rows,
    append_log_lines,
    create_df,
    make_log_line,
    make_trip,
)
from tests.comparing import assert_matches_sql, assert_same_rows, rows, fetch_sql_rows

REFERENCE_SQL = {
    queries.tweet_csv_ingest: sql.LOADED_TWEETS,
    queries.trip_csv_ingest: sql.LOADED_TRIPS,
    queries.rating_delivery_merge: sql.MERGED_RATINGS,
    queries.movie_catalog_upsert: sql.UPSERTED_MOVIES,
    queries.csv_type_inference: sql.INFERRED_COLUMNS,
    queries.input_quality_report: sql.INPUT_QUALITY,
}


def create_csv_lines_df(spark, file_id, feed, *lines):
    numbered_lines = enumerate(["header", *lines], start=1)
    return create_df(
        spark,
        CSV_LINES.schema,
        [(file_id, feed, line_no, line) for line_no, line in numbered_lines],
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_load_job_row_counts_reconcile_with_reference_sql(spark, sample_dir):
    actual = rows(delivery_load_job(spark, sample_dir))
    stored_counts = {feed: n for feed, label, n in actual if label == "stored"}
    for feed, statement in (
        ("ratings", sql.MERGED_RATINGS),
        ("movies", sql.UPSERTED_MOVIES),
    ):
        assert stored_counts[feed] == len(fetch_sql_rows(statement, sample_dir))
    for feed, statement in (("tweets", sql.LOADED_TWEETS), ("trips", sql.LOADED_TRIPS)):
        accepted_flags = [row[2] for row in fetch_sql_rows(statement, sample_dir)]
        assert (
            stored_counts[feed],
            sum(n for name, _, n in actual if name == feed),
        ) == (sum(accepted_flags), len(accepted_flags))


def test_load_resumes_partial_file_and_is_idempotent(spark, tmp_path):
    lines_df = create_csv_lines_df(
        spark, 1, "tweets", "a,b,c,d", "short", "a,b,c,d", 'a,b,c,"open'
    )
    for delivery_df in (lines_df.filter("line_no <= 3"), lines_df, lines_df):
        loaded_df = deliveries.load(delivery_df, deliveries.TWEET_FEED, str(tmp_path))
    assert sorted(rows(loaded_df.select("line_no", "accepted"))) == [
        (2, True),
        (3, False),
        (4, True),
        (5, False),
    ]
    assert sorted(rows(deliveries.read_quarantine(spark, str(tmp_path)))) == [
        (1, 3, "short", "wrong number of fields"),
        (1, 5, 'a,b,c,"open', "broken quotes"),
    ]


def test_rejected_line_reports_first_validation_error(spark):
    validated_df = deliveries.check(
        create_csv_lines_df(spark, 1, "ratings", ",x,4,0", "1,2,four,x", "1,2,,"),
        deliveries.RATING_FEED,
    )
    assert [row.reason for row in validated_df.collect()] == [
        "missing user_id",
        "unreadable rating",
        None,
    ]


@pytest.mark.parametrize("order", [(1, 2), (2, 1, 2)], ids=str)
def test_merge_ratings_is_independent_of_delivery_order(spark, tmp_path, order):
    existing_df = create_df(
        spark,
        RATINGS.schema,
        [(1, 1, 3.0, 50), (1, 1, 2.0, 40), (2, 2, 1.0, None), (4, 4, 4.0, 4)],
    )
    lines_by_file = {1: ("1,1,5,10", "2,2,2,7", "3,3,1,9"), 2: ("2,2,,8", "3,3,4.5,9")}
    for file_id in order:
        merged_df = deliveries.merge_ratings(
            existing_df,
            create_csv_lines_df(spark, file_id, "ratings", *lines_by_file[file_id]),
            str(tmp_path),
        )
    assert_same_rows(
        rows(merged_df),
        [(1, 1, 3.0, 50), (2, 2, None, 8), (3, 3, 4.5, 9), (4, 4, 4.0, 4)],
    )


def test_interrupted_merge_can_be_retried(spark, tmp_path):
    existing_df = create_df(spark, RATINGS.schema, [(1, 1, 3.0, 50)])
    lines_df = create_csv_lines_df(spark, 1, "ratings", "1,1,4,60", "bad")
    deliveries.merge_ratings(existing_df, lines_df, str(tmp_path))
    # Simulate a crash after writing the data but before writing the _SUCCESS marker.
    max(tmp_path.glob("table/*/_SUCCESS")).unlink()
    assert rows(deliveries.merge_ratings(existing_df, lines_df, str(tmp_path))) == [
        (1, 1, 4.0, 60)
    ]
    assert deliveries.read_quarantine(spark, str(tmp_path)).count() == 1


def test_stale_catalog_file_does_not_overwrite_newer_records(spark, tmp_path):
    catalog_df = create_df(
        spark, MOVIES.schema, [(1, "Kept", "War"), (2, "Typo", "War")]
    )
    old_df = create_csv_lines_df(spark, 1, "movies", "2,Old,War", "3,Old,War")
    new_df = create_csv_lines_df(spark, 2, "movies", "2,New,", "3,New,")
    for lines_df in (old_df, new_df, old_df):
        upserted_df = deliveries.upsert_movies(catalog_df, lines_df, str(tmp_path))
    expected = [
        (1, "Kept", "War", "kept"),
        (2, "New", None, "updated"),
        (3, "New", None, "inserted"),
    ]
    assert sorted(rows(upserted_df)) == expected


def test_noop_merge_writes_no_new_table_version(spark, tmp_path):
    existing_df = create_df(spark, RATINGS.schema, [(1, 1, 3.0, 50)])
    deliveries.merge_ratings(
        existing_df,
        create_csv_lines_df(spark, 1, "ratings", "1,1,3,50", "1,1,5,9"),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("table/*"))) == 1


@pytest.mark.parametrize("as_files", [True, False], ids=["files", "table of lines"])
def test_rerun_parses_only_new_files_and_skips_write_if_none(
    spark, tmp_path, monkeypatch, as_files
):
    parsed_counts = []
    original_check = deliveries.check
    data_dir = append_rows(tmp_path, MOVIES, [(1, "Typo", "War")])
    monkeypatch.setattr(
        deliveries,
        "check",
        lambda lines_df, feed: parsed_counts.append(lines_df.count())
        or original_check(lines_df, feed),
    )

    def run_upsert():
        return sorted(
            rows(queries.movie_catalog_upsert(spark, data_dir, f"{data_dir}/out"))
        )

    for file_id, lines in enumerate(
        [["header", "1,Right,War", "bad"], ["header", "2,New,War"]]
    ):
        if as_files:
            (tmp_path / "deliveries/movies").mkdir(parents=True, exist_ok=True)
            (tmp_path / f"deliveries/movies/{file_id}.csv").write_text("\n".join(lines))
        else:
            append_rows(
                tmp_path,
                CSV_LINES,
                [(file_id, "movies", *line) for line in enumerate(lines, start=1)],
            )
        run_upsert()
    output_paths = set(tmp_path.glob("out/**/*"))
    assert run_upsert() == [
        (1, "Right", "War", "updated"),
        (2, "New", "War", "inserted"),
    ]
    assert parsed_counts == [3, 2, 0] and set(tmp_path.glob("out/**/*")) == output_paths


def test_missing_feed_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "deliveries").mkdir()
    assert rows(queries.trip_csv_ingest(spark, str(tmp_path))) == []


def test_type_inference_widens_on_single_mismatch_and_ignores_malformed_lines(
    spark, tmp_path
):
    lines = [
        'a,b,c,"d e",f',
        "1, 1 ,1,1,",
        f'"2",{2**31},1e3,x,',
        ",,,,",
        "x,x",
        'x,x,x,x,"open',
    ]
    data_dir = append_rows(
        tmp_path, CSV_LINES, [(1, "any", *line) for line in enumerate(lines, start=1)]
    )
    expected = [
        ("a", "int", 1),
        ("b", "bigint", 1),
        ("c", "double", 1),
        ("d e", "string", 1),
        ("f", "string", 3),
    ]
    assert [
        row[2:] for row in sorted(rows(queries.csv_type_inference(spark, data_dir)))
    ] == expected


def test_quality_report_detects_one_violation_per_check(spark, tmp_path):
    append_rows(
        tmp_path,
        TWEETS,
        [
            (" 1 ", "2", "20240226120000", "-06"),
            ("1", "north", "20240230120000", "1.5"),
        ],
    )
    append_rows(tmp_path, MOVIES, [(1, "A", "War")])
    append_rows(tmp_path, RATINGS, [(1, 1, 0.5, 1), (1, 1, 5.0, 2), (1, 2, 2.75, None)])
    append_rows(
        tmp_path,
        TAXI_TRIPS,
        [
            make_trip(1, 1, 2),
            make_trip(1, 1, 2),
            make_trip(2, 1, None, None, start="soon"),
        ],
    )
    data_dir = append_log_lines(
        tmp_path, make_log_line(0, "sent blk_1 to /10.0.0.1:1"), "blk_ 10.0.0.1"
    )
    actual = rows(queries.input_quality_report(spark, data_dir))
    row_counts = {table: n for table, check, n in actual if check == "rows"}
    assert row_counts == {"tweets": 2, "ratings": 3, "taxi_trips": 3, "log_lines": 2}
    assert [n for _, check, n in actual if check != "rows"] == [1] * 14
