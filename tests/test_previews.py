"""Tests for the row previews against the reference SQL for their full result sets."""

import json
from collections import Counter
from datetime import date

from millrace.plans.previews.queries import job_row_previews
from millrace.plans.ratings.sql import DATED_RATINGS
from millrace.plans.taxi.sql import ENRICHED_PAIRS, SAME_AREA_EDGES
from millrace.plans.tweets.sql import WEEKDAY_ROWS
from tests.comparing import get_physical_plan, rows, fetch_sql_rows

# Maps each preview to its reference SQL and the index of its date sort column, if any.
PREVIEW_CASES = {
    "weekday_tweets": (WEEKDAY_ROWS, 5),
    "dated_ratings": (DATED_RATINGS, 4),
    "area_pairs": (ENRICHED_PAIRS, None),
    "same_area_trips": (SAME_AREA_EDGES, None),
}


def test_each_preview_contains_first_rows_of_full_result(spark, tiny_dir):
    previews = job_row_previews(spark, tiny_dir)
    assert previews.dtypes == [
        ("preview", "string"),
        ("place", "int"),
        ("total_rows", "bigint"),
        ("record", "string"),
    ]
    assert "rangepartitioning" not in get_physical_plan(previews)
    actual = sorted(rows(previews))
    for name, (sql, sort_index) in PREVIEW_CASES.items():
        sql_rows = [
            tuple(str(v) if isinstance(v, date) else v for v in row)
            for row in fetch_sql_rows(sql, tiny_dir)
        ]
        assert [row[1:3] for row in actual if row[0] == name] == [
            (rank, len(sql_rows)) for rank in range(1, 11)
        ]
        records = [
            tuple(json.loads(row[3]).values()) for row in actual if row[0] == name
        ]
        assert Counter(records) <= Counter(sql_rows)
        if sort_index:
            assert [row[sort_index] or "" for row in records] == sorted(
                row[sort_index] or "" for row in sql_rows
            )[:10]


def test_empty_input_returns_no_previews(spark, empty_dir):
    assert rows(job_row_previews(spark, empty_dir)) == []
