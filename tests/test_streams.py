"""Multi-batch streaming tests on synthetic data: late records, restarts, batch replay and live runs."""

import os
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, isnull, raise_error
from pyspark.sql.streaming import DataStreamWriter

from millrace.plans.logs import job, streams
from millrace.plans.logs import queries as logs
from millrace.plans.logs import sql as log_sql
from millrace.plans.ratings import queries as ratings
from millrace.plans.ratings import sql as rating_sql
from millrace.plans.taxi import queries as taxi
from millrace.plans.taxi import sql as taxi_sql
from millrace.plans.tweets import queries as tweets
from millrace.plans.tweets import sql as tweet_sql
from millrace.session import configured
from millrace.sources.tables import LOG_LINES, MOVIES, RATINGS, TAXI_TRIPS, TWEETS
from millrace.streaming.outputs import build_append_output
from millrace.streaming.runner import run_and_read, run_live
from tests.building import (
    at,
    append_rows,
    append_log_lines,
    make_log_line,
    read_table_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows, rows

HOST = "10.0.0.1"


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    """Use two shuffle partitions, since each one opens and commits a state store on every query start."""
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def after(spark, tmp_path):
    """Return a helper that appends log lines, restarts the query from its checkpoint and collects its output."""
    return lambda query, *lines: rows(
        query(spark, append_log_lines(tmp_path / "in", *lines), str(tmp_path / "out"))
    )


def count_state_rows(spark, base_dir: Path, **options) -> int:
    (checkpoint,) = base_dir.glob("out/*/checkpoint")
    return (
        spark.read.format("statestore").options(**options).load(str(checkpoint)).count()
    )


def block_opening_line(seconds, block=1, host=HOST):
    return make_log_line(seconds, f"opening blk_{block} from /{host}:1 to /10.0.0.9:2")


def block_sealed_line(seconds, block=1, host=HOST, size=10):
    return make_log_line(seconds, f"sealed blk_{block} size {size} from /{host}:1")


def windows(counts: dict[int, int]) -> list[tuple]:
    return [(at(start), at(start + 60), count) for start, count in counts.items()]


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        pytest.param(
            logs.stream_log_timestamps,
            LOG_LINES,
            log_sql.LINES_WITH_EVENT_TIME,
            id="stamped lines",
        ),
        pytest.param(
            logs.stream_host_bytes, LOG_LINES, log_sql.HOST_BYTES, id="host bytes"
        ),
        pytest.param(
            logs.stream_host_sessions, LOG_LINES, log_sql.HOST_SESSIONS, id="sessions"
        ),
        pytest.param(
            logs.stream_unfinished_blocks,
            LOG_LINES,
            log_sql.UNFINISHED_BLOCKS,
            id="unfinished blocks",
        ),
        pytest.param(
            ratings.stream_genre_ratings, RATINGS, rating_sql.GENRE_TOTALS, id="genres"
        ),
        pytest.param(
            taxi.stream_area_pair_totals,
            TAXI_TRIPS,
            taxi_sql.DISTINCT_TRIP_TOTALS,
            id="area pairs",
        ),
        pytest.param(
            tweets.stream_tweet_cell_hours,
            TWEETS,
            tweet_sql.CELL_HOUR_COUNTS,
            id="cells",
        ),
    ],
)
def test_output_is_idempotent_across_restarts_and_batch_replay(
    spark, tiny_dir, tmp_path, query, table, statement
):
    data_dir = append_rows(tmp_path / "in", MOVIES, read_table_rows(tiny_dir, MOVIES))
    input_rows = read_table_rows(tiny_dir, table)
    for batch_index in range(3):
        append_rows(tmp_path / "in", table, input_rows[batch_index::3])
        result_df = query(spark, data_dir, str(tmp_path / "out"))
        if batch_index == 1:
            # Simulate a crash after the batch's output is written but before it is committed to the checkpoint.
            max(tmp_path.glob("out/*/checkpoint/commits/[0-9]*")).unlink()
    assert_matches_sql(result_df, statement, data_dir)


def test_processes_files_regardless_of_age(spark, tmp_path, after):
    after(logs.stream_host_bytes, block_sealed_line(0))
    append_log_lines(tmp_path / "in", block_sealed_line(1))
    one_month_ago = time.time() - 30 * 86_400
    os.utime(max(tmp_path.glob("in/*/*.parquet")), (one_month_ago, one_month_ago))
    assert after(logs.stream_host_bytes) == [(HOST, 20)]


def test_logs_dropped_rows_after_future_event_advances_watermark(after, caplog):
    after(logs.stream_datanode_windows, make_log_line(70 * 365 * 86_400))
    assert "late rows" not in caplog.text
    after(logs.stream_datanode_windows, make_log_line(0))
    assert "datanode_windows dropped 2 late rows" in caplog.text


def test_late_events_update_only_open_windows(spark, tmp_path, after):
    after(
        logs.stream_datanode_windows,
        make_log_line(40),
        make_log_line(65),
        make_log_line(900, component="store.NameKeeper"),
    )
    actual = after(
        logs.stream_datanode_windows,
        make_log_line(10),
        make_log_line(41),
        make_log_line(61),
    )
    assert_same_rows(actual, windows({0: 1, 30: 4, 60: 2}))
    assert count_state_rows(spark, tmp_path) == 2


def test_window_is_emitted_once_on_close(after):
    assert after(logs.stream_closed_windows, make_log_line(40), make_log_line(64)) == []
    assert after(
        logs.stream_closed_windows, make_log_line(59), make_log_line(65)
    ) == windows({0: 2})
    assert_same_rows(
        after(logs.stream_closed_windows, make_log_line(58), make_log_line(95)),
        windows({0: 2, 30: 5}),
    )


def test_closed_windows_remain_in_output_after_state_eviction(spark, tmp_path, after):
    after(logs.stream_host_window_traffic, block_sealed_line(0), block_sealed_line(65))
    actual = after(
        logs.stream_host_window_traffic,
        block_sealed_line(59),
        make_log_line(61, f"slow /{HOST}:1", level="WARN"),
    )
    assert_same_rows(actual, [(HOST, at(0), 1, 10, 0), (HOST, at(60), 2, 10, 1)])
    assert count_state_rows(spark, tmp_path) == 1


def test_sketches_persist_across_restarts(after):
    after(
        logs.stream_approx_active_blocks,
        block_sealed_line(0),
        block_sealed_line(1, block=2),
    )
    assert after(
        logs.stream_approx_active_blocks,
        block_sealed_line(2),
        block_sealed_line(3, block=3),
        make_log_line(4),
    ) == [(at(0), 5, 3, 1)]


def test_active_blocks_include_events_arriving_hours_late(after):
    after(
        logs.stream_approx_active_blocks,
        block_sealed_line(0),
        block_sealed_line(10_800),
    )
    actual = after(logs.stream_approx_active_blocks, block_sealed_line(1, block=2))
    assert sorted(actual) == [(at(0), 2, 2, 1), (at(10_800), 1, 1, 1)]


def test_host_bytes_are_stored_and_read_in_descending_order(tmp_path, after):
    after(
        logs.stream_host_bytes,
        block_sealed_line(0, host="1.1", size=5),
        block_sealed_line(0, host="2.2", size=7),
        block_opening_line(0, host="0.0"),
    )
    expected = [("1.1", 10), ("2.2", 7), ("0.0", None)]
    assert (
        after(logs.stream_host_bytes, block_sealed_line(0, host="1.1", size=5))
        == expected
    )
    part_files = sorted(max(tmp_path.glob("out/*/table/*")).glob("part-*"))
    assert [
        host
        for part_file in part_files
        for host in pq.read_table(part_file)["hostname"].to_pylist()
    ] == ["1.1", "2.2", "0.0"]


def test_deduplicates_lines_and_evicts_expired_state(spark, tmp_path, after):
    original = make_log_line(0, "pulse")
    case_variant = make_log_line(0, "Pulse")
    later_line = make_log_line(7200)
    after(logs.stream_log_dedup, *[original] * 25_000, "untimed")
    after(logs.stream_log_dedup, original, case_variant, later_line)
    assert count_state_rows(spark, tmp_path) == 1
    actual = after(logs.stream_log_dedup, original, later_line)
    assert_same_rows(
        actual, [(original, at(0)), (case_variant, at(0)), (later_line, at(7200))]
    )


def test_event_arriving_hours_late_merges_two_sessions(after):
    assert (
        len(
            after(
                logs.stream_host_sessions,
                block_sealed_line(0),
                block_sealed_line(120),
                block_sealed_line(181),
                block_sealed_line(11_000),
            )
        )
        == 4
    )
    actual = after(logs.stream_host_sessions, block_sealed_line(60))
    assert_same_rows(
        actual,
        [
            (HOST, at(0), at(120), 3),
            (HOST, at(181), at(181), 1),
            (HOST, at(11_000), at(11_000), 1),
        ],
    )


def test_transfer_join_matches_in_either_arrival_order_and_evicts_state(
    spark, tmp_path, after
):
    query = logs.stream_block_write_times
    # The first transfer crosses the hour boundary between the join's time buckets.
    assert (
        after(
            query,
            block_opening_line(3599),
            block_sealed_line(30, block=2),
            block_sealed_line(3601, host="10.0.0.2"),
        )
        == []
    )
    after(
        query,
        block_opening_line(3599),
        block_sealed_line(3598),
        block_sealed_line(4199),
        block_sealed_line(4199),
        block_sealed_line(4200),
        block_opening_line(30, block=2),
    )
    actual = after(
        query,
        block_sealed_line(4199, size=99),
        block_opening_line(20_000, block=3),
        block_sealed_line(20_000, block=4),
    )
    assert_same_rows(
        actual,
        [("blk_1", HOST, at(3599), at(4199), 600), ("blk_2", HOST, at(30), at(30), 0)],
    )
    assert [
        count_state_rows(spark, tmp_path, joinSide=side) for side in ("left", "right")
    ] == [1, 1]


def test_transfer_join_watermark_delay_is_configurable(after):
    long_watermark_query = partial(logs.stream_block_write_times, lateness="4 hours")
    after(
        long_watermark_query,
        block_opening_line(0),
        block_opening_line(10_800, block=2),
        block_sealed_line(10_800, block=3),
    )
    assert after(long_watermark_query, block_sealed_line(5)) == [
        ("blk_1", HOST, at(0), at(5), 5)
    ]


def test_unfinished_block_is_removed_when_sealed_and_restored_when_reopened(after):
    assert after(
        logs.stream_unfinished_blocks, block_opening_line(0), block_opening_line(0)
    ) == [("blk_1", 1, 0)]
    assert (
        after(
            logs.stream_unfinished_blocks, block_sealed_line(1), block_opening_line(0)
        )
        == []
    )
    assert after(logs.stream_unfinished_blocks, block_opening_line(2)) == [
        ("blk_1", 2, 1)
    ]


def test_watermark_drops_late_tweets_from_cell_hour_counts(spark, tmp_path):
    for times in (("100000", "130000"), ("103000", "133000")):
        data_dir = append_rows(
            tmp_path / "in",
            TWEETS,
            [("1", "2", f"20240226{time}", "0") for time in times],
        )
        counts_df = run_and_read(
            tweets.stream_cell_hour_counts(
                TWEETS.stream(spark, data_dir), str(tmp_path / "out"), "1 hour"
            )
        )
    assert sorted((hour.hour, count) for hour, _, _, count in rows(counts_df)) == [
        (10, 1),
        (13, 2),
    ]


def test_single_run_processes_multiple_micro_batches(spark, tmp_path):
    for seconds in (0, 10, 40):
        data_dir = append_log_lines(tmp_path / "in", make_log_line(seconds))
    output = streams.datanode_windows(
        LOG_LINES.stream(spark, data_dir, files_per_batch=1), str(tmp_path / "out")
    )
    assert_same_rows(rows(run_and_read(output)), windows({-30: 2, 0: 3, 30: 1}))


def expected_monitor_state(line_count: int) -> list[tuple]:
    return [
        ("lines", "timed", line_count),
        ("datanode_window", "2025-03-31 19:59:30", line_count),
        ("datanode_window", "2025-03-31 20:00:00", line_count),
        ("host_bytes", HOST, 10 * line_count),
        ("info_blocks", HOST, line_count),
    ]


def test_monitor_stops_after_run_seconds_and_resumes(spark, tmp_path):
    job.log_monitor_job(
        spark,
        append_log_lines(tmp_path / "in", block_sealed_line(0)),
        str(tmp_path / "out"),
        run_seconds=0.5,
    )
    assert spark.streams.active == []
    state_df = job.log_monitor_job(
        spark,
        append_log_lines(tmp_path / "in", block_sealed_line(1)),
        str(tmp_path / "out"),
    )
    assert_same_rows(rows(state_df), expected_monitor_state(2))


def test_non_replayable_source_accumulates_counts_across_connections(spark, tmp_path):
    for connection in ("first", "second"):
        feed_df = LOG_LINES.stream(
            spark, append_log_lines(tmp_path / connection, block_sealed_line(0))
        ).drop("line_id")
        state_df = job.monitor_feed(feed_df, str(tmp_path / "out"), run_seconds=2)
    assert_same_rows(rows(state_df), expected_monitor_state(2))


def test_archives_processed_source_files(spark, tmp_path):
    for seconds in range(4):
        data_dir = append_log_lines(tmp_path / "in", make_log_line(seconds))
    lines_df = LOG_LINES.stream(
        spark, data_dir, files_per_batch=1, archive_dir=str(tmp_path / "archive")
    )
    assert (
        run_and_read(build_append_output(lines_df, str(tmp_path / "out"))).count() == 4
    )
    remaining, archived = (
        list(tmp_path.glob(f"{folder}/**/0*.parquet")) for folder in ("in", "archive")
    )
    assert len(remaining) <= 2 and len(remaining) + len(archived) == 4


def test_print_stream_writes_to_console_with_fifteen_second_trigger(
    spark, tmp_path, monkeypatch
):
    trigger_calls = []
    original_trigger = DataStreamWriter.trigger
    monkeypatch.setattr(
        DataStreamWriter,
        "trigger",
        lambda self, **kwargs: trigger_calls.append(kwargs)
        or original_trigger(self, **kwargs),
    )
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    original_stdout = console.out()
    captured_stdout = spark._jvm.java.io.ByteArrayOutputStream()
    console.setOutDirect(spark._jvm.java.io.PrintStream(captured_stdout))
    try:
        job.print_stream(
            LOG_LINES.stream(
                spark,
                append_log_lines(tmp_path, block_sealed_line(0), block_sealed_line(1)),
            ),
            "host-bytes",
            run_seconds=1,
        )
    finally:
        console.setOutDirect(original_stdout)
    assert f"|{HOST}|20 " in captured_stdout.toString()
    assert trigger_calls == [{"processingTime": "15 seconds"}]


def test_stream_failure_stops_all_streams(spark, tmp_path):
    lines_df = LOG_LINES.stream(
        spark, append_log_lines(tmp_path / "in", "made-up failure")
    )
    failing_df = lines_df.filter(isnull(raise_error(col("line"))))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_live(
            build_append_output(lines_df, str(tmp_path / "sound")),
            build_append_output(failing_df, str(tmp_path / "failing")),
            seconds=120,
        )
    assert spark.streams.active == []


def test_starting_stream_preserves_session_config(spark, after):
    original_conf = spark.conf.getAll
    after(logs.stream_log_timestamps, make_log_line(0))
    assert spark.conf.getAll == original_conf
