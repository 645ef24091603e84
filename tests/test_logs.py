"""Test log reports against reference SQL (all lines in one batch) and hand-computed results for synthetic lines."""

import random

import pytest

from millrace.plans.logs import audits, queries, reports, sql
from millrace.plans.logs.job import log_monitor_job
from millrace.sources.tables import BLOCK_LABELS, LOG_LINES
from tests.building import (
    at,
    append_rows,
    append_log_lines,
    create_df,
    make_log_line,
    read_table_rows,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    measure_shuffle_bytes,
    fetch_sql_rows,
)

REFERENCE_SQL = {
    log_monitor_job: sql.LOG_MONITOR,
    queries.log_field_table: sql.FIELD_TABLE,
    queries.late_log_lines: sql.LATE_LINES,
    queries.lateness_limit_losses: sql.LATE_LINES_BY_THRESHOLD,
    queries.host_silences: sql.HOST_ACTIVITY_GAPS,
    queries.block_copy_audit: sql.UNHEALTHY_BLOCKS,
    queries.block_histories: sql.BLOCK_HISTORIES,
    queries.host_transfer_pagerank: sql.HOST_PAGERANK,
    queries.stream_log_timestamps: sql.LINES_WITH_EVENT_TIME,
    queries.stream_datanode_windows: sql.DATANODE_WINDOWS,
    queries.stream_closed_windows: sql.CLOSED_DATANODE_WINDOWS,
    queries.stream_host_bytes: sql.HOST_BYTES,
    queries.stream_info_host_counts: sql.INFO_BLOCK_COUNTS,
    queries.stream_host_window_traffic: sql.HOST_TRAFFIC,
    queries.stream_log_dedup: sql.DISTINCT_LINES,
    queries.stream_host_sessions: sql.HOST_SESSIONS,
    queries.stream_block_write_times: sql.BLOCK_WRITE_TIMES,
    queries.stream_unfinished_blocks: sql.UNFINISHED_BLOCKS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_late_lines_match_reference_sql_without_broadcast_joins(
    spark, no_broadcasts, sample_dir
):
    assert_matches_sql(
        queries.late_log_lines(spark, sample_dir), sql.LATE_LINES, sample_dir
    )


def test_approx_block_and_host_counts_are_within_tolerance(spark, data_dir):
    actual = sorted(rows(queries.stream_approx_active_blocks(spark, data_dir)))
    for approx_row, exact_row in zip(
        actual, sorted(fetch_sql_rows(sql.ACTIVE_BLOCKS, data_dir)), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=3)


def test_lateness_uses_watermark_from_earlier_batches_only(spark):
    arrivals = [(0, 100), (14.999999, 0), (15, 95), (15, 94), (2 * 86_400, 90)]
    lines_df = create_df(
        spark,
        LOG_LINES.schema,
        [
            (n, at(arrival_time), make_log_line(event_time))
            for n, (arrival_time, event_time) in enumerate(arrivals)
        ],
    )
    assert sorted(rows(audits.find_late_lines(lines_df))) == [
        (3, at(94), at(95), 1),
        (4, at(90), at(95), 5),
    ]


def test_lines_without_host_are_aggregated_separately_unless_dropped(spark):
    lines_df = create_df(
        spark,
        "line string",
        zip(
            [
                make_log_line(0, "blk_1 size 5"),
                make_log_line(0, "blk_1 from /10.0.0.1:80"),
            ]
        ),
    )
    assert_same_rows(rows(reports.host_bytes(lines_df)), [("", 5), ("10.0.0.1", None)])
    assert rows(reports.host_bytes(lines_df, drop_unmatched=True)) == [
        ("10.0.0.1", None)
    ]
    assert rows(reports.count_info_block_lines(lines_df, drop_unmatched=True)) == [
        ("10.0.0.1", 1)
    ]


def test_late_line_count_decreases_as_lateness_threshold_increases(spark, tmp_path):
    arrivals = [(0, 4000), (20, 3995), (20, 3960), (20, 0)]
    lines = [
        (n, at(arrival_time), make_log_line(event_time))
        for n, (arrival_time, event_time) in enumerate(arrivals)
    ] + [(9, at(20), "untimed")]
    actual = sorted(
        rows(
            queries.lateness_limit_losses(
                spark, append_rows(tmp_path, LOG_LINES, lines)
            )
        )
    )
    assert actual == [
        (5, 2, 50),
        (30, 2, 50),
        *((threshold, 1, 25) for threshold in (60, 300, 900, 1800, 3600)),
    ]


def test_host_activity_includes_destinations_and_addresses_without_port(
    spark, tmp_path
):
    heartbeat_message = "pulse /10.0.0.1:1 /10.0.0.2:1 /10.0.0.3:1"
    transfer_lines = make_log_line(
        600, "opening blk_1 from /10.0.0.9:1 to /10.0.0.2:1"
    ), make_log_line(500, "sent blk_1 to 10.0.0.3")
    data_dir = append_log_lines(
        tmp_path,
        make_log_line(0, heartbeat_message),
        *transfer_lines,
        make_log_line(1100, heartbeat_message),
    )
    assert rows(queries.host_silences(spark, data_dir)) == [
        ("10.0.0.1", at(0), at(1100), 1100)
    ]


def test_distinct_seal_events_count_as_replicas_regardless_of_address(spark, tmp_path):
    def make_seal_line(block_id, seconds, address="/10.0.0.1:1", size=10):
        return make_log_line(
            seconds, f"sealed blk_{block_id} size {size} from {address}"
        )

    same_sender_and_no_port = (
        make_seal_line(1, 0),
        make_seal_line(1, 1),
        make_seal_line(1, 2, "/10.0.0.2"),
    )
    with_duplicate = (make_seal_line(2, 0), make_seal_line(2, 0), make_seal_line(2, 1))
    with_size_mismatch = (
        make_seal_line(3, 0),
        make_seal_line(3, 1),
        make_seal_line(3, 2, size=9),
    )
    never_sealed = make_log_line(0, "opening blk_4 from /10.0.0.1:1 to /10.0.0.2:1")
    data_dir = append_log_lines(
        tmp_path,
        *same_sender_and_no_port,
        *with_duplicate,
        *with_size_mismatch,
        never_sealed,
    )
    actual = sorted(rows(queries.block_copy_audit(spark, data_dir)))
    assert actual == [
        ("blk_2", 2, 10, 10),
        ("blk_3", 3, 9, 10),
        ("blk_4", 0, None, None),
    ]


def test_block_audit_meets_false_positive_rate_and_recall_thresholds(spark, sample_dir):
    flagged_blocks = {
        row[0] for row in rows(queries.block_copy_audit(spark, sample_dir))
    }
    labels = read_table_rows(sample_dir, BLOCK_LABELS)
    normal_flags, anomaly_flags = (
        [
            block_id in flagged_blocks
            for block_id, is_anomaly, _ in labels
            if is_anomaly == label
        ]
        for label in (False, True)
    )
    assert sum(normal_flags) < 0.06 * len(normal_flags) and sum(
        anomaly_flags
    ) > 0.5 * len(anomaly_flags)


def test_block_history_deduplicates_and_orders_matching_lines(spark, tmp_path):
    opening_line = make_log_line(5, "opening blk_1 from /10.0.0.1:1 to 10.0.0.2")
    other_lines = (
        make_log_line(90, "dropped blk_2 blk_1 blk_1"),
        make_log_line(5, "sealed blk_1 from /10.0.0.1:2"),
        "untimed blk_1",
    )
    assert sorted(
        rows(
            queries.block_histories(
                spark,
                append_log_lines(tmp_path, *other_lines, opening_line, opening_line),
            )
        )
    ) == [
        ("blk_1", at(5), at(90), 3, 2, ["opening", "sealed", "dropped"]),
        ("blk_2", at(90), at(90), 1, 0, ["dropped"]),
    ]


def test_block_history_breaks_timestamp_ties_by_full_line_text(spark, tmp_path):
    # Synthetic lines that differ only after a long common prefix, with lengths on both sides of the truncation limit.
    lines = [
        make_log_line(
            5,
            f"{action}{length} blk_1 10.0.0.{length} blk_{length % 3}",
            level="é" * length,
        )
        for length in (*range(170, 250, 3), 400)
        for action in ("sent", "Sent", "dropped")
    ]
    truncated_lines = [
        lines[-1].replace("é", "blk_1", 1)[:length] for length in (255, 256, 257, 258)
    ]
    lines_with_tab = [
        line.replace(" 200005", "\t200006") for line in (lines[0], lines[-1])
    ]
    data_dir = append_log_lines(
        tmp_path, *lines_with_tab, *lines, *truncated_lines, *reversed(lines)
    )
    assert_matches_sql(
        queries.block_histories(spark, data_dir), sql.BLOCK_HISTORIES, data_dir
    )


def test_block_history_skips_nulls_and_lines_without_timestamp_or_block_id(spark):
    # Synthetic malformed lines.
    malformed_lines = [
        None,
        "",
        "blk_1",
        "blk_1 " * 99,
        "250231 200000 blk_1",
        make_log_line(0, "sent blk_"),
        make_log_line(0),
    ]
    lines_df = create_df(
        spark, "line string", zip([*malformed_lines, "250331 200000 blk_1"] * 2)
    )
    assert rows(audits.build_block_histories(lines_df)) == [
        ("blk_1", at(0), at(0), 1, 0, [""])
    ]


def test_block_history_does_not_shuffle_full_line_per_block(spark):
    rng = random.Random(1)
    block_ids_per_line = [
        [f"blk_{rng.getrandbits(63)}" for _ in range(2000)] for _ in range(2)
    ]
    lines_df = create_df(
        spark,
        "line string",
        [
            (make_log_line(0, "dropped " + " ".join(block_ids)),)
            for block_ids in block_ids_per_line
        ],
    )
    assert measure_shuffle_bytes(
        spark, lambda: audits.build_block_histories(lines_df)
    ) < 500 * sum(map(len, block_ids_per_line))
