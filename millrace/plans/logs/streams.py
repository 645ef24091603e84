"""Streaming outputs for the log monitor.

Each takes a stream of log lines and a folder for its table and checkpoint. Run them with ``run_available_now`` or
``run_live`` from ``millrace.streaming.runner``; reusing a folder resumes from its checkpoint.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, sha2, unhex, unix_seconds

from millrace.functions import logtext
from millrace.operators.projection import select_once
from millrace.plans.logs import reports
from millrace.plans.logs.reports import (
    LATENESS,
    TRIGGER_INTERVAL,
    parse_lines,
    select_timestamped_lines,
)
from millrace.streaming.outputs import (
    StreamOutput,
    build_running_totals_output,
    build_append_output,
    build_overwrite_output,
    build_upsert_output,
)
from millrace.streaming.state import deduplicate, join_within_interval

# Watermark delay for outputs that must include late data delivered after a sender reconnects.
RECONNECT_LATENESS = "1 hour"


def stamped_lines(lines: DataFrame, folder: str) -> StreamOutput:
    """Append every line with its event time."""
    return build_append_output(reports.stamped(lines), folder)


def build_parsed_lines_output(lines: DataFrame, folder: str) -> StreamOutput:
    """Append every line with its event time and other parsed fields for downstream streams."""
    return build_append_output(parse_lines(lines), folder)


def datanode_windows(
    lines: DataFrame, folder: str, lateness: str = LATENESS
) -> StreamOutput:
    """Upsert the count for each DataNode activity window, including open windows."""
    return build_upsert_output(
        reports.component_windows(lines, lateness=lateness), folder, ["window_start"]
    )


def closed_datanode_windows(
    lines: DataFrame, folder: str, lateness: str = LATENESS
) -> StreamOutput:
    """Append each DataNode activity window once its count is final."""
    return build_append_output(
        reports.component_windows(lines, lateness=lateness), folder
    )


def _build_ranked_output(totals: DataFrame, folder: str) -> StreamOutput:
    output = build_overwrite_output(
        reports.sort_host_totals(totals), folder, refresh=TRIGGER_INTERVAL
    )
    # Sort again on read: the files are numbered in rank order, but Spark reads the largest file first.
    return replace(output, read=lambda: reports.sort_host_totals(output.read()))


def host_byte_ranking(lines: DataFrame, folder: str) -> StreamOutput:
    """Overwrite the host ranking after each batch, ordered by total bytes descending with nulls last."""
    return _build_ranked_output(reports.host_bytes(lines), folder)


def host_info_ranking(lines: DataFrame, folder: str) -> StreamOutput:
    """Overwrite the host ranking after each batch, ordered by descending count of block-related INFO lines."""
    return _build_ranked_output(reports.count_info_block_lines(lines), folder)


def host_traffic(
    lines: DataFrame, folder: str, lateness: str = LATENESS
) -> StreamOutput:
    """Upsert per-minute traffic for each host. Closed windows are evicted from state but remain in the table."""
    return build_upsert_output(
        reports.aggregate_host_traffic(lines, lateness=lateness),
        folder,
        ["hostname", "window_start"],
    )


def active_blocks(lines: DataFrame, folder: str) -> StreamOutput:
    """Maintain approximate distinct block and host counts per ten-minute window, including all late data."""
    steps = reports.activity_sketches, reports.combined_sketches, reports.active_blocks
    return build_running_totals_output(lines, folder, ["window"], *steps)


def distinct_lines(
    lines: DataFrame, folder: str, lateness: str = RECONNECT_LATENESS
) -> StreamOutput:
    """Deduplicate and append timestamped lines. Deduplication state is retained for ``lateness``."""
    return build_append_output(
        deduplicate(
            select_timestamped_lines(lines, "line"),
            ["line", "event_time"],
            ("event_time", lateness),
        ),
        folder,
    )


def host_sessions(lines: DataFrame, folder: str, gap_seconds: int = 60) -> StreamOutput:
    """Sessionize each host's activity, ending a session after more than ``gap_seconds`` of inactivity.

    An arbitrarily late line can merge two sessions, so the table stores each host's first event time, last event time
    and line count per ``gap_seconds`` interval. Adjacent intervals are merged into sessions on read.
    """
    aggregate_intervals, sessionize = (
        partial(step, gap_seconds=gap_seconds)
        for step in (reports.host_spells, reports.host_sessions)
    )
    return build_running_totals_output(
        lines,
        folder,
        ["interval", "hostname"],
        aggregate_intervals,
        reports.combined_spells,
        sessionize,
    )


def block_write_times(
    lines: DataFrame,
    folder: str,
    max_seconds: int = 600,
    lateness: str = RECONNECT_LATENESS,
) -> StreamOutput:
    """Append block transfer durations, joining each start event to every end event within ``max_seconds``."""
    join_keys = ["block_id", "hostname"]

    def extract_events(marker: str, time_column: str) -> DataFrame:
        events = select_timestamped_lines(
            lines.filter(col("line").contains(marker)), *join_keys
        )
        valid_events = events.filter(
            "block_id != '' AND hostname != ''"
        ).withColumnRenamed("event_time", time_column)
        return deduplicate(valid_events, valid_events.columns, (time_column, lateness))

    starts = extract_events(logtext.OPENING, "opened_at")
    ends = extract_events(logtext.SEALED, "sealed_at")
    transfers = join_within_interval(
        starts, ends, join_keys, "opened_at", "sealed_at", max_seconds
    )
    duration_seconds = unix_seconds("sealed_at") - unix_seconds("opened_at")
    return build_append_output(
        transfers.withColumn("seconds", duration_seconds), folder
    )


def unfinished_blocks(lines: DataFrame, folder: str) -> StreamOutput:
    """Maintain a table of blocks with more transfers opened than sealed, ignoring duplicate lines.

    Arbitrarily late lines and lines without a timestamp are counted, so a watermark cannot bound the state.
    Lines are deduplicated by their SHA-256 digest.
    """
    line = col("line")
    is_opening = line.contains(logtext.OPENING)
    is_sealed = line.contains(logtext.SEALED)
    events = select_once(
        parse_lines(lines).filter(is_opening | is_sealed),
        unhex(sha2(line, 256)).alias("digest"),
        "block_id",
        is_opening.alias("opens"),
        is_sealed.alias("seals"),
    )
    counts = (
        deduplicate(events.filter("block_id != ''"), ["digest"])
        .groupBy("block_id")
        .agg(count_if("opens").alias("opened"), count_if("seals").alias("sealed"))
    )
    return build_upsert_output(
        counts, folder, ["block_id"], keep=col("opened") > col("sealed")
    )
