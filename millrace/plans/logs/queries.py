"""Entry points for running each log report on the tables in ``data_dir``.

The ``stream_`` queries replay the stored lines through a streaming output and return its table. With an
``output_dir``, later calls process only newly arrived files.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.models.block_faults import score_blocks
from millrace.models.log_templates import discover_templates
from millrace.plans.logs import audits, reports, streams
from millrace.sources.tables import BLOCK_LABELS, LOG_LINES
from millrace.sources.workspace import resolve_output_path, save_table
from millrace.streaming.outputs import StreamOutput
from millrace.streaming.runner import run_and_read


def _replay_log_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    output: Callable[[DataFrame, str], StreamOutput],
) -> DataFrame:
    return run_and_read(
        output(
            LOG_LINES.stream(spark, data_dir),
            resolve_output_path(spark, output_dir, name),
        )
    )


def log_field_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each line's timestamp, level, component, block, address and size into a Parquet table."""
    fields = reports.build_field_table(LOG_LINES.read(spark, data_dir))
    return save_table(fields, resolve_output_path(spark, output_dir, "log_fields"))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that arrived behind the 5-second watermark and may be missing from windowed counts."""
    return audits.find_late_lines(LOG_LINES.read(spark, data_dir))


def lateness_limit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late lines at thresholds from 5 seconds to an hour, to help choose a watermark delay."""
    return audits.count_late_lines_by_threshold(LOG_LINES.read(spark, data_dir))


def host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over ten minutes between consecutive mentions of a host."""
    return audits.find_host_activity_gaps(LOG_LINES.read(spark, data_dir))


def block_copy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks with fewer than three sealed replicas or with mismatched replica sizes."""
    return audits.find_unhealthy_blocks(LOG_LINES.read(spark, data_dir))


def block_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's history: its time range, line and host counts, and actions in order."""
    return audits.build_block_histories(LOG_LINES.read(spark, data_dir))


def host_transfer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score storage hosts by PageRank over their incoming block transfers."""
    return audits.compute_host_pagerank(LOG_LINES.read(spark, data_dir))


def log_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log message templates, with how often and when each occurred, to spot new or rare ones."""
    return discover_templates(LOG_LINES.read(spark, data_dir))


def block_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each block's fault probability, training on the labels that aren't held out."""
    return score_blocks(
        LOG_LINES.read(spark, data_dir),
        BLOCK_LABELS.read(spark, data_dir).filter("NOT held_out"),
    )


def stream_log_timestamps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every line with its event time."""
    return _replay_log_stream(
        spark, data_dir, output_dir, "stamped_lines", streams.stamped_lines
    )


def stream_datanode_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count DataNode lines per 60-second window, sliding by 30 seconds."""
    return _replay_log_stream(
        spark, data_dir, output_dir, "datanode_windows", streams.datanode_windows
    )


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the DataNode windows whose counts are final."""
    return _replay_log_stream(
        spark,
        data_dir,
        output_dir,
        "closed_datanode_windows",
        streams.closed_datanode_windows,
    )


def stream_host_bytes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum block bytes per host."""
    return _replay_log_stream(
        spark, data_dir, output_dir, "host_bytes", streams.host_byte_ranking
    )


def stream_info_host_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count block-related INFO lines per host."""
    return _replay_log_stream(
        spark, data_dir, output_dir, "info_host_counts", streams.host_info_ranking
    )


def stream_host_window_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the line count, total bytes and problem count per host and minute."""
    return _replay_log_stream(
        spark, data_dir, output_dir, "host_traffic", streams.host_traffic
    )


def stream_approx_active_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of active blocks and hosts per ten-minute window."""
    return _replay_log_stream(
        spark, data_dir, output_dir, "active_blocks", streams.active_blocks
    )


def stream_log_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: str = streams.RECONNECT_LATENESS,
) -> DataFrame:
    """Deduplicate timestamped lines, which senders may resend after reconnecting."""
    return _replay_log_stream(
        spark,
        data_dir,
        output_dir,
        "distinct_lines",
        partial(streams.distinct_lines, lateness=lateness),
    )


def stream_host_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each host's activity, starting a new session after more than a minute of inactivity."""
    return _replay_log_stream(
        spark, data_dir, output_dir, "host_sessions", streams.host_sessions
    )


def stream_block_write_times(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: str = streams.RECONNECT_LATENESS,
) -> DataFrame:
    """Return the start, end and duration of each block transfer whose lines arrive within ``lateness``."""
    output = partial(streams.block_write_times, lateness=lateness)
    return _replay_log_stream(spark, data_dir, output_dir, "block_write_times", output)


def stream_unfinished_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find blocks with more transfers started than finished."""
    return _replay_log_stream(
        spark, data_dir, output_dir, "unfinished_blocks", streams.unfinished_blocks
    )
