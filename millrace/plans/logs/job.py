"""End-to-end log monitoring job: keep parsed lines, DataNode activity and two host rankings up to date together."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    nvl2,
    unix_seconds,
    xxhash64,
)

from millrace.functions import clock
from millrace.operators.summary import build_section, union_sections
from millrace.plans.logs import reports, streams
from millrace.sources import files
from millrace.sources.tables import LOG_LINES
from millrace.sources.workspace import generate_temp_path, resolve_output_path
from millrace.streaming.outputs import (
    StreamOutput,
    read_as_stream,
    build_console_output,
)
from millrace.streaming.runner import run_available_now, run_live

# Maps each console view to its report function, output mode and trigger interval.
CONSOLE_VIEWS = {
    "lines": (reports.stamped, "append", "0 seconds"),
    "windows": (reports.component_windows, "update", "0 seconds"),
    "host-bytes": (
        lambda lines: reports.sort_host_totals(reports.host_bytes(lines)),
        "complete",
        reports.TRIGGER_INTERVAL,
    ),
    "info-blocks": (
        lambda lines: reports.sort_host_totals(reports.count_info_block_lines(lines)),
        "complete",
        reports.TRIGGER_INTERVAL,
    ),
}


class Monitor(NamedTuple):
    """The monitor's outputs. Raw text is read and parsed once into ``lines``; the reports stream from that table."""

    lines: StreamOutput
    windows: StreamOutput
    host_bytes: StreamOutput
    info_blocks: StreamOutput

    @classmethod
    def of(cls, lines: DataFrame, base_dir: str) -> "Monitor":
        """Build the outputs for a stream of lines, each with its table and checkpoint under ``base_dir``."""
        parsed_output = streams.build_parsed_lines_output(
            lines, f"{base_dir}/parsed_lines"
        )
        parsed_lines = read_as_stream(parsed_output)
        return cls(
            parsed_output,
            streams.datanode_windows(parsed_lines, f"{base_dir}/datanode_windows"),
            streams.host_byte_ranking(parsed_lines, f"{base_dir}/host_bytes"),
            streams.host_info_ranking(parsed_lines, f"{base_dir}/info_host_counts"),
        )

    def catch_up(self) -> None:
        """Process all available input so that every output reflects the same lines."""
        run_available_now(self.lines)
        run_available_now(self.windows, self.host_bytes, self.info_blocks)

    def read(self) -> DataFrame:
        """Summarize the current contents of the outputs as (report, label, n)."""
        timestamp_status = nvl2("event_time", lit("timed"), lit("untimed")).alias(
            "timing"
        )
        window_start = clock.clock_text(unix_seconds("window_start"))
        return union_sections(
            build_section(
                "lines",
                self.lines.read().groupBy(timestamp_status).count(),
                "timing",
                n="count",
            ),
            build_section(
                "datanode_window", self.windows.read(), window_start, n="datanode_count"
            ),
            build_section(
                "host_bytes", self.host_bytes.read(), "hostname", n="total_bytes"
            ),
            build_section(
                "info_blocks", self.info_blocks.read(), "hostname", n="entry_count"
            ),
        )


def log_monitor_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_seconds: float | None = None,
) -> DataFrame:
    """Process the log lines in ``data_dir``, plus any that arrive within ``run_seconds`` if it is set.

    A later run with the same ``output_dir`` resumes from the checkpoints. Returns the state of all reports.
    """
    monitor = Monitor.of(
        LOG_LINES.stream(spark, data_dir),
        resolve_output_path(spark, output_dir, "log_monitor"),
    )
    if run_seconds is not None:
        run_live(*monitor, seconds=run_seconds)
    monitor.catch_up()
    return monitor.read()


def monitor_feed(
    feed: DataFrame, output_dir: str, run_seconds: float | None = None
) -> DataFrame:
    """Monitor a non-replayable stream, such as a socket, with ``received_at`` and ``line`` columns.

    A dedicated query writes the lines to a landing directory that the reports read from. This uses a single
    connection, gives all reports the same input, and counts each landed line exactly once across restarts.
    Processed files are archived to keep the landing directory small.
    Without ``run_seconds`` the monitor runs until it is interrupted.
    """
    spark = feed.sparkSession
    base_dir = resolve_output_path(spark, output_dir, "log_monitor")
    landing_dir = f"{base_dir}/received/{LOG_LINES.name}.parquet"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        line_id = xxhash64("received_at", lit(batch_id), monotonically_increasing_id())
        batch.select(line_id.alias("line_id"), "received_at", "line").write.parquet(
            landing_dir, mode="append"
        )

    # A new connection cannot resume from the previous one's offsets, so it needs a fresh checkpoint.
    landing_output = StreamOutput(
        spark,
        generate_temp_path(spark, "feed"),
        feed.writeStream.foreachBatch(write_batch),
        refresh="1 second",
    )
    files.make_folder(spark, landing_dir)
    monitor = Monitor.of(
        LOG_LINES.stream(
            spark, f"{base_dir}/received", archive_dir=f"{base_dir}/archive"
        ),
        base_dir,
    )
    run_live(landing_output, *monitor, seconds=run_seconds)
    monitor.catch_up()
    return monitor.read()


def print_stream(
    lines: DataFrame, view: str, num_rows: int = 20, run_seconds: float | None = None
) -> None:
    """Print the first ``num_rows`` rows of one of the ``CONSOLE_VIEWS`` after each batch. Results are not persisted."""
    build_report, output_mode, trigger_interval = CONSOLE_VIEWS[view]
    console = build_console_output(
        build_report(lines),
        generate_temp_path(lines.sparkSession, "console"),
        output_mode,
        num_rows,
        trigger_interval,
    )
    run_live(console, seconds=run_seconds)
