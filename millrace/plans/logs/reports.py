"""Log reports that work on both streaming and batch DataFrames.

Input may contain raw text in the ``line`` column or fields that are already parsed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    nullif,
    timestamp_seconds,
    try_sum,
    unix_seconds,
    window,
)

from millrace.functions import clock, logtext
from millrace.operators.projection import select_once
from millrace.operators.sketches import distinct_sketch

LATENESS_SECONDS = 5
LATENESS = f"{LATENESS_SECONDS} seconds"
TRIGGER_SECONDS = 15
TRIGGER_INTERVAL = f"{TRIGGER_SECONDS} seconds"

_FIELD_PARSERS = {
    "event_time": logtext.event_time,
    "log_level": logtext.log_level,
    "component": logtext.component,
    "block_id": logtext.block_id,
    "source": logtext.source,
    "hostname": logtext.hostname,
    "block_size": logtext.block_size,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a column for each parsed field not already in ``lines``. Spark prunes the unused ones."""
    return lines.withColumns(
        {
            name: parser(col("line"))
            for name, parser in _FIELD_PARSERS.items()
            if name not in lines.columns
        }
    )


def select_timestamped_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, which may be parsed fields, and ``event_time`` from the lines that have an event time."""
    return select_once(parse_lines(lines), *columns, "event_time").filter(
        isnotnull("event_time")
    )


def build_field_table(lines: DataFrame) -> DataFrame:
    """Return each line's ID and all of its parsed fields."""
    return parse_lines(lines).select("line_id", *_FIELD_PARSERS)


def stamped(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Return every line with its event time. The watermark is for downstream operators and drops no rows here."""
    passthrough_columns = lines.drop("received_at", "event_time").columns
    return (
        parse_lines(lines)
        .select(*passthrough_columns, "event_time")
        .withWatermark("event_time", lateness)
    )


def component_windows(
    lines: DataFrame,
    component: str = "DataNode",
    length: str = "60 seconds",
    slide: str = "30 seconds",
    lateness: str = LATENESS,
) -> DataFrame:
    """Count lines whose component name contains ``component`` per sliding event-time window."""
    return (
        select_timestamped_lines(
            parse_lines(lines).filter(col("component").contains(component))
        )
        .withWatermark("event_time", lateness)
        .groupBy(window("event_time", length, slide))
        .count()
        .select("window.*", "count")
        .toDF("window_start", "window_end", f"{component.lower()}_count")
    )


def _aggregate_by_host(
    parsed_lines: DataFrame, agg_expr: Column, drop_unmatched: bool
) -> DataFrame:
    totals = parsed_lines.groupBy("hostname").agg(agg_expr)
    return totals.filter("hostname != ''") if drop_unmatched else totals


def host_bytes(lines: DataFrame, drop_unmatched: bool = False) -> DataFrame:
    """Sum block sizes per host (null if it has none or on 64-bit overflow). Lines without a host group under ''."""
    return _aggregate_by_host(
        parse_lines(lines), try_sum("block_size").alias("total_bytes"), drop_unmatched
    )


def count_info_block_lines(lines: DataFrame, drop_unmatched: bool = False) -> DataFrame:
    """Count block-related INFO lines per host. Lines without a host group under ''."""
    info_block_lines = parse_lines(lines).filter(
        "log_level = 'INFO' AND block_id != ''"
    )
    return _aggregate_by_host(
        info_block_lines, count("*").alias("entry_count"), drop_unmatched
    )


def sort_host_totals(host_totals: DataFrame) -> DataFrame:
    """Sort per-host totals in descending order, with nulls last."""
    (total_column,) = host_totals.drop("hostname").columns
    return host_totals.orderBy(desc(total_column), "hostname")


def aggregate_host_traffic(
    lines: DataFrame, length: str = "1 minute", lateness: str = LATENESS
) -> DataFrame:
    """Return the line count, total bytes and problem count per host and event-time window."""
    return (
        select_timestamped_lines(lines, "hostname", "block_size", "log_level")
        .withWatermark("event_time", lateness)
        .groupBy("hostname", window("event_time", length))
        .agg(
            count("*").alias("line_count"),
            try_sum("block_size").alias("total_bytes"),
            count_if(col("log_level").isin(*logtext.PROBLEM_LEVELS)).alias(
                "problem_count"
            ),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )


def activity_sketches(lines: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Return the line count and HLL sketches of ``blocks`` and ``hosts`` per event-time ``window`` (epoch seconds)."""
    block_sketch, host_sketch = (
        distinct_sketch(nullif(name, lit(""))) for name in ("block_id", "hostname")
    )
    return (
        select_timestamped_lines(lines, "block_id", "hostname")
        .groupBy(
            clock.floor_to_interval(unix_seconds("event_time"), window_seconds).alias(
                "window"
            )
        )
        .agg(
            count("*").alias("line_count"),
            block_sketch.alias("blocks"),
            host_sketch.alias("hosts"),
        )
    )


def combined_sketches(sketches: DataFrame) -> DataFrame:
    """Merge ``activity_sketches`` results into one row per window."""
    merged = (hll_union_agg(name).alias(name) for name in ("blocks", "hosts"))
    return sketches.groupBy("window").agg(
        F.sum("line_count").alias("line_count"), *merged
    )


def active_blocks(sketches: DataFrame) -> DataFrame:
    """Return each window's line count and approximate distinct block and host counts from ``activity_sketches``."""
    estimates = (
        hll_sketch_estimate(f"{name}s").alias(f"{name}_estimate")
        for name in ("block", "host")
    )
    return sketches.select(
        timestamp_seconds("window").alias("window_start"), "line_count", *estimates
    )


def host_spells(lines: DataFrame, gap_seconds: int) -> DataFrame:
    """Map each timestamped line with a host to a partial session, bucketed into an ``interval`` of ``gap_seconds``."""
    event_time = col("event_time")
    interval = clock.floor_to_interval(unix_seconds(event_time), gap_seconds).alias(
        "interval"
    )
    session_columns = (
        event_time.alias("first_time"),
        event_time.alias("last_time"),
        lit(1).alias("line_count"),
    )
    return (
        select_timestamped_lines(lines, "hostname")
        .filter("hostname != ''")
        .select(interval, "hostname", *session_columns)
    )


def combined_spells(spells: DataFrame, by: str = "interval") -> DataFrame:
    """Merge partial sessions per host and value of ``by``. An interval is too short to contain a session gap."""
    return spells.groupBy(by, "hostname").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("line_count").alias("line_count"),
    )


def host_sessions(spells: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge ``combined_spells`` rows up to ``gap_seconds`` apart into sessions. Even hot hosts have one per interval."""
    host_window = Window.partitionBy("hostname").orderBy("interval")
    idle_seconds = unix_seconds("first_time") - unix_seconds(
        lag("last_time").over(host_window)
    )
    with_gap_flags = spells.withColumn("after_gap", idle_seconds > gap_seconds)
    with_session_ids = with_gap_flags.withColumn(
        "session", count_if("after_gap").over(host_window)
    )
    return combined_spells(with_session_ids, "session").drop("session")
