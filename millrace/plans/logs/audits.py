"""Batch audits of stored logs: late arrivals, host activity gaps, block health and history, and host centrality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    length,
    lit,
    map_from_arrays,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    timestamp_seconds,
    transform,
    try_divide,
    unhex,
    unix_seconds,
    when,
)

from millrace.functions import clock, logtext
from millrace.operators.graph import pagerank
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import with_prefix_max
from millrace.operators.projection import select_once
from millrace.plans.logs.reports import (
    LATENESS_SECONDS,
    TRIGGER_SECONDS,
    parse_lines,
    select_timestamped_lines,
)
from millrace.sources.workspace import materialize

LATENESS_THRESHOLDS = (LATENESS_SECONDS, 30, 60, 300, 900, 1800, 3600)

# Maximum number of characters of a line copied to each block it mentions. Does not affect results.
_PREFIX_LENGTH = 256


def _compute_arrival_lateness(
    lines: DataFrame, batch_seconds: int, *columns: str
) -> DataFrame:
    """Return timestamped lines with their lag in seconds ``behind`` the latest event of all earlier batches, if any."""
    batch = clock.floor_to_interval(
        clock.ntz_to_epoch_seconds(col("received_at")), batch_seconds
    ).alias("batch")
    arrivals = materialize(select_timestamped_lines(lines, *columns, batch))
    event_seconds = unix_seconds("event_time")
    batches = arrivals.groupBy("batch").agg(F.max(event_seconds).alias("latest"))
    day = clock.floor_to_interval(col("batch"), clock.DAY)
    prior_max_times = with_prefix_max(
        batches, ["batch"], day, col("latest"), "latest_before"
    ).drop("latest")
    return lookup_join(arrivals, prior_max_times, ["batch"]).withColumn(
        "behind", col("latest_before") - event_seconds
    )


def find_late_lines(
    lines: DataFrame,
    batch_seconds: int = TRIGGER_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Return the lines that arrived behind the watermark, and how late each one was.

    Lines are grouped by arrival time into batches of ``batch_seconds``. As in a streaming query, a batch's
    watermark is the latest event time of all earlier batches minus ``lateness_seconds``.
    """
    watermark = timestamp_seconds(col("latest_before") - lateness_seconds).alias(
        "cutoff"
    )
    return (
        _compute_arrival_lateness(lines, batch_seconds, "line_id")
        .select(
            "line_id",
            "event_time",
            watermark,
            (col("behind") - lateness_seconds).alias("seconds_late"),
        )
        .filter("seconds_late > 0")
    )


def count_late_lines_by_threshold(
    lines: DataFrame,
    thresholds: Sequence[int] = LATENESS_THRESHOLDS,
    batch_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Return the count and percentage of timestamped lines that exceed each lateness threshold, given in seconds."""
    late_counts = [count_if(col("behind") > threshold) for threshold in thresholds]
    return (
        _compute_arrival_lateness(lines, batch_seconds)
        .agg(
            count("*").alias("lines"),
            map_from_arrays(lit(list(thresholds)), array(*late_counts)).alias("late"),
        )
        .select("lines", explode("late").alias("lateness_seconds", "late_count"))
        .withColumn("percentage", try_divide(col("late_count") * 100.0, "lines"))
        .drop("lines")
    )


def find_host_activity_gaps(
    lines: DataFrame, threshold_seconds: int = 600
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive lines that mention a host.

    Every address in a line counts, whether sender or receiver and with or without a port.
    Such a gap cannot fit within an interval of that length, so only each interval's first and last line are needed.
    """
    event_seconds = unix_seconds("event_time")
    interval = col("interval")
    host_activity = (
        select_timestamped_lines(lines, "line")
        .withColumn("hostname", explode(logtext.extract_hosts(col("line"))))
        .groupBy(
            "hostname",
            clock.floor_to_interval(event_seconds, threshold_seconds).alias("interval"),
        )
        .agg(F.min(event_seconds).alias("first"), F.max(event_seconds).alias("last"))
    )
    return (
        with_prefix_max(
            host_activity,
            [interval],
            clock.floor_to_interval(interval, clock.DAY),
            col("last"),
            "previous",
            keys=["hostname"],
        )
        .select(
            "hostname",
            timestamp_seconds("previous").alias("last_heard"),
            timestamp_seconds("first").alias("heard_again"),
            (col("first") - col("previous")).alias("seconds"),
        )
        .filter(col("seconds") > threshold_seconds)
    )


def find_unhealthy_blocks(
    lines: DataFrame, min_replicas: int = logtext.REPLICATION_FACTOR
) -> DataFrame:
    """Find blocks whose write started but that have fewer than ``min_replicas`` sealed replicas or mismatched sizes.

    Each distinct line that seals a block counts as one replica. The address cannot identify a replica because it
    belongs to the sender, which may have sent several.
    """
    line = col("line")
    is_seal_event = line.contains(logtext.SEALED)
    events = select_once(
        parse_lines(lines).filter(is_seal_event | line.contains(logtext.OPENING)),
        "block_id",
        when(is_seal_event, unhex(sha2(line, 256))).alias("seal"),
        when(is_seal_event, col("block_size")).alias("size"),
    )
    return (
        events.filter("block_id != ''")
        .groupBy("block_id")
        .agg(
            count_distinct("seal").alias("sealed_copies"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
        )
        .filter(
            (col("sealed_copies") < min_replicas) | (col("min_size") != col("max_size"))
        )
    )


def build_block_histories(lines: DataFrame) -> DataFrame:
    """Summarize each block's timestamped lines: first and last time, line count, distinct host count and ``actions``.

    Resent lines are deduplicated, and lines within the same second are ordered by text. Lines are sorted per minute
    and reduced to their actions, so no single task receives all the text for a hot block.
    """
    short_line_events = transform(
        collect_set("line"), lambda line: _build_event(line, lit(0))
    )
    minute_summaries = (
        _explode_block_mentions(lines)
        .groupBy(
            "block_id",
            clock.floor_to_interval(unix_seconds("event_time"), 60).alias("minute"),
        )
        .agg(
            sort_array(concat(short_line_events, collect_list("event"))).alias("events")
        )
        .select(
            "block_id",
            array_min("events.event_time").alias("first"),
            array_max("events.event_time").alias("last"),
            array_distinct(flatten("events.hosts")).alias("hosts"),
            col("events.action").alias("actions"),
        )
        # A block's minutes are spread across tasks, so partial aggregation before the shuffle would only widen rows.
        .repartition("block_id")
    )
    sorted_minutes = sort_array(collect_list(struct("first", "actions")))
    return minute_summaries.groupBy("block_id").agg(
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
        F.sum(size("actions")).alias("line_count"),
        size(_collect_distinct_elements("hosts")).cast("bigint").alias("host_count"),
        flatten(sorted_minutes["actions"]).alias("actions"),
    )


def _explode_block_mentions(lines: DataFrame) -> DataFrame:
    """Return a row per ``block_id`` in each timestamped line, with ``event_time`` and either ``line`` or ``event``.

    Short lines are most compact as raw text and are not deduplicated here. A long line may mention hundreds of blocks,
    so it is parsed once here, and a rank replaces the text that would otherwise be copied to each of them.
    """
    line = col("line")
    block_lines = lines.select(line).filter(line.contains("blk_"))
    is_long = length(line) > _PREFIX_LENGTH
    common_columns = "event_time", logtext.extract_block_ids(line).alias("blocks")
    rank = row_number().over(Window.partitionBy(_get_prefix(line)).orderBy(line))
    short_lines = select_timestamped_lines(block_lines.filter(~is_long), "line").select(
        *common_columns, line
    )
    long_lines = select_once(
        select_timestamped_lines(block_lines.filter(is_long).distinct(), "line"),
        *common_columns,
        _build_event(line, rank).alias("event")
    )
    mentions = short_lines.unionByName(long_lines, allowMissingColumns=True)
    return mentions.select(
        explode("blocks").alias("block_id"), "event_time", "line", "event"
    )


def _get_prefix(line: Column) -> Column:
    return substring(line, 1, _PREFIX_LENGTH)


def _build_event(line: Column, rank: Column) -> Column:
    """Parse a line into an event struct that sorts by time and text, given its ``rank`` among lines with its prefix."""
    return struct(
        logtext.event_time(line).alias("event_time"),
        _get_prefix(line).alias("head"),
        rank.alias("rank"),
        logtext.action(line).alias("action"),
        logtext.extract_hosts(line).alias("hosts"),
    )


def _collect_distinct_elements(array_column: str) -> Column:
    return array_distinct(flatten(collect_set(array_column)))


def compute_host_pagerank(lines: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute the PageRank of each host in the block transfer graph."""
    line = col("line")
    sender, receiver = logtext.extract_transfer_hosts(line)
    transfers = select_once(
        lines.filter(line.contains("opening blk_")),
        sender.alias("src"),
        receiver.alias("dst"),
    )
    weighted_edges = transfers.filter("src != ''").groupBy("src", "dst").count()
    return pagerank(
        weighted_edges, col("count"), iterations=iterations
    ).withColumnRenamed("id", "hostname")
