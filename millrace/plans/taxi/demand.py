"""Taxi demand by time and area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)

from millrace.functions import clock
from millrace.operators.ordered import with_prefix_max, with_prefix_sum
from millrace.operators.projection import select_once
from millrace.sources.workspace import materialize

QUARTER_HOUR_SECONDS = 900

# Long gaps between trip events are split into chunks of at most this many rows, so multiple tasks can fill them.
_INTERVALS_PER_CHUNK = 10_000


def count_active_trips(
    trips: DataFrame, step_seconds: int = QUARTER_HOUR_SECONDS
) -> DataFrame:
    """Count the trips that start and end in each local time interval, and those still active at its end.

    Returns a row for every interval with an active trip. Duplicate trip records are counted once, and trips missing
    a start time or duration are dropped. Each trip produces two events, regardless of its duration.
    """
    valid_trips = (
        select_once(
            trips.filter("trip_seconds >= 0"),
            "trip_id",
            "trip_seconds",
            _parse_trip_start(),
        )
        .dropna()
        .distinct()
    )
    interval = col("interval_start")
    delta = col("started") - col("ended")
    event_counts = (
        valid_trips.select(
            posexplode(array("start", col("start") + col("trip_seconds"))).alias(
                "end", "time"
            )
        )
        .groupBy(
            clock.floor_to_interval(col("time"), step_seconds).alias("interval_start")
        )
        .agg(
            count_if(col("end") == 0).alias("started"),
            count_if(col("end") == 1).alias("ended"),
        )
    )
    day = clock.floor_to_interval(interval, clock.DAY)
    event_counts = materialize(
        with_prefix_max(
            with_prefix_sum(event_counts, [interval], day, delta, "before"),
            [interval],
            day,
            interval,
            "previous",
        )
    )
    active_counts = event_counts.select(
        interval, "started", "ended", (col("before") + delta).alias("under_way")
    )
    return active_counts.union(
        _fill_interval_gaps(event_counts, step_seconds)
    ).withColumn("interval_start", clock.clock_text(interval))


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Count ``pickups`` per ``area`` and local ``trip_date``. Duplicate trip records are counted once."""
    valid_trips = (
        select_once(
            trips, "trip_id", col("pickup_area").alias("area"), _parse_trip_start()
        )
        .dropna()
        .distinct()
    )
    trip_date = clock.calendar_date(col("start")).alias("trip_date")
    return valid_trips.groupBy("area", trip_date).agg(count("*").alias("pickups"))


def _parse_trip_start() -> Column:
    return clock.parse_epoch_seconds(col("trip_start"), clock.TWELVE_HOUR).alias(
        "start"
    )


def _fill_interval_gaps(event_counts: DataFrame, step_seconds: int) -> DataFrame:
    """Forward-fill the active trip count (``before``) between ``previous`` and ``interval_start``, exclusive."""
    step = lit(step_seconds).cast("bigint")
    chunk_seconds = lit(step_seconds * _INTERVALS_PER_CHUNK).cast("bigint")
    gap_start = col("previous") + step
    gap_end = col("interval_start") - step
    intervals = sequence(
        "from", least(col("from") + chunk_seconds - step, gap_end), step
    )
    return (
        event_counts.filter((col("before") > 0) & (gap_start <= gap_end))
        .withColumn("from", explode(sequence(gap_start, gap_end, chunk_seconds)))
        .repartition("from")
        .select(explode(intervals), lit(0), lit(0), "before")
    )
