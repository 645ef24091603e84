"""DataFrame transformations for the tweet reports.

``parse_posts`` parses the raw string columns. The reports sum its ``tweet_count`` column, so they also
accept posts that are pre-aggregated by grid cell or hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    min_by,
    split,
    struct,
    timestamp_seconds,
    when,
    window,
)

from millrace.functions import clock, geo
from millrace.functions.categories import PERIODS, label_at, argmax_label, period_index
from millrace.functions.parsing import parse_integer, number
from millrace.operators.graph import connected_components
from millrace.operators.ordered import sort_by_date
from millrace.operators.projection import select_once
from millrace.operators.ranking import top_k, top_k_per_group, with_global_aggregate
from millrace.operators.sketches import frequent_values
from millrace.sources.workspace import materialize

CELL_COLUMNS = ("longitude_rounded", "latitude_rounded")

_FRIDAY = 5


def add_grid_cell(tweets: DataFrame) -> DataFrame:
    """Parse the time zone and add the grid cell and a ``tweet_count`` of 1. Unparseable values become null."""
    return tweets.withColumns(
        {
            "timezone": parse_integer(col("timezone"), "int"),
            "longitude_rounded": geo.grid_coordinate(col("longitude")),
            "latitude_rounded": geo.grid_coordinate(col("latitude")),
            "tweet_count": lit(1),
        }
    )


def add_timestamps(df: DataFrame) -> DataFrame:
    """Drop rows with a null time zone and add local and UTC epoch seconds. Invalid timestamps become null."""
    return (
        df.filter(isnotnull("timezone"))
        .withColumn(
            "local_seconds", clock.parse_epoch_seconds(col("local_time"), clock.COMPACT)
        )
        .withColumn(
            "utc_seconds",
            col("local_seconds") - col("timezone").cast("bigint") * clock.HOUR,
        )
    )


def parse_posts(tweets: DataFrame) -> DataFrame:
    """Parse raw tweets for reporting, keeping those whose time zone is a whole-hour UTC offset."""
    return add_timestamps(add_grid_cell(tweets))


def count_hourly_posts(tweets: DataFrame) -> DataFrame:
    """Pre-aggregate posts by hour and time zone so timestamp parsing, the most expensive step, runs once per group."""
    return add_timestamps(
        count_by(
            add_grid_cell(tweets),
            "timezone",
            clock.truncate_compact_to_hour(col("local_time")).alias("local_time"),
        )
    )


def count_by(posts: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by ``keys`` and sum ``tweet_count``."""
    return posts.groupBy(*keys).agg(F.sum("tweet_count").alias("tweet_count"))


def _select_non_null(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and ``tweet_count``, dropping rows where any of them is null."""
    return select_once(posts, *columns, "tweet_count").dropna()


def _filter_workdays(posts: DataFrame, *columns: str) -> DataFrame:
    return select_once(posts, *columns, "utc_seconds").filter(
        clock.day_index(col("utc_seconds")) <= _FRIDAY
    )


def select_workday_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus time, date and weekday strings for Monday to Friday (UTC) posts, sorted by date."""
    utc_seconds = col("utc_seconds")
    tweet_date = clock.calendar_date(utc_seconds)
    return sort_by_date(_filter_workdays(posts, *columns), tweet_date).select(
        *columns,
        clock.clock_text(utc_seconds).alias("utc_time"),
        tweet_date.cast("string").alias("tweet_date"),
        label_at(clock.day_index(utc_seconds), clock.WEEKDAYS).alias("weekday"),
    )


def count_by_workday(posts: DataFrame) -> DataFrame:
    """Count tweets per UTC date, excluding weekends."""
    tweet_date = clock.calendar_date(col("utc_seconds")).alias("tweet_date")
    return count_by(_filter_workdays(posts, "tweet_count"), tweet_date)


def build_period_rows(posts: DataFrame) -> DataFrame:
    """Return each post's local time and location with its UTC hour, weekday and time-of-day period."""
    utc_seconds = col("utc_seconds")
    hour = clock.hour_of_day(utc_seconds)
    return posts.select(
        "local_time",
        "timezone",
        geo.location_label(*map(col, CELL_COLUMNS)).alias("location"),
        hour.alias("hour_of_day"),
        label_at(clock.day_index(utc_seconds), clock.WEEKDAYS).alias("weekday"),
        label_at(period_index(hour), PERIODS).alias("time_period"),
    )


def count_by_grid_cell(posts: DataFrame) -> DataFrame:
    """Count tweets per grid cell. Unparseable coordinates are kept as null grouping keys."""
    return count_by(posts, *CELL_COLUMNS)


def count_by_location(posts: DataFrame) -> DataFrame:
    """Count tweets per cell label. Tweets with an unparseable coordinate are grouped under a null label."""
    return count_by(
        count_by_grid_cell(posts),
        geo.location_label(*map(col, CELL_COLUMNS)).alias("location"),
    )


def get_top_locations(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` locations by tweet count."""
    counts = count_by_location(posts).withColumnRenamed("tweet_count", "num_tweets")
    return top_k(counts, [desc("num_tweets"), asc_nulls_last("location")], k)


def count_by_time_of_day(posts: DataFrame, drop_untimed: bool = False) -> DataFrame:
    """Count tweets per UTC time-of-day period. Invalid timestamps count as night unless ``drop_untimed`` is set."""
    if drop_untimed:
        posts = _select_non_null(posts, "utc_seconds")
    counts = count_by(
        posts, period_index(clock.hour_of_day(col("utc_seconds"))).alias("period_index")
    )
    return counts.select(
        label_at(col("period_index"), PERIODS).alias("time_period"), "*"
    )


def count_by_weekday(posts: DataFrame) -> DataFrame:
    """Count tweets per UTC day of the week, in total and in whole thousands. Invalid timestamps get a null weekday."""
    return count_by(
        posts, clock.day_index(col("utc_seconds")).alias("day_index")
    ).select(
        label_at(col("day_index"), clock.WEEKDAYS).alias("weekday"),
        col("tweet_count").alias("total_tweets"),
        (col("tweet_count") / 1000).cast("int").alias("tweets_k"),
        "day_index",
    )


def find_above_average_days(weekday_counts: DataFrame) -> DataFrame:
    """Filter ``count_by_weekday`` output to days above the mean, adding the mean as ``avg_tweets``."""
    valid_day_total = when(isnotnull("weekday"), col("total_tweets"))
    with_mean = weekday_counts.withColumn(
        "avg_tweets", avg(valid_day_total).over(Window.partitionBy())
    )
    return with_mean.filter(valid_day_total > col("avg_tweets"))


def count_by_cell_and_local_period(posts: DataFrame) -> DataFrame:
    """Pivot each cell's tweet counts by local time-of-day period and add its peak period."""
    period = period_index(clock.hour_of_day(col("local_seconds")))
    period_columns = [name.lower() for name in PERIODS]
    agg_exprs = [
        F.sum(when(col("period") == index, col("tweet_count")).otherwise(0)).alias(name)
        for index, name in enumerate(period_columns, start=1)
    ]
    return (
        _select_non_null(posts, *CELL_COLUMNS, "local_seconds")
        .withColumn("period", period)
        .groupBy(*CELL_COLUMNS)
        .agg(*agg_exprs)
        .withColumn("peak_period", argmax_label(array(*period_columns), PERIODS))
    )


def find_timezone_conflicts(posts: DataFrame) -> DataFrame:
    """Find cells with multiple time zones, with the most frequent zone (lowest on ties) and the mismatch count."""
    tweet_count = col("tweet_count")
    return (
        count_by(
            _select_non_null(posts, *CELL_COLUMNS, "timezone"),
            *CELL_COLUMNS,
            "timezone",
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            min_by("timezone", struct(-tweet_count, "timezone")).alias(
                "usual_timezone"
            ),
            F.sum(tweet_count).alias("tweet_count"),
            (F.sum(tweet_count) - F.max(tweet_count)).alias("other_zone_count"),
        )
        .filter("other_zone_count > 0")
    )


def get_daily_top_cells(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` cells by tweet count for each UTC date, with their percentage of the daily total."""
    tweet_date = clock.calendar_date(col("utc_seconds")).alias("tweet_date")
    counts = count_by(
        _select_non_null(posts, tweet_date, *CELL_COLUMNS), "tweet_date", *CELL_COLUMNS
    )
    daily_totals = counts.groupBy("tweet_date").agg(
        F.sum("tweet_count").alias("day_total")
    )
    percentage = (col("tweet_count") * 100.0 / col("day_total")).alias("percentage")
    return (
        top_k_per_group(counts, ["tweet_date"], [desc("tweet_count"), *CELL_COLUMNS], k)
        .join(daily_totals, "tweet_date")
        .select("tweet_date", "place", *CELL_COLUMNS, "tweet_count", percentage)
    )


def count_by_cell_and_hour(posts: DataFrame, lateness: str | None = None) -> DataFrame:
    """Count tweets per UTC hour and grid cell. For streaming input, ``lateness`` sets the watermark delay."""
    hour_start = timestamp_seconds(
        clock.floor_to_interval(col("utc_seconds"), clock.HOUR)
    ).alias("hour_start")
    valid_posts = _select_non_null(posts, hour_start, *CELL_COLUMNS)
    if lateness is None:
        return count_by(valid_posts, "hour_start", *CELL_COLUMNS)
    counts = count_by(
        valid_posts.withWatermark("hour_start", lateness),
        window("hour_start", "1 hour"),
        *CELL_COLUMNS,
    )
    return counts.select(
        col("window.start").alias("hour_start"), *CELL_COLUMNS, "tweet_count"
    )


def detect_cell_bursts(
    posts: DataFrame, factor: int = 4, min_tweets: int = 5
) -> DataFrame:
    """Find hours in which a cell's count is at least ``min_tweets`` and exceeds ``factor`` times its hourly mean.

    The mean covers every hour with a tweet in any cell, including hours in which this cell had none.
    """
    counts = with_global_aggregate(
        materialize(count_by_cell_and_hour(posts)),
        "hours",
        count_distinct("hour_start"),
    )
    cell_totals = counts.groupBy(*CELL_COLUMNS).agg(
        F.sum("tweet_count").alias("cell_total")
    )
    return (
        counts.filter(col("tweet_count") >= min_tweets)
        .join(cell_totals, list(CELL_COLUMNS))
        .filter(col("tweet_count") * col("hours") > col("cell_total") * factor)
        .select(
            *CELL_COLUMNS,
            "hour_start",
            "tweet_count",
            (col("cell_total") / col("hours")).alias("hourly_mean"),
        )
    )


def find_heavy_hitter_cells(posts: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return estimated counts for all cells whose fraction of tweets is at least ``min_support``.

    False positives are possible, but never below half that threshold. ``posts`` must have one row per tweet.
    """
    heavy_hitters = frequent_values(
        _select_non_null(posts, *CELL_COLUMNS),
        concat_ws(" ", *CELL_COLUMNS),
        min_support,
    )
    coordinates = [
        split("value", " ")[index].cast("double").alias(name)
        for index, name in enumerate(CELL_COLUMNS)
    ]
    return heavy_hitters.select(*coordinates, col("estimate").alias("tweet_estimate"))


def find_hotspot_regions(posts: DataFrame) -> DataFrame:
    """Group adjacent cells with above-average tweet counts into regions using connected components.

    Each region is identified by its westernmost cell, with ties broken by lowest latitude.
    """
    longitude, latitude = map(col, CELL_COLUMNS)
    cell_counts = count_by(
        _select_non_null(posts, *CELL_COLUMNS).filter(
            geo.is_valid_coordinate(longitude, latitude)
        ),
        *CELL_COLUMNS,
    )

    # Cell IDs are column-major. Pad the stride so cells at opposite poles never get adjacent IDs.
    stride = 180 * geo.STEPS_PER_DEGREE + 2
    x, y = (
        F.round(degrees * geo.STEPS_PER_DEGREE).cast("bigint")
        for degrees in (longitude, latitude)
    )
    hotspots = with_global_aggregate(cell_counts, "mean", avg("tweet_count")).filter(
        "tweet_count > mean"
    )
    hotspots = materialize(
        hotspots.select((x * stride + y).alias("id"), *CELL_COLUMNS, "tweet_count")
    )

    north_and_east_ids = array(
        *(col("id") + offset for offset in (1, stride - 1, stride, stride + 1))
    )
    edges = hotspots.select(
        col("id").alias("src"), explode(north_and_east_ids).alias("dst")
    ).join(hotspots.select(col("id").alias("dst")), "dst", "left_semi")
    return (
        hotspots.join(connected_components(edges), "id", "left")
        .groupBy(coalesce("component", "id").alias("region"))
        .agg(
            *(min_by(name, "id").alias(name) for name in CELL_COLUMNS),
            count("*").alias("cell_count"),
            F.sum("tweet_count").alias("tweet_count"),
        )
        .drop("region")
    )


def select_valid_positions(posts: DataFrame) -> DataFrame:
    """Return the unrounded ``longitude`` and ``latitude`` of posts with valid coordinates."""
    longitude = col("longitude")
    latitude = col("latitude")
    positions = select_once(
        posts, number(longitude).alias("longitude"), number(latitude).alias("latitude")
    )
    return positions.filter(geo.is_valid_coordinate(longitude, latitude))
