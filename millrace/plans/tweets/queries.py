"""Entry points that run each tweet report on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from millrace.models.places import cluster_positions
from millrace.plans.tweets import job, reports
from millrace.sources.tables import TWEETS
from millrace.sources.workspace import resolve_output_path
from millrace.streaming.outputs import StreamOutput, build_upsert_output
from millrace.streaming.runner import run_and_read


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_posts(TWEETS.read(spark, data_dir))


def _load_hourly_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_hourly_posts(TWEETS.read(spark, data_dir))


def tweet_weekday_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweets posted Monday to Friday (UTC), sorted by date."""
    return reports.select_workday_posts(
        _load_posts(spark, data_dir), *TWEETS.schema.names
    )


def tweet_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet with its reporting dimensions: location, UTC hour, weekday and time-of-day period."""
    return reports.build_period_rows(_load_posts(spark, data_dir))


def tweet_grid_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count tweets per 0.1-degree grid cell and write a single CSV file for mapping, highest count first."""
    return job.GRID_COUNTS_FILE.save(
        reports.count_by_grid_cell(_load_posts(spark, data_dir)), output_dir
    )


def tweet_time_of_day_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count tweets per UTC period (morning, afternoon, evening, night) and write a single CSV file."""
    return job.TIME_OF_DAY_FILE.save(
        reports.count_by_time_of_day(_load_hourly_posts(spark, data_dir)), output_dir
    )


def tweet_weekday_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count tweets per UTC day of the week and write a single CSV file."""
    return job.WEEKDAY_TOTALS_FILE.save(
        reports.count_by_weekday(_load_hourly_posts(spark, data_dir)), output_dir
    )


def tweet_above_average_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days of the week with an above-average tweet count."""
    return reports.find_above_average_days(
        reports.count_by_weekday(_load_hourly_posts(spark, data_dir))
    )


def tweet_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations by tweet count."""
    return reports.get_top_locations(_load_posts(spark, data_dir))


def tweet_cell_local_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per grid cell and local time-of-day period."""
    return reports.count_by_cell_and_local_period(_load_posts(spark, data_dir))


def tweet_timezone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grid cells with conflicting time zones, where the derived UTC times are less reliable."""
    return reports.find_timezone_conflicts(_load_posts(spark, data_dir))


def tweet_daily_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten grid cells by tweet count for each UTC date."""
    return reports.get_daily_top_cells(_load_posts(spark, data_dir))


def tweet_cell_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a cell's tweet count exceeded four times its hourly mean."""
    return reports.detect_cell_bursts(_load_posts(spark, data_dir))


def tweet_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells with above-average tweet counts into hotspot regions."""
    return reports.find_hotspot_regions(_load_posts(spark, data_dir))


def approx_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells with roughly 0.2% or more of all tweets, using a sketch instead of exact counts."""
    return reports.find_heavy_hitter_cells(_load_posts(spark, data_dir))


def tweet_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tweet locations into ten clusters and return each centroid with its tweet count."""
    centroids = cluster_positions(
        reports.select_valid_positions(_load_posts(spark, data_dir)), k=10
    )
    return centroids.withColumnRenamed("size", "tweet_count")


def stream_cell_hour_counts(
    tweets: DataFrame, output_path: str, lateness: str | None = None
) -> StreamOutput:
    """Build a streaming output that upserts hourly tweet counts per grid cell into a table.

    By default, late tweets are always counted. Setting ``lateness`` adds a watermark that bounds state but
    relies on client timestamps: a single tweet dated far in the future closes all earlier windows.
    """
    counts = reports.count_by_cell_and_hour(reports.parse_posts(tweets), lateness)
    return build_upsert_output(
        counts, output_path, ["hour_start", *reports.CELL_COLUMNS]
    )


def stream_tweet_cell_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all stored tweets, then return the hourly counts per grid cell for a live map."""
    output_path = resolve_output_path(spark, output_dir, "tweet_cell_hours")
    return run_and_read(
        stream_cell_hour_counts(TWEETS.stream(spark, data_dir), output_path)
    )
