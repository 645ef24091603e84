"""Entry points for running each load and data quality check on the tables in ``data_dir``.

With an ``output_dir``, loads and merges are incremental: they build on the output of earlier calls and skip files
that are already fully processed.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.inputs import deliveries, inference, quality
from millrace.sources.delivered_files import read_delivered_lines
from millrace.sources.tables import LOG_LINES, MOVIES, RATINGS, TAXI_TRIPS, TWEETS


def _load_incrementally(
    spark: SparkSession, data_dir: str, feed: deliveries.Feed, output_dir: str | None
) -> DataFrame:
    return deliveries.catch_up(spark, data_dir, feed, feed.folder(spark, output_dir))


def tweet_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered tweets into a table of string columns, quarantining malformed lines."""
    return _load_incrementally(spark, data_dir, deliveries.TWEET_FEED, output_dir)


def trip_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered trips into a typed table, quarantining invalid lines."""
    return _load_incrementally(spark, data_dir, deliveries.TRIP_FEED, output_dir)


def rating_delivery_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered ratings into a stored copy of the ratings, keeping the latest per user and movie."""
    return _load_incrementally(spark, data_dir, deliveries.RATING_FEED, output_dir)


def movie_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered corrections and new titles into a stored copy of the catalog."""
    return _load_incrementally(spark, data_dir, deliveries.MOVIE_FEED, output_dir)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered feed."""
    return inference.infer_column_types(read_delivered_lines(spark, data_dir))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input table's row count and the number of rows failing each quality check."""
    return (
        quality.check_tweet_quality(TWEETS.read(spark, data_dir))
        .union(
            quality.check_rating_quality(
                RATINGS.read(spark, data_dir), MOVIES.read(spark, data_dir)
            )
        )
        .union(quality.check_trip_quality(TAXI_TRIPS.read(spark, data_dir)))
        .union(quality.check_log_quality(LOG_LINES.read(spark, data_dir)))
    )
