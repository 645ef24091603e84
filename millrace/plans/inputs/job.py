"""End-to-end ingestion job: validate each feed and load or merge it into its table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.operators.summary import build_section, union_sections
from millrace.plans.inputs import deliveries
from millrace.plans.inputs.deliveries import (
    MOVIE_FEED,
    RATING_FEED,
    TRIP_FEED,
    TWEET_FEED,
)
from millrace.session import run_concurrently


def delivery_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered tweets and trips, and merge the delivered ratings and movies.

    Returns (report, label, n) with one report per feed: the current 'stored' row count and the number of
    quarantined lines per rejection reason, so the sender knows what to fix.
    """
    feed_dirs = {
        feed: feed.folder(spark, output_dir)
        for feed in (TWEET_FEED, TRIP_FEED, RATING_FEED, MOVIE_FEED)
    }
    tables = run_concurrently(
        spark,
        *(
            partial(deliveries.catch_up, spark, data_dir, *feed_and_dir)
            for feed_and_dir in feed_dirs.items()
        )
    )
    sections = []
    for (feed, feed_dir), table in zip(feed_dirs.items(), tables):
        accepted_rows = (
            table.filter("accepted") if "accepted" in table.columns else table
        )
        quarantine_counts = (
            deliveries.read_quarantine(spark, feed_dir).groupBy("reason").count()
        )
        sections.append(
            build_section(
                feed.name, accepted_rows.groupBy().count(), lit("stored"), n="count"
            )
        )
        sections.append(
            build_section(feed.name, quarantine_counts, "reason", n="count")
        )
    return union_sections(*sections)
