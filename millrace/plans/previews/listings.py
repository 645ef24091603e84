"""Row-level datasets that each batch job previews, so users can inspect the data its reports aggregate."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.ratings.queries import ratings_by_date
from millrace.plans.taxi.queries import enriched_area_pairs, same_area_trip_rows
from millrace.plans.tweets.queries import tweet_weekday_rows


class PreviewSpec(NamedTuple):
    """A dataset to preview for a ``job``: ``rows`` loads it and ``order`` names an optional sort column."""

    name: str
    job: str
    rows: Callable[[SparkSession, str], DataFrame]
    order: str | None = None

    def first(self, df: DataFrame, count: int) -> DataFrame:
        """Return the first ``count`` rows of ``df``. Each task keeps only its top rows, avoiding a global sort."""
        return (df.orderBy(self.order) if self.order else df).limit(count)


PREVIEW_SPECS = (
    PreviewSpec("weekday_tweets", "tweets", tweet_weekday_rows, "tweet_date"),
    PreviewSpec("dated_ratings", "ratings", ratings_by_date, "rating_date"),
    PreviewSpec("area_pairs", "taxi", enriched_area_pairs),
    PreviewSpec("same_area_trips", "taxi", same_area_trip_rows),
)


def print_previews(spark: SparkSession, data_dir: str, job: str, count: int) -> None:
    """Print the row count and first ``count`` rows of each of a job's preview datasets, without truncating values."""
    for spec in PREVIEW_SPECS:
        if spec.job == job:
            df = spec.rows(spark, data_dir)
            print(f"{spec.name}: {df.count()} rows")
            spec.first(df, count).show(count, truncate=False)
