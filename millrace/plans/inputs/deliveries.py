"""Validate delivered CSV lines, and append or merge them into stored tables.

Input rows have the columns ``file_id``, ``feed``, ``line_no`` and ``line``. Each feed has a directory with its
``table``, a ``quarantine`` of rejected lines and a log of ``finished`` files. Every step is idempotent, so it can be
retried after a failure.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from millrace.functions.delimited import field_text, split_fields
from millrace.functions.parsing import nan_to_null, parse_as_type
from millrace.operators.projection import select_once
from millrace.operators.ranking import greatest_per_key
from millrace.sources import files, tables
from millrace.sources.delivered_files import unfinished_lines
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.workspace import (
    materialize_with_metrics,
    resolve_output_path,
    release,
)

LINE_KEY = ["file_id", "line_no"]


@dataclass(frozen=True)
class Feed:
    """An input feed, with the table that defines its schema and its required ID columns."""

    name: str
    table: tables.Table
    ids: tuple[str, ...] = ()

    def folder(self, spark: SparkSession, output_dir: str | None) -> str:
        """Return the directory for the feed's table and quarantine."""
        return resolve_output_path(spark, output_dir, f"stored_{self.name}")


TWEET_FEED = Feed("tweets", tables.TWEETS)
TRIP_FEED = Feed("trips", tables.TAXI_TRIPS, ids=("trip_id",))
RATING_FEED = Feed("ratings", tables.RATINGS, ids=("user_id", "movie_id"))
MOVIE_FEED = Feed("movies", tables.MOVIES, ids=("movie_id",))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines.filter("line_no != 1 AND line != ''")


def check(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate the feed's data lines. Only invalid rows keep their raw text and get a ``reason``."""
    schema = feed.table.schema
    fields = col("fields")
    raw_cols = {
        f"{name}_text": field_text(get(fields, index))
        for index, name in enumerate(schema.names)
    }
    typed_cols = {
        column.name: parse_as_type(col(f"{column.name}_text"), column.dataType)
        for column in schema
    }
    rejection_rules = [
        (size(fields) != len(schema), "wrong number of fields"),
        *((isnull(f"{name}_text"), f"missing {name}") for name in feed.ids),
        *(
            (isnull(name) & isnotnull(f"{name}_text"), f"unreadable {name}")
            for name in schema.names
        ),
    ]
    reason = reduce(
        lambda acc, rule: acc.when(*rule),
        rejection_rules,
        when(isnull(fields), "broken quotes"),
    )
    parsed = (
        filter_data_lines(lines.filter(col("feed") == feed.name))
        .withColumn("fields", split_fields(col("line")))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
    )
    validated = select_once(
        parsed, *LINE_KEY, "line", reason.alias("reason"), *schema.names
    )
    return validated.withColumn("line", when(isnotnull("reason"), col("line")))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the line key and typed columns of valid lines."""
    return validated.filter(isnull("reason")).drop("line", "reason")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the line key, raw text and rejection reason of invalid lines."""
    return validated.filter(isnotnull("reason")).select(*LINE_KEY, "line", "reason")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read all quarantined lines."""
    schema = "file_id bigint, line_no bigint, line string, reason string"
    return spark.read.schema(schema).parquet(f"{folder}/quarantine")


@dataclass(frozen=True)
class _ValidatedDelivery:
    """A delivery's materialized ``lines`` after ``check``, and its ``oldest`` file ID (None if there are no lines)."""

    lines: DataFrame
    oldest: int | None

    def append_new(self, rows: DataFrame, path: str) -> DataFrame:
        """Append the ``rows`` whose line key is not yet in the table, and return the table.

        Deduplicating by line rather than by file lets a retry complete a partial load. Only existing
        rows with a ``file_id`` of at least ``oldest`` are checked.
        """
        spark = rows.sparkSession
        reader = spark.read.schema(rows.schema)
        if not files.exists(spark, path):
            rows.write.parquet(path)
        elif self.oldest is not None:
            existing = reader.parquet(path).filter(col("file_id") >= self.oldest)
            rows.join(existing, LINE_KEY, "left_anti").write.parquet(
                path, mode="append"
            )
        return reader.parquet(path)


@contextmanager
def _validate_and_quarantine(
    lines: DataFrame, feed: Feed, folder: str
) -> Iterator[_ValidatedDelivery]:
    """Parse the lines once, quarantine invalid ones, and yield the validated delivery."""
    validated, metrics = materialize_with_metrics(
        check(lines, feed), oldest=F.min("file_id")
    )
    delivery = _ValidatedDelivery(validated, metrics["oldest"])
    delivery.append_new(get_rejected_lines(validated), f"{folder}/quarantine")
    yield delivery
    release(validated)


def load(lines: DataFrame, feed: Feed, folder: str) -> DataFrame:
    """Append the feed's new valid lines to its table and quarantine the invalid ones.

    Returns every line loaded so far, with an ``accepted`` flag and, for accepted lines, the typed columns.
    """
    with _validate_and_quarantine(lines, feed, folder) as delivery:
        table = delivery.append_new(accepted(delivery.lines), f"{folder}/table")
    quarantined = read_quarantine(lines.sparkSession, folder).select(
        *LINE_KEY, lit(False).alias("accepted")
    )
    return quarantined.unionByName(
        table.withColumn("accepted", lit(True)), allowMissingColumns=True
    )


def _get_or_create_table(initial_df: DataFrame, feed: Feed, folder: str) -> KeyedTable:
    """Return the feed's table, creating it from ``initial_df`` if it does not exist."""
    table = KeyedTable(
        initial_df.sparkSession, f"{folder}/table", initial_df.schema, feed.ids
    )
    if not table.exists():
        table.replace(initial_df)
    return table


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie. Ties within the same second go to the highest rating."""
    cleaned = ratings.withColumn("rating", nan_to_null("rating"))
    return greatest_per_key(cleaned, RATING_FEED.ids, ["rated_at", "rating"]).select(
        ratings.columns
    )


def merge_ratings(ratings: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Merge delivered ratings into the stored table, initialized from ``ratings``, and return it.

    The latest rating is kept regardless of its source, so the result is independent of delivery order.
    """
    table = _get_or_create_table(latest_ratings(ratings), RATING_FEED, folder)
    with _validate_and_quarantine(lines, RATING_FEED, folder) as delivery:
        table.merge(accepted(delivery.lines).drop(*LINE_KEY), latest_ratings)
    return table.read()


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest = F.max(struct(*LINE_KEY, "title", "genres")).alias("latest")
    deduplicated = entries.groupBy("movie_id").agg(
        latest, bool_or("was_listed").alias("was_listed")
    )
    return deduplicated.select("movie_id", "latest.*", "was_listed")


def upsert_movies(movies: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Upsert delivered entries into the stored catalog, initialized from ``movies``.

    Each entry stores its source line key, so redelivering an old file cannot overwrite newer data.
    Returns the catalog with each movie's ``status``: kept, updated or inserted.
    """
    null_line_key = dict.fromkeys(LINE_KEY, lit(None).cast("bigint"))
    initial_df = movies.withColumns({**null_line_key, "was_listed": lit(True)})
    table = _get_or_create_table(initial_df, MOVIE_FEED, folder)
    with _validate_and_quarantine(lines, MOVIE_FEED, folder) as delivery:
        table.merge(
            accepted(delivery.lines).withColumn("was_listed", lit(False)),
            _get_latest_entries,
        )
    status = (
        when(isnull("file_id"), "kept")
        .when(col("was_listed"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(*movies.columns, status.alias("status"))


def catch_up(spark: SparkSession, data_dir: str, feed: Feed, folder: str) -> DataFrame:
    """Incrementally load or merge the feed's unfinished files in ``data_dir``, and return the result."""
    with unfinished_lines(spark, data_dir, feed.name, f"{folder}/finished") as lines:
        if feed == RATING_FEED:
            return merge_ratings(feed.table.read(spark, data_dir), lines, folder)
        if feed == MOVIE_FEED:
            return upsert_movies(feed.table.read(spark, data_dir), lines, folder)
        return load(lines, feed, folder)
