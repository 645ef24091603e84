"""Data quality checks that count rows the reports would drop or put in a default group. Each table is read once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    nvl,
    when,
)

from millrace.functions import clock, logtext
from millrace.functions.parsing import parse_integer, nan_to_null, number

_RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]


def _run_checks(table_name: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    totals = df.agg(
        *(nvl(count_expr, lit(0)).alias(name) for name, count_expr in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "n").select(
        lit(table_name).alias("table_name"), "*"
    )


def _count_null_rows(*columns: Column | str) -> Column:
    """Count the rows in which any of the given columns is null."""
    return count_if(greatest(lit(False), *map(isnull, columns)))


def check_tweet_quality(tweets: DataFrame) -> DataFrame:
    """Count tweets with an unparseable time zone, timestamp or coordinates."""
    checks = {
        "rows": count("*"),
        "bad_timezone": _count_null_rows(parse_integer(col("timezone"), "int")),
        "bad_time": _count_null_rows(
            clock.parse_epoch_seconds(col("local_time"), clock.COMPACT)
        ),
        "bad_position": _count_null_rows(
            number(col("longitude")), number(col("latitude"))
        ),
    }
    return _run_checks("tweets", tweets, checks)


def check_rating_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings with an invalid value, a missing timestamp, an unknown movie or a duplicate (user, movie) key."""
    movie_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n"),
        count_if(col("rating").isin(_RATING_SCALE)).alias("on_scale"),
        count("rated_at").alias("timed"),
        count_distinct("user_id").alias("users"),
    )
    known_movies = movies.select("movie_id", lit(True).alias("listed"))
    checks = {
        "rows": F.sum("n"),
        "off_scale": F.sum("n") - F.sum("on_scale"),
        "no_time": F.sum("n") - F.sum("timed"),
        "unlisted_movie": F.sum(when(isnull("listed"), col("n"))),
        "repeated_key": F.sum("n") - F.sum("users"),
    }
    return _run_checks(
        "ratings", movie_stats.join(known_movies, "movie_id", "left"), checks
    )


def check_trip_quality(trips: DataFrame) -> DataFrame:
    """Count trips with a missing area, an invalid start time, a missing measure or a duplicate ID."""
    checks = {
        "rows": count("*"),
        "no_area": _count_null_rows("pickup_area", "dropoff_area"),
        "bad_time": _count_null_rows(
            clock.parse_epoch_seconds(col("trip_start"), clock.TWELVE_HOUR)
        ),
        "no_measure": _count_null_rows(
            nan_to_null("fare"), nan_to_null("trip_miles"), "trip_seconds"
        ),
        "repeated_key": count("*") - count_distinct("trip_id"),
    }
    return _run_checks("taxi_trips", trips, checks)


def check_log_quality(lines: DataFrame) -> DataFrame:
    """Count log lines with an invalid timestamp, no host or no block ID."""
    line = col("line")
    checks = {
        "rows": count("*"),
        "bad_time": _count_null_rows(logtext.event_seconds(line)),
        "no_host": count("*") - count_if(line.rlike(logtext.SOURCE)),
        "no_block": count("*") - count_if(line.rlike(logtext.BLOCK)),
    }
    return _run_checks("log_lines", lines, checks)
