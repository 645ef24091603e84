"""Hold out each regular user's latest movie to evaluate a model on unseen data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from millrace.operators.joins import Lookup
from millrace.sources.workspace import materialize, release


def hold_out_latest(
    history: DataFrame, min_movies: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split ``history`` (one timestamped row per user and movie) into materialized training and holdout sets.

    For users with at least ``min_movies`` rows, the latest row by ``rated_at`` and then ``movie_id`` is held out. The
    training set omits the timestamp and flags those users with ``is_regular``.
    """
    history = materialize(history)
    extra_columns = history.drop("user_id", "rated_at", "movie_id").columns
    latest = Lookup.of(
        history.groupBy("user_id")
        .agg(
            count("*").alias("movies"),
            F.max(struct("rated_at", "movie_id", *extra_columns)).alias("latest"),
        )
        .filter(col("movies") >= min_movies)
    )
    training = materialize(
        latest.join_to(history, ["user_id"], "left")
        .filter(~col("movie_id").eqNullSafe(col("latest.movie_id")))
        .select(
            "user_id",
            "movie_id",
            *extra_columns,
            isnotnull("movies").alias("is_regular")
        )
    )
    release(history)
    return training, latest.table.select("user_id", "latest.*")
