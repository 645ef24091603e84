"""Entry points that run each ratings report on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from millrace.functions import clock
from millrace.models.holdout import hold_out_latest
from millrace.models.recommendations import recommend
from millrace.models.tastes import HIGHEST_RATING, LOWEST_RATING, TasteModel
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import sort_by_date
from millrace.operators.ranking import greatest_per_key
from millrace.operators.similarity import most_similar_sets
from millrace.plans.ratings import job, reports
from millrace.sources.tables import MOVIES, RATINGS
from millrace.sources.workspace import materialize, resolve_output_path
from millrace.streaming.outputs import StreamOutput, build_running_totals_output
from millrace.streaming.runner import run_and_read


def _load_classified_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.classify_ratings(RATINGS.read(spark, data_dir))


def _load_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aggregate_by_movie(RATINGS.read(spark, data_dir))


def _load_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aggregate_by_user(RATINGS.read(spark, data_dir))


def rating_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and distinct users."""
    return reports.count_ratings_and_users(RATINGS.read(spark, data_dir))


def ratings_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings with derived date columns, sorted by date with nulls first."""
    return reports.add_date_columns(
        sort_by_date(
            RATINGS.read(spark, data_dir), clock.calendar_date(col("rated_at"))
        )
    )


def rating_band_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count low, medium and high ratings and save the result as a single CSV file."""
    return job.BAND_COUNTS_FILE.save(
        reports.count_by(_load_classified_ratings(spark, data_dir), "rating_group"),
        output_dir,
    )


def rating_half_year_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count ratings in each half of the year and save the result as a single CSV file."""
    return job.HALF_YEAR_COUNTS_FILE.save(
        reports.count_by(_load_classified_ratings(spark, data_dir), "time_of_year"),
        output_dir,
    )


def rating_yearly_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each year's rating count and share of the total and save the result as a single CSV file."""
    return job.YEARLY_SHARE_FILE.save(
        reports.compute_yearly_share(_load_classified_ratings(spark, data_dir)),
        output_dir,
    )


def genre_rating_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count ratings per genre and save the result as a single CSV file, sorted by count descending."""
    totals = reports.aggregate_by_genre(
        _load_movie_totals(spark, data_dir), MOVIES.read(spark, data_dir)
    )
    return job.GENRE_COUNTS_FILE.save(totals.drop("avg_rating"), output_dir)


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies with at least 100 ratings."""
    return reports.get_top_movies(
        _load_movie_totals(spark, data_dir), MOVIES.read(spark, data_dir)
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten highest-rated movies with at least 100 ratings."""
    return reports.get_top_movies_by_genre(
        _load_movie_totals(spark, data_dir), MOVIES.read(spark, data_dir)
    )


def weighted_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by Bayesian average, which shrinks small samples towards the global mean."""
    return reports.get_weighted_top_movies(
        materialize(_load_movie_totals(spark, data_dir)), MOVIES.read(spark, data_dir)
    )


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between rating bands when users re-rate a movie."""
    return reports.summarize_revisions(RATINGS.read(spark, data_dir))


def top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most ratings."""
    return reports.get_top_users(_load_user_totals(spark, data_dir))


def rater_class_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count frequent and infrequent raters and save the result as a single CSV file."""
    return job.USER_CLASS_FILE.save(
        reports.count_users_by_class(_load_user_totals(spark, data_dir)), output_dir
    )


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly trends in each genre's rating count, mean rating and share of ratings."""
    return reports.compute_genre_trends(
        RATINGS.read(spark, data_dir), MOVIES.read(spark, data_dir)
    )


def rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user: activity, mean rating, active period and most-rated genre."""
    return reports.build_user_profiles(
        RATINGS.read(spark, data_dir), MOVIES.read(spark, data_dir)
    )


def rater_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly user retention, with cohorts defined by the year of each user's first rating."""
    return reports.compute_cohort_activity(RATINGS.read(spark, data_dir))


def rating_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and distinct users by year, half-year and band, including all subtotals."""
    return reports.build_calendar_cube(RATINGS.read(spark, data_dir))


def approx_raters_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct raters of each genre, per year and across all years."""
    return reports.estimate_raters_by_genre_and_year(
        RATINGS.read(spark, data_dir), MOVIES.read(spark, data_dir)
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten most similar movies by rater overlap. Both movies must have at least 100 raters."""
    movie_user_pairs = RATINGS.read(spark, data_dir).select("movie_id", "user_id")
    similar_pairs = most_similar_sets(
        movie_user_pairs, k=10, min_size=reports.MIN_RATINGS
    )
    return similar_pairs.toDF(
        "movie_id", "place", "similar_movie_id", "common_users", "similarity"
    )


def rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each regular user's latest rating from training and return it with the model's prediction."""
    is_valid = col("rating").between(LOWEST_RATING, HIGHEST_RATING) & isnotnull(
        "rated_at"
    )
    ratings = RATINGS.read(spark, data_dir).filter(is_valid)
    training, held_out = hold_out_latest(
        greatest_per_key(ratings, ["user_id", "movie_id"], ["rated_at", "rating"])
    )
    return TasteModel.fit(training).predict(
        held_out.select("user_id", "movie_id", "rating")
    )


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies for each regular user, holding out the user's most recently rated movie."""
    ratings = RATINGS.read(spark, data_dir)
    movies = MOVIES.read(spark, data_dir)
    matched_ratings = lookup_join(
        ratings.filter(isnotnull("rated_at")),
        movies.select("movie_id"),
        ["movie_id"],
        "left_semi",
    )
    training, _ = hold_out_latest(
        matched_ratings.groupBy("user_id", "movie_id").agg(
            F.max("rated_at").alias("rated_at")
        )
    )
    return recommend(training, movies, asks=col("is_regular"))


def stream_genre_totals(
    ratings: DataFrame, movies: DataFrame, folder: str
) -> StreamOutput:
    """Maintain each genre's running rating count and mean rating from a stream of ratings.

    Each micro-batch is pre-aggregated by movie to avoid join skew, and only the movies in that batch are looked up.
    """

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return reports.explode_movie_genres(reports.aggregate_by_movie(batch), movies)

    return build_running_totals_output(
        ratings,
        folder,
        ["genre"],
        aggregate_batch,
        reports.summed_by_genre,
        reports.genre_means,
    )


def stream_genre_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all stored ratings and return each genre's resulting rating count and mean rating."""
    folder = resolve_output_path(spark, output_dir, "genre_ratings")
    return run_and_read(
        stream_genre_totals(
            RATINGS.stream(spark, data_dir), MOVIES.read(spark, data_dir), folder
        )
    )
