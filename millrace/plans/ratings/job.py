"""End-to-end ratings analysis job. All reports derive from three shared aggregations of the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from millrace.operators.summary import build_section, union_sections
from millrace.plans.ratings import reports
from millrace.session import run_concurrently
from millrace.sources.csv_files import ReportFile
from millrace.sources.tables import MOVIES, RATINGS
from millrace.sources.workspace import materialize

BAND_COUNTS_FILE = ReportFile(
    "rating_band_counts", largest_first="rating_count", ascending=("rating_group",)
)
HALF_YEAR_COUNTS_FILE = ReportFile(
    "rating_half_year_counts", ascending=("time_of_year",)
)
YEARLY_SHARE_FILE = ReportFile("rating_yearly_share", ascending=("year",))
GENRE_COUNTS_FILE = ReportFile(
    "genre_rating_counts", largest_first="rating_count", ascending=("genre",)
)
USER_CLASS_FILE = ReportFile("rater_class_counts", ascending=("user_category",))


def rating_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the counts by band, half-year, year, genre and user class.

    Return these counts and the top movies and users as (report, label, n, measure) rows.
    """
    ratings = RATINGS.read(spark, data_dir)
    movies = MOVIES.read(spark, data_dir)
    period_counts, movie_totals, user_totals = run_concurrently(
        spark,
        lambda: materialize(
            reports.count_by(
                reports.classify_ratings(ratings),
                "year",
                "time_of_year",
                "rating_group",
            )
        ),
        lambda: materialize(reports.aggregate_by_movie(ratings)),
        lambda: materialize(reports.aggregate_by_user(ratings)),
    )
    band_counts, half_year_counts, yearly_share, genre_counts, user_class_counts = (
        run_concurrently(
            spark,
            lambda: BAND_COUNTS_FILE.save(
                reports.count_by(period_counts, "rating_group"), output_dir
            ),
            lambda: HALF_YEAR_COUNTS_FILE.save(
                reports.count_by(period_counts, "time_of_year"), output_dir
            ),
            lambda: YEARLY_SHARE_FILE.save(
                reports.compute_yearly_share(period_counts), output_dir
            ),
            lambda: GENRE_COUNTS_FILE.save(
                reports.aggregate_by_genre(movie_totals, movies).drop("avg_rating"),
                output_dir,
            ),
            lambda: USER_CLASS_FILE.save(
                reports.count_users_by_class(user_totals), output_dir
            ),
        )
    )
    user_count = user_class_counts.agg(F.sum("user_count").alias("user_count")).fillna(
        0
    )
    top_movies = reports.get_top_movies(movie_totals, movies)
    return union_sections(
        build_section("users", user_count, lit("all"), n="user_count"),
        build_section("band", band_counts, "rating_group", n="rating_count"),
        build_section("half_year", half_year_counts, "time_of_year", n="rating_count"),
        build_section(
            "year", yearly_share, "year", n="rating_count", measure="percentage"
        ),
        build_section("genre", genre_counts, "genre", n="rating_count"),
        build_section(
            "top_movie",
            top_movies,
            "movie_id",
            n="num_ratings",
            measure="average_rating",
        ),
        build_section(
            "top_user", reports.get_top_users(user_totals), "user_id", n="rating_count"
        ),
        build_section("user_class", user_class_counts, "user_category", n="user_count"),
    )
