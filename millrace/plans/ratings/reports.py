"""Transformations for the ratings reports.

Most start from the output of ``classify_ratings``, ``aggregate_by_movie`` or ``aggregate_by_user``. Where possible,
ratings are pre-aggregated before joining the movie catalog, so popular movies do not skew the join.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    month,
    nvl,
    struct,
    try_divide,
    when,
    year,
)

from millrace.functions import categories, clock
from millrace.functions.genres import (
    GENRES,
    distinct_genres,
    encode_genre_bitmask,
    genre_mentions,
    has_genre,
)
from millrace.functions.parsing import nan_to_null
from millrace.operators.counting import ROWS_PER_TASK, partial_counts
from millrace.operators.joins import HotKeys, lookup_join
from millrace.operators.ordered import with_prefix_max
from millrace.operators.ranking import (
    percentage,
    top_k,
    top_k_per_group,
    with_global_aggregate,
)
from millrace.operators.sketches import distinct_sketch
from millrace.session import get_shuffle_partitions

MIN_RATINGS = 100

_ALL = "All"


def add_date_columns(ratings: DataFrame) -> DataFrame:
    """Add the UTC ``rating_date``, ``year``, ``month`` and ``time_of_year`` columns."""
    return (
        ratings.withColumn("rating_date", clock.calendar_date(col("rated_at")))
        .withColumns({"year": year("rating_date"), "month": month("rating_date")})
        .withColumn("time_of_year", categories.half_year(col("month")))
    )


def classify_ratings(ratings: DataFrame, drop_untimed: bool = False) -> DataFrame:
    """Add date columns, the band and a ``rating_count`` of 1. Null timestamps map to 'Late Year' unless dropped."""
    if drop_untimed:
        ratings = ratings.filter(isnotnull("rated_at"))
    band = categories.rating_band(col("rating"))
    return add_date_columns(ratings).withColumns(
        {"rating_group": band, "rating_count": lit(1)}
    )


def count_by(rating_counts: DataFrame, *keys: str) -> DataFrame:
    """Sum ``rating_count`` by ``keys``, given ``classify_ratings`` output or finer-grained counts."""
    return rating_counts.groupBy(*keys).agg(F.sum("rating_count").alias("rating_count"))


def compute_yearly_share(rating_counts: DataFrame) -> DataFrame:
    """Compute each year's rating count and percentage of the total. Null timestamps are grouped under a null year."""
    return count_by(rating_counts, "year").withColumn(
        "percentage", percentage("rating_count")
    )


def _build_partial_aggregates() -> tuple[Column, ...]:
    """Build aggregate expressions for the row count and for the sum and count of non-null, non-NaN ratings."""
    rating = nan_to_null("rating")
    return (
        F.count("*").alias("rating_count"),
        F.sum(rating).alias("star_total"),
        F.count(rating).alias("star_count"),
    )


def _build_final_aggregates() -> tuple[Column, Column]:
    """Build expressions that merge ``_build_partial_aggregates`` results into a rating count and mean."""
    mean = try_divide(F.sum("star_total"), F.sum("star_count"))
    return F.sum("rating_count").alias("rating_count"), mean.alias("avg_rating")


def aggregate_by_movie(ratings: DataFrame) -> DataFrame:
    """Compute each movie's ``rating_count``, and the ``star_total`` and ``star_count`` of its non-missing ratings."""
    return ratings.groupBy("movie_id").agg(*_build_partial_aggregates())


def aggregate_by_genre(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count and mean per genre. A rating counts once for each time its movie lists the genre."""
    return genre_means(summed_by_genre(explode_movie_genres(movie_totals, movies)))


def explode_movie_genres(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Join ``aggregate_by_movie`` output to the catalog and explode it to one row per ``genre`` occurrence."""
    return movie_totals.join(movies, "movie_id").withColumn(
        "genre", explode(genre_mentions("genres"))
    )


def summed_by_genre(totals: DataFrame) -> DataFrame:
    """Sum the partial aggregate columns of ``aggregate_by_movie`` by ``genre``."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("rating_count", "star_total", "star_count")
    )
    return totals.groupBy("genre").agg(*sum_exprs)


def genre_means(per_genre: DataFrame) -> DataFrame:
    """Compute each genre's rating count and mean rating from ``summed_by_genre`` output."""
    return per_genre.select(
        "genre",
        "rating_count",
        try_divide("star_total", "star_count").alias("avg_rating"),
    )


def _filter_by_min_ratings(
    movie_totals: DataFrame, movies: DataFrame, min_ratings: int
) -> DataFrame:
    mean = F.round(try_divide("star_total", "star_count"), 2)
    return (
        movie_totals.filter(col("rating_count") >= min_ratings)
        .select(
            "movie_id",
            mean.alias("average_rating"),
            col("rating_count").alias("num_ratings"),
        )
        .join(movies, "movie_id")
        .select("movie_id", "title", "average_rating", "num_ratings", "genres")
    )


def _build_ranking_order() -> list[Column]:
    return [desc("average_rating"), desc("num_ratings"), asc("movie_id")]


def get_top_movies(
    movie_totals: DataFrame,
    movies: DataFrame,
    k: int = 10,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return the top ``k`` catalog movies with at least ``min_ratings`` ratings, by mean rounded to two decimals."""
    return top_k(
        _filter_by_min_ratings(movie_totals, movies, min_ratings).drop("genres"),
        _build_ranking_order(),
        k,
    )


def get_top_movies_by_genre(
    movie_totals: DataFrame,
    movies: DataFrame,
    k: int = 10,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return the top ``k`` movies in each genre, using the same criteria as ``get_top_movies``."""
    eligible_movies = _filter_by_min_ratings(movie_totals, movies, min_ratings)
    eligible_movies = eligible_movies.withColumn(
        "genre", explode(distinct_genres("genres"))
    )
    top_movies = top_k_per_group(eligible_movies, ["genre"], _build_ranking_order(), k)
    return top_movies.select(
        "genre", "place", "movie_id", "title", "average_rating", "num_ratings"
    )


def get_weighted_top_movies(
    movie_totals: DataFrame,
    movies: DataFrame,
    k: int = 10,
    prior_weight: int = MIN_RATINGS,
) -> DataFrame:
    """Return the top ``k`` catalog movies by Bayesian average, adding ``prior_weight`` ratings at the global mean.

    Unlike a minimum rating count, this lets a movie with few ratings qualify if they are high enough.
    """
    bayesian_avg = (col("star_total") + col("overall_mean") * prior_weight) / (
        col("star_count") + prior_weight
    )
    scored_movies = (
        with_global_aggregate(
            movie_totals,
            "overall_mean",
            try_divide(F.sum("star_total"), F.sum("star_count")),
        )
        .filter("star_count > 0")
        .join(movies, "movie_id")
        .select(
            "movie_id",
            "title",
            bayesian_avg.alias("weighted_rating"),
            col("rating_count").alias("num_ratings"),
        )
    )
    return top_k(scored_movies, [desc("weighted_rating"), "movie_id"], k)


def summarize_revisions(ratings: DataFrame) -> DataFrame:
    """Compute the count and mean rating change per band transition between a user's consecutive ratings of a movie.

    Ratings in the same second are ordered by rating ascending. Duplicate rows do not count as revisions.
    """
    key_cols = ["user_id", "movie_id"]
    rating = col("rating")
    previous_rating = col("earlier.rating")
    valid_ratings = ratings.dropna(subset=["rated_at", "rating"]).select(
        *key_cols, "rated_at", "rating"
    )
    rating_history = valid_ratings.join(
        valid_ratings.groupBy(key_cols).count().filter("count > 1"),
        key_cols,
        "left_semi",
    ).distinct()
    order_cols = ["rated_at", "rating"]
    day = floor(col("rated_at") / clock.DAY)
    return (
        with_prefix_max(
            rating_history,
            order_cols,
            day,
            struct(*order_cols),
            "earlier",
            keys=key_cols,
        )
        .filter(previous_rating.isNotNull())
        .groupBy(
            categories.rating_band(previous_rating).alias("from_group"),
            categories.rating_band(rating).alias("to_group"),
        )
        .agg(
            F.count("*").alias("revision_count"),
            avg(rating - previous_rating).alias("avg_change"),
        )
    )


def compute_genre_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, mean, share of the yearly total and year-over-year count change per year and genre."""
    movie_year_totals = (
        add_date_columns(ratings.filter(isnotnull("rated_at")))
        .groupBy("movie_id", "year")
        .agg(*_build_partial_aggregates())
    )
    movie_genres = movies.select("movie_id", distinct_genres("genres").alias("genres"))
    # Also count every rating under 'All' to compute the yearly total in the same pass.
    genre_labels = array_append(nvl("genres", array()), _ALL)
    count = col("rating_count")
    year_total = F.max(count).over(Window.partitionBy("year"))
    previous_year_count = F.max(count).over(
        Window.partitionBy("genre").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        movie_year_totals.join(movie_genres, "movie_id", "left")
        .withColumn("genre", explode(genre_labels))
        .groupBy("year", "genre")
        .agg(*_build_final_aggregates())
        .withColumn("percentage", count * 100.0 / year_total)
        .filter(col("genre") != _ALL)
        .withColumn("count_change", count - previous_year_count)
    )


def _with_genre_bits(df: DataFrame, movies: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        df,
        movies.select("movie_id", encode_genre_bitmask("genres").alias("genre_bits")),
        ["movie_id"],
        how,
    )


def estimate_raters_by_genre_and_year(
    ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Estimate distinct users per genre and year, and across all years (null year).

    HLL sketches are built with one column per genre, which avoids exploding or sorting the ratings.
    """
    dated_ratings = add_date_columns(ratings.filter(isnotnull("rated_at"))).select(
        "movie_id", "user_id", "year"
    )
    user_id = col("user_id")
    sketches = [
        distinct_sketch(when(has_genre("genre_bits", genre), user_id)).alias(genre)
        for genre in GENRES
    ]
    return (
        _with_genre_bits(dated_ratings, movies, "inner")
        .groupBy("year")
        .agg(*sketches)
        .unpivot("year", list(GENRES), "genre", "users")
        .groupingSets([["genre", "year"], ["genre"]], "genre", "year")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"))
        .filter("user_estimate > 0")
    )


def aggregate_by_user(
    ratings: DataFrame, frequent_threshold: int = categories.FREQUENT_RATER_THRESHOLD
) -> DataFrame:
    """Compute each user's ``rating_count`` and derive ``user_category`` from it."""
    counts = ratings.groupBy("user_id").agg(F.count("*").alias("rating_count"))
    return counts.withColumn(
        "user_category", categories.rater_class(col("rating_count"), frequent_threshold)
    )


def count_ratings_and_users(ratings: DataFrame) -> DataFrame:
    """Return a single row with the rating count and the exact distinct user count."""
    return ratings.agg(
        F.count("*").alias("rating_count"),
        count_distinct("user_id").alias("user_count"),
    )


def get_top_users(user_totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` users with the most ratings."""
    return top_k(user_totals, [desc("rating_count"), "user_id"], k)


def count_users_by_class(user_totals: DataFrame) -> DataFrame:
    """Count frequent and infrequent raters."""
    return user_totals.groupBy("user_category").agg(F.count("*").alias("user_count"))


def build_user_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build user profiles: rating and distinct movie counts, mean rating, date range, class and most-rated genre.

    Map-side aggregation by user and movie would widen the rows and merge few of them, so ratings are shuffled once,
    by user. Only hot keys (users with too many ratings for one task) are aggregated in stages, first by movie.
    """
    day = floor(col("rated_at") / clock.DAY).alias("day")
    enriched_ratings = _with_genre_bits(ratings, movies, "left").select(
        "rating", day, "user_id", "movie_id", "genre_bits"
    )
    # Each task holds the partial and final aggregates of both groupings, so use partitions a third of the usual size.
    num_partitions = 3 * get_shuffle_partitions(ratings.sparkSession)
    hot_users = HotKeys.of(ratings, "user_id").slices
    if hot_users is None:
        return _aggregate_profiles(
            enriched_ratings.repartition(num_partitions, "user_id")
        )
    skewed_ratings, non_skewed_ratings = (
        enriched_ratings.join(broadcast(hot_users), "user_id", how)
        for how in ("left_semi", "left_anti")
    )
    return _aggregate_profiles(
        non_skewed_ratings.repartition(num_partitions, "user_id")
    ).union(_aggregate_profiles(skewed_ratings))


def _aggregate_profiles(enriched_ratings: DataFrame) -> DataFrame:
    count = col("rating_count")
    genre_counts = array(
        *(F.sum(when(has_genre("genre_bits", genre), count)) for genre in GENRES)
    )
    # Cast to double: for the smallest timestamps, the start of the day overflows a 64-bit integer.
    day_start = col("day").cast("double") * clock.DAY
    return (
        enriched_ratings.groupBy("user_id", "movie_id", "genre_bits")
        .agg(
            *_build_partial_aggregates(),
            F.min(day_start).alias("first"),
            F.max(day_start).alias("last"),
        )
        .groupBy("user_id")
        .agg(
            *_build_final_aggregates(),
            F.count("*").alias("movie_count"),
            clock.calendar_date(F.min("first")).alias("first_date"),
            clock.calendar_date(F.max("last")).alias("last_date"),
            genre_counts.alias("per_genre"),
        )
        .select(
            "user_id",
            "rating_count",
            "movie_count",
            "avg_rating",
            "first_date",
            "last_date",
            categories.rater_class(count).alias("user_category"),
            categories.argmax_label(col("per_genre"), GENRES).alias("top_genre"),
        )
    )


def compute_cohort_activity(ratings: DataFrame) -> DataFrame:
    """Compute yearly active users, rating count and retention for each cohort (year of a user's first rating)."""
    user_year_counts = count_by(
        classify_ratings(ratings, drop_untimed=True), "user_id", "year"
    )
    # All users in a cohort are active in its first year, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_year"))
    return (
        user_year_counts.withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_year", col("year").alias("active_year"))
        .agg(
            F.count("*").alias("active_users"),
            F.sum("rating_count").alias("rating_count"),
        )
        .withColumn("percentage", col("active_users") * 100.0 / cohort_size)
    )


def build_calendar_cube(
    ratings: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Count ratings and exact distinct users by year, half-year and band, labeling subtotals 'All'.

    A cube with a distinct count would shuffle each rating eight times. Instead, the eight half-year and band
    combinations are pivoted into columns, so rows are duplicated only for the year subtotal, after the shuffle.
    Each task holds the users for about ``rows_per_task`` ratings, regardless of table size.
    """
    cells = list(product(categories.HALF_YEARS, categories.RATING_BANDS))
    cell_index_exprs = [
        when((col("time_of_year") == half_year) & (col("rating_group") == band), index)
        for index, (half_year, band) in enumerate(cells)
    ]
    cell_count_exprs = [
        F.sum(when(col("cell") == index, col("count")).otherwise(0)).alias(
            f"{half_year} {band}"
        )
        for index, (half_year, band) in enumerate(cells)
    ]
    rating_cells = classify_ratings(ratings).select(
        "user_id", "year", coalesce(*cell_index_exprs).alias("cell")
    )
    year_labels = array(nvl(col("year").cast("string"), lit("Unknown")), lit(_ALL))
    user_year_counts = (
        partial_counts(rating_cells, "user_id", rows_per_task)
        .withColumn("year_label", explode(year_labels))
        .groupBy("user_id", "year_label")
        .agg(*cell_count_exprs)
    )

    def build_subtotal(half_year: str, band: str) -> Column:
        count = expr(
            " + ".join(
                f"`{h} {b}`"
                for h, b in cells
                if half_year in (h, _ALL) and band in (b, _ALL)
            )
        )
        return struct(
            lit(half_year).alias("time_of_year"),
            lit(band).alias("rating_group"),
            F.sum(count).alias("rating_count"),
            count_if(count > 0).alias("user_count"),
        )

    subtotal_keys = product(
        (*categories.HALF_YEARS, _ALL), (*categories.RATING_BANDS, _ALL)
    )
    return (
        user_year_counts.groupBy("year_label")
        .agg(
            array(
                *(build_subtotal(half_year, band) for half_year, band in subtotal_keys)
            ).alias("subtotals")
        )
        .select(col("year_label").alias("year"), inline("subtotals"))
        .filter("rating_count > 0")
    )
