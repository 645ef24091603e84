"""Recommend movies that are popular among users with similar preferences.

Users are initially grouped by their most over-represented genre, then reassigned to the group that maximises
the likelihood of their viewing history (a mixture of multinomials, fitted by hard EM). Each user is recommended
their group's most viewed movies that they haven't seen. Every step is linear in the number of ratings; no
user is compared with other users or with the whole catalog.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    log,
    nvl,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.functions.genres import GENRES, encode_genre_bitmask, has_genre
from millrace.operators.joins import Lookup, lookup_join
from millrace.operators.ordered import with_prefix_sum
from millrace.operators.ranking import top_k_per_group
from millrace.sources.workspace import release

# Columns holding each movie's viewer count per group.
_GROUPS = [f"group_{index}" for index in range(len(GENRES))]

# Pseudocount for additive smoothing, so a movie that a group hasn't seen doesn't give the group zero likelihood.
_PRIOR_VIEWERS = 0.1

# Movies per page of a group's ranking, and the approximate maximum number of tied movies that one task sorts.
_PAGE_SIZE = 16
_TIES_PER_TASK = 1_000_000


def recommend(
    history: DataFrame,
    movies: DataFrame,
    asks: Column,
    k: int = 10,
    em_iterations: int = 1,
) -> DataFrame:
    """Recommend ``k`` unseen movies per user matching the ``asks`` filter, as ``user_id``, ``place`` and ``movie_id``.

    ``history`` must be materialized, with one row per user and movie, and ``movies`` is the catalog. A user gets
    fewer than ``k`` results only if they have seen nearly every movie in ``history``.
    """
    catalog = _build_movie_catalog(history, movies)
    seen = history.filter(asks).select("user_id", "movie_id")
    user_groups = _assign_user_groups(
        catalog.join_to(seen, ["movie_id"]), _genre_z_scores(catalog)
    )
    viewer_counts = _count_viewers_per_group(seen, user_groups)
    for _ in range(em_iterations):
        previous_tables = user_groups.table, viewer_counts.table
        user_groups = _assign_user_groups(
            viewer_counts.join_to(seen, ["movie_id"]),
            _group_log_likelihoods(viewer_counts),
        )
        viewer_counts = _count_viewers_per_group(seen, user_groups)
        release(*previous_tables)
    return _select_top_unseen(
        user_groups.table, _build_ranked_pages(catalog, viewer_counts), seen, k
    )


def _build_movie_catalog(history: DataFrame, movies: DataFrame) -> Lookup:
    """Build a lookup of each movie's ``viewers`` and genres, with total and per-genre view counts as metrics."""
    viewed = (
        history.groupBy("movie_id")
        .agg(count("*").alias("viewers"))
        .join(movies, "movie_id", "left")
    )
    views_per_genre = {
        genre: F.sum(when(has_genre("genre_bits", genre), col("viewers")))
        for genre in GENRES
    }
    catalog = viewed.select(
        "movie_id", "viewers", encode_genre_bitmask("genres").alias("genre_bits")
    )
    return Lookup.of(catalog, viewings=F.sum("viewers"), **views_per_genre)


def _genre_z_scores(catalog: Lookup) -> list[Column]:
    """Score each genre by a user's observed minus expected views, divided by the per-view standard deviation."""
    shares = (
        ((catalog.measured[genre] or 0) + 1) / ((catalog.measured["viewings"] or 0) + 2)
        for genre in GENRES
    )
    return [
        (count_if(has_genre("genre_bits", genre)) - count("*") * share)
        / math.sqrt(share * (1 - share))
        for genre, share in zip(GENRES, shares)
    ]


def _group_log_likelihoods(viewer_counts: Lookup) -> list[Column]:
    """Return the log-likelihood of a user's viewing history under each group."""
    prior = _PRIOR_VIEWERS * (viewer_counts.measured["rows"] + 1)
    return [
        F.sum(
            log(
                (col(group) + _PRIOR_VIEWERS)
                / ((viewer_counts.measured[group] or 0) + prior)
            )
        )
        for group in _GROUPS
    ]


def _assign_user_groups(seen: DataFrame, scores: list[Column]) -> Lookup:
    """Assign each user to the highest-scoring ``group`` and record the ``length`` of their history."""
    return Lookup.of(
        seen.groupBy("user_id")
        .agg(count("*").alias("length"), array(*scores).alias("evidence"))
        .selectExpr(
            "user_id",
            "length",
            "array_position(evidence, array_max(evidence)) - 1 AS group",
        )
    )


def _count_viewers_per_group(seen: DataFrame, user_groups: Lookup) -> Lookup:
    count_exprs = (
        count_if(col("group") == index).alias(name)
        for index, name in enumerate(_GROUPS)
    )
    viewer_counts = (
        user_groups.join_to(seen, ["user_id"]).groupBy("movie_id").agg(*count_exprs)
    )
    return Lookup.of(viewer_counts, **{name: F.sum(name) for name in _GROUPS})


def _build_ranked_pages(catalog: Lookup, viewer_counts: Lookup) -> DataFrame:
    """Rank all movies for each group by in-group views, then overall views, and paginate the ranking."""
    group_counts = posexplode(array(*_GROUPS)).alias("group", "in_group")
    candidates = catalog.table.join(viewer_counts.table, "movie_id", "left").select(
        "movie_id", "viewers", group_counts
    )
    salt = pmod(
        xxhash64("movie_id"), lit(catalog.measured["rows"] // _TIES_PER_TASK + 1)
    )
    sort_bucket = struct(-nvl("in_group", lit(0)), -col("viewers"), salt)
    return (
        with_prefix_sum(
            candidates, ["movie_id"], sort_bucket, lit(1), "rank", keys=["group"]
        )
        .groupBy("group", floor(col("rank") / _PAGE_SIZE).alias("page"))
        .agg(
            sort_array(collect_list(struct("rank", "movie_id")))["movie_id"].alias(
                "movies"
            )
        )
    )


def _select_top_unseen(
    users: DataFrame, pages: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Select each user's top ``k`` unseen movies. A history of n movies needs only the top n + ``k`` candidates."""
    page_numbers = sequence(lit(0), floor((col("length") + k - 1) / _PAGE_SIZE))
    # Repartition before exploding the pages to avoid skew from very long histories.
    user_pages = users.select(
        "user_id", "group", explode(page_numbers).alias("page")
    ).repartition("user_id", "page")
    unseen = (
        lookup_join(user_pages, pages, ["group", "page"])
        .select("user_id", "page", posexplode("movies").alias("line", "movie_id"))
        .join(seen, ["user_id", "movie_id"], "left_anti")
    )
    return top_k_per_group(unseen, ["user_id"], ["page", "line"], k).select(
        "user_id", "place", "movie_id"
    )
