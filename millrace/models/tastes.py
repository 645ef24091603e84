"""Predict ratings by matrix factorisation with biases (Koren, Bell and Volinsky, 2009).

MLlib's ALS supports only 32-bit ids, has no bias terms, and gathers all ratings of a movie in one task. Here
each ALS half-step is a join and an aggregation, which avoids skew from popular movies.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, greatest, least, lit

from millrace.operators.joins import Lookup
from millrace.operators.regression import fit_ridge_per_group
from millrace.sources.workspace import release

LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0


@dataclass(frozen=True)
class TasteModel:
    """Models a rating as the global mean plus user and movie biases (``w0``) plus the dot product of their factors."""

    mean: float
    users: Lookup
    movies: Lookup

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        num_factors: int = 3,
        iterations: int = 3,
        penalty: float = 3.0,
    ) -> "TasteModel":
        """Fit the model on materialized rows of ``user_id``, ``movie_id`` and ``rating``. Training is deterministic."""
        ratings = ratings.select("user_id", "movie_id", "rating")
        mean = (
            ratings.agg(avg("rating")).first()[0]
            or (LOWEST_RATING + HIGHEST_RATING) / 2
        )
        features = ["1", *(f"w{index}" for index in range(1, num_factors + 1))]

        def solve_factors(key: str, training: DataFrame) -> Lookup:
            return Lookup.of(
                fit_ridge_per_group(
                    training, key, features, f"rating - {mean}D - w0", penalty
                )
            )

        initial_factors = {
            name: F.hash("movie_id", lit(name)) / 2.0**32 for name in features[1:]
        }
        users = solve_factors(
            "user_id", ratings.withColumns({"w0": lit(0.0), **initial_factors})
        )
        for remaining_iterations in reversed(range(iterations)):
            movies = solve_factors("movie_id", users.join_to(ratings, ["user_id"]))
            release(users.table)
            users = solve_factors("user_id", movies.join_to(ratings, ["movie_id"]))
            if remaining_iterations:
                release(movies.table)
        return cls(mean, users, movies)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` clamped to the rating scale. Unknown users and movies get zero bias and factors."""
        weight_columns = self.users.table.drop("user_id").columns
        joined = pairs
        for side, lookup in (("user", self.users), ("movie", self.movies)):
            prefixed = lookup.named(
                f"{side}_id", *(f"{side}_{name}" for name in weight_columns)
            )
            joined = prefixed.join_to(joined, [f"{side}_id"], "left")

        bias, *factors = weight_columns
        terms = [
            f"user_{bias}",
            f"movie_{bias}",
            *(f"user_{name} * movie_{name}" for name in factors),
        ]
        estimate = expr(" + ".join(f"nvl({term}, 0)" for term in terms)) + self.mean
        prediction = least(greatest(estimate, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
        return joined.select(*pairs.columns, prediction.alias("prediction"))
