"""Linear regression on a small number of features, using sums that are aggregated map-side."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# A ridge penalty too small to bias the fit. It gives constant features a coefficient of 0.
_RIDGE_EPSILON = 1e-9


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, weight: str
) -> Column:
    """Fit ``target`` on ``features`` by weighted least squares and return the prediction. ``df`` must not be empty.

    One aggregation yields the normal equations, whereas MLlib would convert every row to a vector object twice.
    """
    terms = ["1", *features, target]
    upper_indices = np.triu_indices(len(terms))
    moments = np.zeros((len(terms), len(terms)))
    sums = df.selectExpr(
        *(f"sum({weight} * {terms[i]} * {terms[j]})" for i, j in zip(*upper_indices))
    ).first()
    moments[upper_indices] = moments.T[upper_indices] = np.array(sums) / sums[0]

    penalty = np.diag([0, *[_RIDGE_EPSILON] * len(features)])
    coefficients = np.linalg.solve(
        moments[:-1, :-1] + penalty, moments[:-1, -1]
    ).tolist()
    return expr(
        " + ".join(
            f"{coefficient!r}D * {term}"
            for coefficient, term in zip(coefficients, terms)
        )
    )


def fit_ridge_per_group(
    df: DataFrame, key: str, features: Sequence[str], target: str, penalty: float
) -> DataFrame:
    """Fit ridge weights ``w0``, ``w1``, ... per ``key`` to predict ``target`` from ``features`` (SQL expressions).

    Each group is reduced to its normal-equation sums before the shuffle, so large groups do not cause skew.
    A positive ``penalty`` makes the system positive definite, so elimination needs no pivoting.
    """
    num_features = len(features)
    terms = [*features, target]
    sums = [
        expr(
            f"sum(({terms[min(i, j)]}) * ({terms[max(i, j)]})) + {penalty if i == j else 0}D AS a{i}_{j}"
        )
        for i in range(num_features)
        for j in range(num_features + 1)
    ]
    equations = df.groupBy(key).agg(*sums)
    for pivot in range(num_features):
        cells = [
            f"{_eliminate_cell(i, j, pivot)} AS a{i}_{j}"
            for i in range(num_features)
            for j in range(pivot + 1, num_features + 1)
        ]
        equations = equations.selectExpr(key, *cells)
    return equations.toDF(key, *(f"w{i}" for i in range(num_features)))


def _eliminate_cell(i: int, j: int, pivot: int) -> str:
    """Return the SQL expression for matrix cell (i, j) after one Gauss-Jordan elimination step."""
    scaled = f"a{pivot}_{j} / a{pivot}_{pivot}"
    return scaled if i == pivot else f"a{i}_{j} - a{i}_{pivot} * {scaled}"
