"""Predict taxi fares with a linear model that is robust to meter faults and overcharged trips.

There is no fixed upper cutoff on distance, duration or fare. A reading is treated as a meter fault only if it is zero,
or if it is a high outlier that is also inconsistent with the trip's other reading. Inlier ranges are estimated from
the training data.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    when,
)

from millrace.functions import clock
from millrace.functions.categories import PERIODS, period_index
from millrace.operators.regression import fit_least_squares

# Inliers lie within this many interquartile ranges of the quartiles, on a log scale (Tukey's fences).
_IQR_MULTIPLIER = 1.5

# Huber loss threshold, in currency units. Residuals up to this size get full weight; larger ones are downweighted.
_ORDINARY_ERROR = 1.0


class _InlierRange(NamedTuple):
    """Log-scale bounds on a measure's inlier values."""

    low: float
    high: float


def predict_fares(train_df: DataFrame, trips: DataFrame, refits: int = 2) -> DataFrame:
    """Fit on ``train_df`` and add a ``prediction`` to ``trips``. Returns no rows if ``train_df`` is empty.

    Both have ``trip_miles``, ``trip_seconds`` and ``start_seconds``; ``train_df`` also has ``fare``. Uses iteratively
    reweighted least squares: each fit takes one pass and weights trips by their residuals from the previous fit.
    """
    fare = col("fare")
    examples = train_df.filter(fare < math.inf)
    if examples.isEmpty():
        return trips.withColumn("prediction", lit(0.0)).filter(
            lit(not train_df.isEmpty())
        )
    features, leverage = _build_features(examples)
    examples = examples.withColumns(features)
    prediction = lit(0.0)
    for _ in range(1 + refits):
        weight = 1 / leverage / greatest(F.abs(fare - prediction), lit(_ORDINARY_ERROR))
        prediction = fit_least_squares(
            examples.withColumn("weight", weight), list(features), "fare", "weight"
        )
    return trips.withColumns(features).select(
        *trips.columns, greatest(prediction, lit(0.0)).alias("prediction")
    )


def _build_features(train_df: DataFrame) -> tuple[dict[str, Column], Column]:
    """Return the feature columns and a leverage factor that keeps a single very long trip from dominating the fit.

    Leverage is the ratio of the trip's distance to the upper inlier bound, floored at 1. When one reading is faulty,
    the other gets a separate coefficient to compensate.
    """
    miles = col("trip_miles")
    seconds = col("trip_seconds")
    log_miles = log(miles)
    log_seconds = log(seconds)
    distance_range, duration_range, speed_range = _compute_inlier_ranges(
        train_df, log_miles, log_seconds, log_miles - log_seconds
    )
    is_plausible_speed = coalesce(
        (log_miles - log_seconds).between(*speed_range), lit(False)
    )
    has_miles = (
        (miles > 0)
        & (miles < math.inf)
        & (is_plausible_speed | (log_miles <= distance_range.high))
    )
    has_seconds = (seconds > 0) & (
        is_plausible_speed | (log_seconds <= duration_range.high)
    )
    period = period_index(clock.hour_of_day(col("start_seconds")))

    def zero_unless(condition: Column, value: Column | int = 1) -> Column:
        return when(condition, value).otherwise(0.0)

    features = {
        "miles": zero_unless(has_miles, miles),
        "minutes": zero_unless(has_seconds, seconds / 60),
        "miles_alone": zero_unless(has_miles & ~has_seconds, miles),
        "minutes_alone": zero_unless(has_seconds & ~has_miles, seconds / 60),
        "no_miles": zero_unless(~has_miles),
        "no_reading": zero_unless(~has_miles & ~has_seconds),
        **{
            name.lower(): zero_unless(period == index)
            for index, name in enumerate(PERIODS[:-1], start=1)
        },
    }
    return features, exp(greatest(log("miles") - distance_range.high, lit(0.0)))


def _compute_inlier_ranges(
    train_df: DataFrame, *log_columns: Column
) -> list[_InlierRange]:
    """Compute the inlier range of each column. The range is unbounded if the column has no finite values."""
    finite_values = (when(F.abs(value) < math.inf, value) for value in log_columns)
    ranges = []
    for quartiles in train_df.agg(
        *(percentile_approx(value, [0.25, 0.75]) for value in finite_values)
    ).first():
        q1, q3 = quartiles or (-math.inf, math.inf)
        margin = _IQR_MULTIPLIER * (q3 - q1) + 1e-9
        ranges.append(_InlierRange(q1 - margin, q3 + margin))
    return ranges
