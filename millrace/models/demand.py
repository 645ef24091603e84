"""Forecast each area's daily pickups as its share of recent citywide demand, with day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit, sequence, when

# Half-life of the exponential decay weights used to estimate the citywide demand level.
_HALF_LIFE_DAYS = 28

# Pseudo-count for smoothing each area's weekly seasonality towards the citywide pattern.
_PRIOR_PICKUPS = 2000

_WEEK = range(7)


def forecast_pickups(
    history: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return a ``forecast`` per ``area`` and ``trip_date`` for ``horizon_days`` days from ``start_date``.

    ``history`` is a materialized table of ``pickups`` per ``area`` and ``trip_date``. Only the citywide daily totals
    are collected to the driver.
    """
    daily_totals = dict(history.groupBy("trip_date").agg(F.sum("pickups")).collect())
    city_forecast = _expected_by_weekday(daily_totals)
    city_by_weekday = [
        sum(
            pickups for day, pickups in daily_totals.items() if day.weekday() == weekday
        )
        for weekday in _WEEK
    ]

    area_by_weekday = [
        F.sum(when(F.weekday("trip_date") == weekday, col("pickups")).otherwise(0))
        for weekday in _WEEK
    ]
    area_total = F.sum("pickups")
    overall_share = area_total / max(sum(city_by_weekday), 1)
    weight = area_total / (area_total + _PRIOR_PICKUPS)
    shares = (
        (
            weight * area_by_weekday[d] / city_by_weekday[d]
            + (1 - weight) * overall_share
            if city_by_weekday[d]
            else overall_share
        )
        for d in _WEEK
    )
    weekly_profiles = history.groupBy("area").agg(
        array(*(share * n for share, n in zip(shares, city_forecast))).alias("week")
    )
    dates = sequence(lit(start_date), lit(start_date + timedelta(horizon_days - 1)))
    forecast = get("week", F.weekday("trip_date")).alias("forecast")
    return weekly_profiles.withColumn("trip_date", explode(dates)).select(
        "area", "trip_date", forecast
    )


def _expected_by_weekday(daily_totals: dict[date, int]) -> list[float]:
    """Return expected citywide pickups from Monday to Sunday. Weekdays with no data fall back to the overall mean."""
    if not daily_totals:
        return [0.0] * len(_WEEK)
    mean = sum(daily_totals.values()) / len(daily_totals)
    last_day = max(daily_totals)
    counts_by_weekday = (
        [pickups for day, pickups in daily_totals.items() if day.weekday() == weekday]
        or [mean]
        for weekday in _WEEK
    )
    weekday_means = [sum(counts) / len(counts) for counts in counts_by_weekday]
    weights = {
        day: 0.5 ** ((last_day - day).days / _HALF_LIFE_DAYS) for day in daily_totals
    }
    level = sum(weights[day] * daily_totals[day] for day in daily_totals) / sum(
        weights[day] * weekday_means[day.weekday()] for day in daily_totals
    )
    return [level * pickups for pickups in weekday_means]
