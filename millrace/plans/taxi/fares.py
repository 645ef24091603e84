"""Fare analysis by distance, duration and time of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
    struct,
)
from pyspark.sql.types import StructType

from millrace.functions import clock
from millrace.functions.categories import bin_start
from millrace.functions.parsing import parse_as_type
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import exact_medians
from millrace.operators.projection import select_once
from millrace.sources.csv_files import read_csv
from millrace.sources.tables import TAXI_TRIPS

MEASURES = ("fare", "trip_miles", "trip_seconds")
FARE_DRIVERS = ("trip_miles", "trip_seconds", "hour_of_day")
METRICS_SCHEMA = (
    StructType()
    .add("fare", "double")
    .add("trip_miles", "double")
    .add("trip_seconds", "integer")
    .add("hour_of_day", "integer")
)


def select_complete_trips(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, ``MEASURES`` and ``start_seconds``, dropping trips missing a measure or start time."""
    start_seconds = clock.parse_epoch_seconds(
        col("trip_start"), clock.TWELVE_HOUR
    ).alias("start_seconds")
    trips_with_measures = trips.dropna(subset=list(MEASURES))
    return select_once(
        trips_with_measures, *extra_cols, *MEASURES, start_seconds
    ).filter(isnotnull("start_seconds"))


def fare_metrics(trips: DataFrame) -> DataFrame:
    """Return the fare, distance, duration and local start hour of each complete trip."""
    return select_complete_trips(trips).select(
        *MEASURES, clock.hour_of_day(col("start_seconds")).alias("hour_of_day")
    )


def read_fare_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read fare metrics from CSV, also accepting ``HourOfDay`` and the raw trip file headers as column names.

    Rows with missing or unparseable numbers are dropped.
    """
    column_mapping = {field.header: field.name for field in TAXI_TRIPS.fields} | {
        "HourOfDay": "hour_of_day"
    }
    parsed_cols = [
        parse_as_type(col(field.name), field.dataType).alias(field.name)
        for field in METRICS_SCHEMA
    ]
    return select_once(
        read_csv(spark, path).withColumnsRenamed(column_mapping), *parsed_cols
    ).dropna()


def describe(metrics: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each measure in a single pass."""
    stats_structs = [
        struct(
            lit(name).alias("metric"),
            count("*").alias("n"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("stddev"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in MEASURES
    ]
    return metrics.agg(array(*stats_structs).alias("measures")).select(
        inline("measures")
    )


def mean_fare_by(metrics: DataFrame, group_col: str) -> DataFrame:
    """Compute the mean fare for each value of ``group_col``."""
    return metrics.groupBy(group_col).agg(avg("fare").alias("avg_fare"))


def aggregate_fares_by_value(metrics: DataFrame) -> DataFrame:
    """Compute trip count ``n`` and ``avg_fare`` per ``value`` of each metric in ``FARE_DRIVERS`` in a single pass."""
    values = metrics.select(
        "fare", *(col(name).cast("double") for name in FARE_DRIVERS)
    )
    grouped = values.unpivot("fare", list(FARE_DRIVERS), "metric", "value").groupBy(
        "metric", "value"
    )
    return grouped.agg(count("*").alias("n"), avg("fare").alias("avg_fare"))


def aggregate_fares_by_bin(metrics: DataFrame) -> DataFrame:
    """Compute the trip count and mean fare per 10-mile bin (up to 100) and per 15-minute bin (up to 120)."""
    dimensions = [
        ("miles", col("trip_miles"), 10, 100),
        ("minutes", col("trip_seconds") / 60, 15, 120),
    ]
    bins = [
        struct(
            lit(name).alias("dimension"),
            bin_start(value, width, upper_bound).alias("bin_start"),
            lit(width).alias("width"),
        )
        for name, value, width, upper_bound in dimensions
    ]
    return (
        metrics.select("fare", inline(array(*bins)))
        .filter(isnotnull("bin_start"))
        .groupBy(
            "dimension", "bin_start", (col("bin_start") + col("width")).alias("bin_end")
        )
        .agg(count("*").alias("trip_count"), avg("fare").alias("avg_fare"))
    )


def estimate_hourly_percentiles(
    metrics: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate fare percentiles per start hour, with a relative rank error of at most 0.1%."""
    estimates = percentile_approx(
        "fare", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        metrics.groupBy("hour_of_day")
        .agg(count("*").alias("trip_count"), estimates.alias("estimates"))
        .select("*", explode(by_percentile).alias("percentile", "fare_estimate"))
        .select("hour_of_day", "percentile", "trip_count", "fare_estimate")
    )


def find_outliers(trips: DataFrame, factor: float = 4, min_trips: int = 5) -> DataFrame:
    """Return trips whose fare exceeds ``factor`` times the exact median fare for their area pair.

    Duplicate trip records are counted once. Pairs with fewer than ``min_trips`` paid trips are skipped.
    """
    paid_trips = trips.select("trip_id", "pickup_area", "dropoff_area", "fare").toDF(
        "trip_id", "src", "dst", "fare"
    )
    paid_trips = paid_trips.filter("fare > 0").dropna()
    medians = exact_medians(paid_trips.distinct(), ["src", "dst"], "fare", min_trips)
    return (
        lookup_join(paid_trips, medians, ["src", "dst"])
        .filter(col("fare") > col("median") * factor)
        .select(*paid_trips.columns, col("median").alias("median_fare"))
        .distinct()
    )
