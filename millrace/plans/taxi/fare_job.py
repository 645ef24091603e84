"""End-to-end fare analysis job: clean and save the trip metrics, then build all reports from the saved files."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.plans.taxi import fares
from millrace.session import run_concurrently
from millrace.sources.csv_files import ReportFile, save_csv
from millrace.sources.tables import TAXI_TRIPS
from millrace.sources.workspace import materialize, resolve_output_path

SUMMARY_FILE = ReportFile("fare_summary", ascending=("metric",))
BINS_FILE = ReportFile("avg_fare_by_bin", ascending=("dimension", "bin_start"))


@dataclass(frozen=True)
class FareReports:
    """Materialized results of ``describe``, ``aggregate_fares_by_value`` and ``aggregate_fares_by_bin``."""

    statistics: DataFrame
    by_value: DataFrame
    by_bin: DataFrame

    def mean_fare_by(self, metric: str) -> DataFrame:
        """Return ``avg_fare`` for each value of ``metric``, restoring the metric's column name and type."""
        value = col("value").cast(fares.METRICS_SCHEMA[metric].dataType).alias(metric)
        return self.by_value.filter(col("metric") == metric).select(value, "avg_fare")

    def rows(self) -> DataFrame:
        """Union all reports into (report, metric, value, n, measure) rows."""
        stats = self.statistics.withColumnsRenamed(
            {"min_value": "min", "max_value": "max"}
        )
        bins = self.by_bin.selectExpr(
            "'fare_by_bin'",
            "'trip_' || dimension",
            "bin_start",
            "trip_count",
            "avg_fare",
        )
        return (
            stats.unpivot(["metric", "n"], None, "report", "measure")
            .selectExpr(
                "report", "metric", "CAST(NULL AS DOUBLE) AS value", "n", "measure"
            )
            .union(
                self.by_value.selectExpr(
                    "'fare_by_value'", "metric", "value", "n", "avg_fare"
                )
            )
            .union(bins)
        )


def save_metrics(trips: DataFrame, output_dir: str | None) -> DataFrame:
    """Save the metrics of all complete trips as one or more CSV files and read them back."""
    return save_csv(
        fares.fare_metrics(trips),
        resolve_output_path(trips.sparkSession, output_dir, "fare_metrics"),
    )


def save_reports(metrics: DataFrame, output_dir: str | None) -> FareReports:
    """Save the summary statistics and the mean fares by value and by bin as CSV, sorted in ascending order."""
    spark = metrics.sparkSession
    reports = FareReports(
        *run_concurrently(
            spark,
            lambda: SUMMARY_FILE.save(fares.describe(metrics), output_dir),
            lambda: materialize(fares.aggregate_fares_by_value(metrics)),
            lambda: BINS_FILE.save(fares.aggregate_fares_by_bin(metrics), output_dir),
        )
    )

    def save_mean_fares(metric: str) -> None:
        output_path = resolve_output_path(spark, output_dir, f"avg_fare_by_{metric}")
        save_csv(reports.mean_fare_by(metric).orderBy(metric), output_path)

    run_concurrently(
        spark, *(partial(save_mean_fares, metric) for metric in fares.FARE_DRIVERS)
    )
    return reports


def fare_analysis_job(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    metrics_csv: str | None = None,
) -> DataFrame:
    """Save the fare metrics, summary statistics and mean fares, and return the reports.

    If ``metrics_csv`` is set, the job reads those saved metrics instead of the trips.
    """
    if metrics_csv:
        metrics = fares.read_fare_metrics(spark, metrics_csv)
    else:
        metrics = save_metrics(TAXI_TRIPS.read(spark, data_dir), output_dir)
    return save_reports(metrics, output_dir).rows()
