"""End-to-end tweet analysis job that scans the input once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, grouping, lit

from millrace.functions import clock
from millrace.operators.summary import build_section, union_sections
from millrace.plans.tweets import reports
from millrace.plans.tweets.reports import CELL_COLUMNS
from millrace.session import run_concurrently
from millrace.sources.csv_files import ReportFile, save_csv
from millrace.sources.tables import TWEETS
from millrace.sources.workspace import materialize, resolve_output_path

GRID_COUNTS_FILE = ReportFile(
    "tweet_grid_counts", largest_first="tweet_count", ascending=CELL_COLUMNS
)
TIME_OF_DAY_FILE = ReportFile("tweet_time_of_day_counts", ascending=("period_index",))
WEEKDAY_TOTALS_FILE = ReportFile("tweet_weekday_totals", ascending=("day_index",))


def tweet_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write counts by grid cell, time of day and weekday to CSV, and return all reports as (report, label, n)."""
    totals = materialize(_aggregate_cells_and_hours(TWEETS.read(spark, data_dir)))
    posts = reports.add_timestamps(totals)
    cell_counts = posts.filter("per_cell")
    hourly_counts = posts.filter("NOT per_cell")

    # The number of cells is unbounded, so write them in parallel instead of from a single partition.
    grid_counts = reports.count_by_grid_cell(cell_counts).orderBy(
        desc("tweet_count"), *CELL_COLUMNS
    )
    _, period_counts, weekday_counts = run_concurrently(
        spark,
        lambda: save_csv(
            grid_counts, resolve_output_path(spark, output_dir, GRID_COUNTS_FILE.name)
        ),
        lambda: TIME_OF_DAY_FILE.save(
            reports.count_by_time_of_day(hourly_counts), output_dir
        ),
        lambda: WEEKDAY_TOTALS_FILE.save(
            reports.count_by_weekday(hourly_counts), output_dir
        ),
    )
    grand_total = reports.count_by(totals.filter("NOT per_cell")).fillna(0)
    return union_sections(
        build_section("entries", grand_total, lit("all"), n="tweet_count"),
        build_section(
            "location",
            reports.count_by_location(cell_counts),
            "location",
            n="tweet_count",
        ),
        build_section(
            "top_location",
            reports.get_top_locations(cell_counts),
            "location",
            n="num_tweets",
        ),
        build_section("time_period", period_counts, "time_period", n="tweet_count"),
        build_section("weekday", weekday_counts, "weekday", n="total_tweets"),
        build_section(
            "above_average",
            reports.find_above_average_days(weekday_counts),
            "weekday",
            n="total_tweets",
        ),
        build_section(
            "workday",
            reports.count_by_workday(hourly_counts),
            "tweet_date",
            n="tweet_count",
        ),
    )


def _aggregate_cells_and_hours(tweets: DataFrame) -> DataFrame:
    """Pre-aggregate tweets for all reports using the grouping sets (time zone, cell) and (time zone, local hour)."""
    return (
        reports.add_grid_cell(tweets)
        .withColumn("local_time", clock.truncate_compact_to_hour(col("local_time")))
        .groupingSets(
            [["timezone", *CELL_COLUMNS], ["timezone", "local_time"]],
            "timezone",
            *CELL_COLUMNS,
            "local_time"
        )
        .agg(
            count("*").alias("tweet_count"),
            (grouping("local_time") == 1).alias("per_cell"),
        )
    )
