"""Command-line interface. Arguments select what to run; environment variables set input and output locations."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.summary import print_preview
from millrace.plans.inputs import queries as input_queries
from millrace.plans.inputs.job import delivery_load_job
from millrace.plans.logs import queries as log_queries
from millrace.plans.logs.job import (
    CONSOLE_VIEWS,
    log_monitor_job,
    monitor_feed,
    print_stream,
)
from millrace.plans.previews import queries as preview_queries
from millrace.plans.previews.listings import print_previews
from millrace.plans.ratings import queries as rating_queries
from millrace.plans.ratings.job import rating_analysis_job
from millrace.plans.taxi import queries as taxi_queries
from millrace.plans.taxi.fare_job import fare_analysis_job
from millrace.plans.taxi.job import taxi_analysis_job
from millrace.plans.tweets import queries as tweet_queries
from millrace.plans.tweets.job import tweet_analysis_job
from millrace.session import build_session, tune_shuffle_partitions
from millrace.settings import Settings
from millrace.sources.socket_lines import read_socket_lines
from millrace.sources.tables import LOG_LINES
from millrace.sources.workspace import resolve_output_path, save_table

_FARE_JOB = "fares"
_BATCH_JOBS = {
    "tweets": tweet_analysis_job,
    "ratings": rating_analysis_job,
    "taxi": taxi_analysis_job,
    _FARE_JOB: fare_analysis_job,
    "deliveries": delivery_load_job,
}
_LOG_JOB = "logs"

_ENVIRONMENT_HELP = """environment:
  MILLRACE_INPUT         folder with the tables, each as <name>.parquet or <name>.csv
  MILLRACE_OUTPUT        folder for the results
  MILLRACE_FARE_METRICS  saved fare metrics for 'job fares' to start from instead of the trips
  MILLRACE_LOG_HOST      with MILLRACE_LOG_PORT, a socket to read log lines from instead of stored ones
  MILLRACE_RUN_SECONDS   how long 'job logs' and 'watch' keep running
  AWS_ENDPOINT_URL, AWS_ACCESS_KEY_ID, AWS_SECRET_ACCESS_KEY
                         access to the object store behind s3a:// paths"""


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the ``queries`` modules that take a ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (
            tweet_queries,
            rating_queries,
            taxi_queries,
            log_queries,
            input_queries,
            preview_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def run_job(spark: SparkSession, job: str, settings: Settings) -> DataFrame:
    """Run a job, save its reports to ``<job>_summary``, and return the saved table."""
    if job == _FARE_JOB and settings.fare_metrics:
        tune_shuffle_partitions(spark, settings.fare_metrics)
        reports = fare_analysis_job(
            spark, settings.input_dir, settings.output_dir, settings.fare_metrics
        )
    elif job != _LOG_JOB:
        tune_shuffle_partitions(spark, settings.input_dir)
        reports = _BATCH_JOBS[job](spark, settings.input_dir, settings.output_dir)
    elif settings.log_socket:
        reports = monitor_feed(
            read_socket_lines(spark, *settings.log_socket),
            settings.output_dir,
            settings.run_seconds,
        )
    else:
        reports = log_monitor_job(
            spark, settings.input_dir, settings.output_dir, settings.run_seconds
        )
    return save_table(
        reports, resolve_output_path(spark, settings.output_dir, f"{job}_summary")
    )


def run_query(spark: SparkSession, name: str, settings: Settings) -> DataFrame:
    """Run a query, save its result to ``queries/<name>``, and return the saved table."""
    if not name.startswith("stream_"):
        tune_shuffle_partitions(spark, settings.input_dir)
    query = available_queries()[name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark,
        settings.input_dir,
        **({"output_dir": settings.output_dir} if accepts_output_dir else {}),
    )
    return save_table(
        result_df, resolve_output_path(spark, settings.output_dir, f"queries/{name}")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        settings = _build_settings(args)
    except ValueError as error:
        parser.error(str(error))

    with build_session(
        f"millrace {args.name}", settings.object_store.spark_conf() | dict(args.conf)
    ) as spark:
        if args.command == "job":
            print_preview(run_job(spark, args.name, settings), args.rows)
            print_previews(spark, settings.input_dir, args.name, args.rows)
        elif args.command == "query":
            run_query(spark, args.name, settings).show(args.rows, truncate=False)
        elif settings.log_socket:
            print_stream(
                read_socket_lines(spark, *settings.log_socket),
                args.name,
                args.rows,
                settings.run_seconds,
            )
        else:
            print_stream(
                LOG_LINES.stream(spark, settings.input_dir),
                args.name,
                args.rows,
                settings.run_seconds,
            )


def _build_settings(args: argparse.Namespace) -> Settings:
    settings = Settings.from_environment()
    reads_socket = settings.log_socket and (
        args.command == "watch" or args.name == _LOG_JOB
    )
    reads_metrics = settings.fare_metrics and args.name == _FARE_JOB
    if not (settings.input_dir or reads_socket or reads_metrics):
        raise ValueError("Set MILLRACE_INPUT to the folder with the tables.")
    if not settings.output_dir and args.command != "watch":
        raise ValueError("Set MILLRACE_OUTPUT to the folder for the results.")
    return settings


def _spark_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace",
        description="Analyse posts, ratings, taxi trips and storage logs on Spark.",
        epilog=_ENVIRONMENT_HELP,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the queries")
    for name, description, choices, metavar in (
        (
            "job",
            "run a whole analysis and save its reports",
            [*_BATCH_JOBS, _LOG_JOB],
            None,
        ),
        ("query", "run one query and save its result", available_queries(), "NAME"),
        ("watch", "print a log report as lines arrive", CONSOLE_VIEWS, None),
    ):
        subparser = subparsers.add_parser(name, help=description)
        subparser.add_argument("name", choices=choices, metavar=metavar)
        subparser.add_argument(
            "--rows",
            type=int,
            default=10,
            help="rows to print per report (default: %(default)s)",
        )
        subparser.add_argument(
            "--conf",
            type=_spark_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser
