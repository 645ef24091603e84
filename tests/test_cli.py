"""Tests for the CLI and its settings."""

import os
from contextlib import nullcontext

import pytest

from millrace import cli
from millrace.plans.logs.job import CONSOLE_VIEWS
from millrace.session import configured, get_shuffle_partitions, tune_shuffle_partitions
from millrace.settings import ObjectStoreConfig, Settings
from millrace.sources import files
from tests.building import read_saved_csv


@pytest.fixture
def session_conf(spark, tiny_dir, tmp_path, monkeypatch) -> dict:
    """Point the CLI at the test session and tables, and return a dict that captures the Spark config it requests."""
    captured_conf = {}
    monkeypatch.setattr(
        cli,
        "build_session",
        lambda _, conf: captured_conf.update(conf) or nullcontext(spark),
    )
    for name in [name for name in os.environ if name.startswith(("MILLRACE_", "AWS_"))]:
        monkeypatch.delenv(name)
    monkeypatch.setenv("MILLRACE_INPUT", tiny_dir)
    monkeypatch.setenv("MILLRACE_OUTPUT", str(tmp_path))
    return captured_conf


def test_settings_load_from_environment_and_hide_credentials():
    # The endpoints and credentials are dummy values.
    settings = Settings.from_environment(
        {
            "MILLRACE_INPUT": "",
            "MILLRACE_OUTPUT": "s3a://results",
            "MILLRACE_LOG_HOST": "logs.invalid",
            "MILLRACE_LOG_PORT": "9",
            "MILLRACE_RUN_SECONDS": "1.5",
            "AWS_ENDPOINT_URL": "http://store.invalid:9000",
            "AWS_ACCESS_KEY_ID": "made-up-id",
            "AWS_SECRET_ACCESS_KEY": "made-up-secret",
        }
    )
    assert settings == Settings(
        None, "s3a://results", settings.object_store, ("logs.invalid", 9), 1.5
    )
    assert "made-up" not in repr(settings)
    assert settings.object_store.spark_conf() == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.invalid:9000",
        "spark.hadoop.fs.s3a.access.key": "made-up-id",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }


def test_object_store_endpoint_defaults_to_tls():
    assert ObjectStoreConfig().spark_conf() == {}
    assert (
        ObjectStoreConfig("store.invalid").spark_conf()[
            "spark.hadoop.fs.s3a.connection.ssl.enabled"
        ]
        == "true"
    )


@pytest.mark.parametrize(
    ("name", "value"),
    [("MILLRACE_INPUT", ""), ("MILLRACE_OUTPUT", ""), ("MILLRACE_LOG_PORT", "9")],
)
def test_incomplete_settings_exit_with_error_naming_the_variable(
    session_conf, monkeypatch, capsys, name, value
):
    monkeypatch.setenv(name, value)
    with pytest.raises(SystemExit):
        cli.main(["job", "tweets"])
    assert name in capsys.readouterr().err


def test_shuffle_partitions_scale_with_input_unless_set_explicitly(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(files, "size_in_bytes", lambda *_: 2**40)
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        tune_shuffle_partitions(spark, tiny_dir)
        assert get_shuffle_partitions(spark) == 3
        spark.conf.unset("spark.sql.shuffle.partitions")
        tune_shuffle_partitions(spark, tiny_dir)
        assert get_shuffle_partitions(spark) == 8192


def test_job_saves_reports_and_prints_preview(session_conf, tmp_path, capsys):
    cli.main(
        [
            "job",
            "tweets",
            "--rows",
            "2",
            "--conf",
            "spark.executor.extraJavaOptions=-Da=b",
        ]
    )
    assert session_conf == {"spark.executor.extraJavaOptions": "-Da=b"}
    stdout = capsys.readouterr().out
    assert stdout.count("|time_period") == 2
    header, *preview_rows = (
        line
        for line in stdout.partition("weekday_tweets: ")[2].splitlines()
        if "|" in line
    )
    assert "utc_time" in header and len(preview_rows) == 2
    assert (tmp_path / "tweets_summary" / "_SUCCESS").exists()
    assert len(read_saved_csv(tmp_path / "tweet_time_of_day_counts")) == 5


def test_fare_job_runs_from_saved_metrics_without_input_dir(
    session_conf, monkeypatch, tmp_path, capsys
):
    (tmp_path / "metrics.csv").write_text(
        "fare,trip_miles,trip_seconds,HourOfDay\n8.5,1,60,23\n"
    )
    monkeypatch.setenv("MILLRACE_FARE_METRICS", str(tmp_path / "metrics.csv"))
    monkeypatch.delenv("MILLRACE_INPUT")
    cli.main(["job", "fares"])
    assert "fare_by_bin" in capsys.readouterr().out
    assert read_saved_csv(tmp_path / "avg_fare_by_hour_of_day") == [
        ["hour_of_day", "avg_fare"],
        ["23", "8.5"],
    ]


def test_query_saves_side_outputs_and_result(session_conf, tmp_path, capsys):
    cli.main(["query", "rating_half_year_counts"])
    assert "Early Year" in capsys.readouterr().out
    assert len(read_saved_csv(tmp_path / "rating_half_year_counts")) == 3
    assert (tmp_path / "queries" / "rating_half_year_counts" / "_SUCCESS").exists()


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.available_queries())
    assert all(line.endswith(".") for line in lines)
    assert all(
        query.__module__.endswith(".queries")
        for query in cli.available_queries().values()
    )


@pytest.mark.parametrize("view", CONSOLE_VIEWS)
def test_watch_stops_stream_after_configured_duration(
    spark, session_conf, monkeypatch, view
):
    monkeypatch.setenv("MILLRACE_RUN_SECONDS", "1")
    cli.main(["watch", view])
    assert spark.streams.active == []
