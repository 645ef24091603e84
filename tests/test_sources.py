"""Tests for table readers, report writers, workspace directories and keyed table upserts."""

import gzip
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millrace.session import configured
from millrace.sources import workspace
from millrace.sources.csv_files import ReportFile, read_csv, save_csv
from millrace.sources.delivered_files import read_delivered_lines
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.socket_lines import read_socket_lines
from millrace.sources.tables import CSV_LINES, RATINGS, TWEETS
from millrace.streaming.outputs import build_append_output
from millrace.streaming.runner import run_and_read
from tests.building import create_df, read_saved_csv
from tests.comparing import assert_same_rows, rows

TOTALS_SCHEMA = StructType().add("key", "string").add("n", "long")


def test_csv_uses_declared_schema_in_batch_and_streaming_reads(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "extra,movieId,userId,rating,timestamp\nx,2,1, 3.5 ,4\ny,6,5,four,\n"
    )
    expected = [(1, 2, 3.5, 4), (5, 6, None, None)]
    assert RATINGS.read(spark, str(tmp_path)).schema == RATINGS.schema
    assert rows(RATINGS.read(spark, str(tmp_path))) == expected
    assert (
        rows(
            run_and_read(
                build_append_output(
                    RATINGS.stream(spark, str(tmp_path)), str(tmp_path / "out")
                )
            )
        )
        == expected
    )


def test_csv_columns_are_strings_unless_types_are_inferred(spark, tmp_path):
    (tmp_path / "any.csv").write_text("Trip Miles,id\n1.5,7\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("Trip Miles", "string"),
        ("id", "string"),
    ]
    assert read_csv(spark, str(tmp_path), infer_types=True).dtypes == [
        ("Trip Miles", "double"),
        ("id", "int"),
    ]


def test_csv_files_with_mismatched_column_order_are_rejected(spark, tmp_path):
    (tmp_path / "ratings.csv").mkdir()
    (tmp_path / "ratings.csv/a.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,3,4\n"
    )
    (tmp_path / "ratings.csv/b.csv").write_text(
        "movieId,userId,rating,timestamp\n2,1,3,4\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        RATINGS.read(spark, str(tmp_path)).select("user_id").collect()


def test_error_message_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="tweets.parquet nor tweets.csv"):
        TWEETS.read(spark, str(tmp_path))
    (tmp_path / "tweets.csv").write_text("longitude,latitude,timezone\n")
    with pytest.raises(ValueError, match="no column 'timestamp'"):
        TWEETS.read(spark, str(tmp_path))


def test_delivered_file_line_numbers_are_consecutive_across_splits(spark, tmp_path):
    trip_lines = ["" if n % 7 == 0 else f"line {n}" for n in range(3000)]
    movie_lines = ["header", '1,"é"']
    for feed in ("trips", "movies"):
        (tmp_path / "deliveries" / feed).mkdir(parents=True)
    assert rows(read_delivered_lines(spark, str(tmp_path))) == []

    (tmp_path / "deliveries/trips/12.csv").write_text("\n".join(trip_lines))
    (tmp_path / "deliveries/movies/3.csv.gz").write_bytes(
        gzip.compress("\r\n".join(movie_lines).encode())
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        result = read_delivered_lines(spark, str(tmp_path))
    assert result.dtypes == create_df(spark, CSV_LINES.schema, []).dtypes
    delivered = {(12, "trips"): trip_lines, (3, "movies"): movie_lines}
    assert_same_rows(
        rows(result),
        [
            (*file, *line)
            for file in delivered
            for line in enumerate(delivered[file], 1)
        ],
    )


def test_delivered_file_without_id_raises_error(spark, tmp_path):
    (tmp_path / "deliveries/trips").mkdir(parents=True)
    (tmp_path / "deliveries/trips/latest.csv").write_text("header")
    with pytest.raises(SparkRuntimeException, match="latest.csv is not named"):
        read_delivered_lines(spark, str(tmp_path))


def test_socket_source_does_not_connect_before_stream_starts(spark):
    lines = read_socket_lines(spark, "logs.invalid", 9)
    assert lines.isStreaming
    assert lines.dtypes == [("received_at", "timestamp_ntz"), ("line", "string")]


def test_save_csv_preserves_commas_quotes_and_whitespace(spark, tmp_path):
    edge_cases = [(' a, "b" \\ ', 1), ("映画", None), (None, 2**62), ("#3", 3)]
    assert_same_rows(
        rows(
            save_csv(
                create_df(spark, TOTALS_SCHEMA, edge_cases), str(tmp_path / "saved")
            )
        ),
        edge_cases,
    )


def test_report_writes_single_sorted_file_and_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    report = ReportFile("totals", largest_first="n", ascending=("key",))
    report.save(
        create_df(spark, TOTALS_SCHEMA, [("c", 1), ("b", 2), ("a", 1)]), str(tmp_path)
    )
    assert read_saved_csv(tmp_path / "totals") == [
        ["key", "n"],
        ["b", "2"],
        ["a", "1"],
        ["c", "1"],
    ]
    report.save(create_df(spark, TOTALS_SCHEMA, []), str(tmp_path))
    assert read_saved_csv(tmp_path / "totals") == [["key", "n"]]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_materialized_dataframe_reads_only_from_checkpoint_dir(spark):
    materialized, metrics = workspace.materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert (metrics, materialized.count()) == ({"total": 10}, 5)
    assert {
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    } == {True}


def test_only_temporary_tables_can_be_released(spark, tmp_path):
    temp = workspace.materialize(spark.range(1))
    saved = workspace.save_table(spark.range(1), str(tmp_path / "saved"))
    temp_dir = Path(temp.inputFiles()[0].removeprefix("file://")).parent
    assert temp_dir.exists()
    workspace.release(temp)
    with pytest.raises(KeyError):
        workspace.release(saved)
    assert not temp_dir.exists() and saved.count() == 1


def test_checkpoint_dir_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(spark)


def create_keyed_table(spark, table_dir: Path, **options) -> KeyedTable:
    return KeyedTable(spark, str(table_dir), TOTALS_SCHEMA, ["key"], **options)


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table, expected = create_keyed_table(spark, tmp_path, max_folders=2), {}
    assert not table.exists() and rows(table.read()) == []
    large = {f"key {n}": n for n in range(1, 3000)}
    batches = [
        {"a": 1, "b": 0},
        {None: 1},
        large,
        {"a": 0, None: 2},
        {},
        {"b": 3},
        {"b": 0, "key 1": 0},
        {"a": 5},
    ]
    for version, batch in enumerate(batches):
        table.upsert(
            create_df(spark, TOTALS_SCHEMA, batch.items()), version, keep=col("n") > 0
        )
        expected |= batch
        assert_same_rows(
            rows(table.read()), [(key, n) for key, n in expected.items() if n]
        )
    assert len(list(tmp_path.iterdir())) <= 4


def test_uncommitted_write_is_ignored_and_retry_is_idempotent(spark, tmp_path):
    create_keyed_table(spark, tmp_path).upsert(
        create_df(spark, TOTALS_SCHEMA, [("a", 1)]), 0
    )
    create_keyed_table(spark, tmp_path).upsert(
        create_df(spark, TOTALS_SCHEMA, [("a", 2)]), 1
    )
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert rows(create_keyed_table(spark, tmp_path).read()) == [("a", 1)]
    for _ in range(2):
        create_keyed_table(spark, tmp_path).upsert(
            create_df(spark, TOTALS_SCHEMA, [("a", 2)]), 1
        )
    assert rows(create_keyed_table(spark, tmp_path).read()) == [("a", 2)]


def test_keyed_table_deletes_only_directories_written_by_same_instance(spark, tmp_path):
    create_keyed_table(spark, tmp_path).replace(
        create_df(spark, TOTALS_SCHEMA, [("a", 0)])
    )
    (previous_run_dir,) = tmp_path.iterdir()
    table = create_keyed_table(spark, tmp_path)
    for version in range(1, 5):
        table.replace(create_df(spark, TOTALS_SCHEMA, [("b", version)]), version)
    assert rows(table.read()) == [("b", 4)]
    assert previous_run_dir.exists() and len(list(tmp_path.iterdir())) == 3


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_writing_stale_version_raises_error(spark, tmp_path, write):
    write(
        create_keyed_table(spark, tmp_path),
        create_df(spark, TOTALS_SCHEMA, [("a", 1)]),
        5,
    )
    with pytest.raises(ValueError, match="checkpoint"):
        write(
            create_keyed_table(spark, tmp_path),
            create_df(spark, TOTALS_SCHEMA, [("a", 2)]),
            0,
        )
