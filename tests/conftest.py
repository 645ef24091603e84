"""Shared fixtures for the Spark session and test data directories."""

import pyarrow.parquet as pq
import pytest

from millrace.operators.joins import BROADCAST_LIMIT
from millrace.session import build_session, configured
from tests.building import append_rows, get_sample_dir
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving time to verify that no result depends on it.
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.ui.showConsoleProgress": "false",
        # Update the shuffle metrics after every task.
        "spark.ui.liveUpdate.period": "0",
        "spark.log.level": "ERROR",
    }
    with build_session("millrace tests", conf) as session:
        yield session


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every join uses its large-table strategy."""
    with configured(
        spark, {BROADCAST_LIMIT: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    """Create a data directory with two files per table: sample data and edge-case rows."""
    base_dir = tmp_path_factory.mktemp("sample")
    for table, rows in EDGE_CASE_ROWS.items():
        append_rows(base_dir, table, rows)
        sample_table = pq.read_table(f"{get_sample_dir('sf0.01')}/{table.name}.parquet")
        pq.write_table(
            sample_table, base_dir / f"{table.name}.parquet" / "sample.parquet"
        )
    return str(base_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("empty")
    for table in EDGE_CASE_ROWS:
        append_rows(base_dir, table, [])
    return str(base_dir)


@pytest.fixture(params=["sample", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
