"""Test helpers for building small inputs and reading job outputs."""

import csv
import os
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.tables import LOG_LINES, Table

LOG_START = datetime(2025, 3, 31, 20)


def get_sample_dir(scale_factor: str) -> str:
    """Return the directory of sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and collect the results."""
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in input_df.select(column_fn(col("value"))).collect()]


def append_rows(data_dir: Path, table: Table, rows: Iterable[tuple]) -> str:
    """Append ``rows`` to a table as a new Parquet file and return the data directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it, so a running stream never sees a partial file.
    pq.write_table(_to_arrow_table(table.schema, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)
    return str(data_dir)


def read_table_rows(data_dir: str, table: Table) -> list[tuple]:
    """Read all rows of a Parquet table as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
    ]


def make_trip(
    trip_id, src, dst, fare=10.0, miles=2.0, seconds=600, start="01/02/2024 01:15:00 PM"
) -> tuple:
    """Build a taxi trip row with null census tracts and coordinates."""
    return (
        trip_id,
        start,
        seconds,
        miles,
        None,
        None,
        src,
        dst,
        fare,
        None,
        None,
        None,
        None,
    )


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``LOG_START``."""
    return LOG_START + timedelta(seconds=seconds)


def make_log_line(
    seconds: int,
    message: str = "pulse",
    level: str = "INFO",
    component: str = "store.DataNode",
) -> str:
    """Build a synthetic log line."""
    return f"{at(seconds):%y%m%d %H%M%S} 7 {level} {component}: {message}"


def append_log_lines(data_dir: Path, *lines: str) -> str:
    """Append a file of log lines with new IDs and return the data directory."""
    first_id = 10**6 * len(list(data_dir.glob(f"{LOG_LINES.name}.parquet/*")))
    return append_rows(
        data_dir,
        LOG_LINES,
        [(line_id, LOG_START, line) for line_id, line in enumerate(lines, first_id)],
    )


def read_saved_csv(output_dir: Path) -> list[list[str]]:
    """Read the header and rows of the single CSV file in ``output_dir``."""
    (path,) = output_dir.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))
