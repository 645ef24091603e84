"""Compare Spark results with DuckDB reference queries over the same tables."""

import io
import math
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}

# Larger results are compared as Arrow tables, with no floating-point tolerance.
_MAX_ROWWISE_COMPARISON_SIZE = 1_000_000


def _create_relation(sql: str, data_dir: str):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source_path = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source_path}'")
    return connection.sql(sql)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir`` and return the rows."""
    return _create_relation(sql, data_dir).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as tuples, preserving row order and converting timestamps to naive UTC."""

    def normalize_timestamp(value):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize_timestamp, row)) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_shuffle_bytes(spark: SparkSession, query: Callable[[], DataFrame]) -> int:
    """Return the shuffle bytes written while building and running ``query``, including its materialized tables."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    query().write.format("noop").mode("overwrite").save()
    return get_total_shuffle_bytes() - bytes_before


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance because summation order can vary."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql``."""
    relation = _create_relation(sql, data_dir)
    spark_types = [
        _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in relation.types
    ]
    expected_dtypes = list(zip(relation.columns, spark_types))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    expected = relation.to_arrow_table()
    if len(expected) <= _MAX_ROWWISE_COMPARISON_SIZE:
        assert_same_rows(
            rows(df), [tuple(row.values()) for row in expected.to_pylist()]
        )
    else:
        sort_order = [(name, "ascending") for name in relation.columns]
        assert (
            df.toArrow()
            .cast(expected.schema)
            .sort_by(sort_order)
            .equals(expected.sort_by(sort_order))
        )
