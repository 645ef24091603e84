"""Helpers for creating and configuring a Spark session and running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from millrace.sources import files

T = TypeVar("T")

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 128 * 2**20
# Above this limit, the overhead of tracking shuffle blocks outweighs the cost of spilling.
_MAX_SHUFFLE_PARTITIONS = 50_000

_DEFAULTS = {
    # Jobs run unattended, so the Spark UI is disabled by default.
    "spark.ui.enabled": "false",
    # The session time zone only affects how timestamps are displayed, not the results.
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse the codegen cache across graph iterations, successive reports and streaming queries.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of a column expression is slower than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``conf`` overriding the defaults. The launcher sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``conf`` to the session, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Set the shuffle partition count based on the input size in ``data_dir``, unless already configured."""
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        num_partitions = min(
            files.size_in_bytes(spark, data_dir) // _INPUT_BYTES_PER_PARTITION,
            _MAX_SHUFFLE_PARTITIONS,
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently to improve executor utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
