"""Run streaming queries until their input is exhausted or their time limit is reached.

A warning is logged for each batch that drops rows behind the watermark. Many consecutive warnings suggest that a
record with a far-future timestamp has advanced the watermark.
"""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.sources import files
from millrace.sources.workspace import is_local
from millrace.streaming.outputs import StreamOutput

_log = logging.getLogger(__name__)

_POLL_SECONDS = 0.1
_REPORT_SECONDS = 1.0

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


def run_available_now(*outputs: StreamOutput) -> None:
    """Process all data that has arrived since the last run, then stop."""
    with _manage_queries(outputs, live=False) as queries:
        monitor = _LateRowMonitor(outputs, queries)
        while not all(query.awaitTermination(_REPORT_SECONDS) for query in queries):
            monitor.report()
        monitor.report()


def run_and_read(output: StreamOutput) -> DataFrame:
    """Process all available data and return the output table."""
    run_available_now(output)
    return output.read()


def run_live(*outputs: StreamOutput, seconds: float | None = None) -> None:
    """Run the queries for ``seconds``, or indefinitely, and let in-flight batches finish before stopping.

    If one query fails, the others are stopped and its error is raised.
    """
    with _manage_queries(outputs, live=True) as queries:
        deadline = float("inf") if seconds is None else time.monotonic() + seconds
        monitor = _LateRowMonitor(outputs, queries)
        while time.monotonic() < deadline and all(query.isActive for query in queries):
            time.sleep(max(min(_REPORT_SECONDS, deadline - time.monotonic()), 0))
            monitor.report()
        for query in queries:
            _stop_after_batch(query)
        for query in queries:
            query.awaitTermination()
        monitor.report()


class _LateRowMonitor:
    """Polls query progress for rows dropped by the watermark, since Spark retains only recent progress updates."""

    def __init__(
        self, outputs: Sequence[StreamOutput], queries: Sequence[StreamingQuery]
    ):
        self._queries = {
            output.folder: query for output, query in zip(outputs, queries)
        }
        self._last_batch = dict.fromkeys(self._queries, -1)

    def report(self) -> None:
        """Log a warning for each batch that has dropped late rows since the last call."""
        for output_dir, query in self._queries.items():
            last_progress = query.lastProgress
            if (
                last_progress is None
                or last_progress.batchId <= self._last_batch[output_dir]
            ):
                continue
            for progress in query.recentProgress:
                if (
                    progress.numInputRows
                    and progress.batchId > self._last_batch[output_dir]
                ):
                    self._last_batch[output_dir] = progress.batchId
                    if num_dropped := sum(
                        operator.numRowsDroppedByWatermark
                        for operator in progress.stateOperators
                    ):
                        _log.warning(
                            "%s dropped %d late rows or totals in batch %d",
                            output_dir,
                            num_dropped,
                            progress.batchId,
                        )


def _stop_after_batch(query: StreamingQuery) -> None:
    """Stop the query once it is idle or has finished its current batch, even if that is its first batch."""

    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress["timestamp"]

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.isActive
        and get_last_progress_timestamp() == initial_timestamp
        and not query.status["message"].startswith("Waiting")
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


@contextmanager
def _manage_queries(
    outputs: Sequence[StreamOutput], live: bool
) -> Iterator[list[StreamingQuery]]:
    with ExitStack() as stack:
        queries = []
        for output in outputs:
            queries.append(_start_query(output, live))
            stack.callback(queries[-1].stop)
        yield queries


def _start_query(output: StreamOutput, live: bool) -> StreamingQuery:
    """Start the query. It copies the session config on startup, so the defaults are set only temporarily."""
    conf = output.spark.conf
    trigger = {"processingTime": output.refresh} if live else {"availableNow": True}
    with ExitStack() as stack:
        for key, value in _get_stream_defaults(output).items():
            if conf.get(key, None) is None:
                conf.set(key, value)
                stack.callback(conf.unset, key)
        return (
            output.writer.option("checkpointLocation", output.checkpoint)
            .trigger(**trigger)
            .start()
        )


def _get_stream_defaults(output: StreamOutput) -> dict[str, str]:
    """Return the default streaming config, which applies unless the session overrides it."""
    defaults = {
        # Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
        f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(output.spark):
        # Streaming queries don't coalesce small shuffle partitions, and each partition commits its own state.
        defaults["spark.sql.shuffle.partitions"] = str(
            output.spark.sparkContext.defaultParallelism
        )
    if files.get_scheme(output.spark, output.checkpoint) == "file":
        # On the local file system, the default checkpoint file manager spawns a process for every rename.
        defaults[f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass"] = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return defaults
