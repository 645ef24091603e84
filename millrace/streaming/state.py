"""Stateful streaming operators that tolerate key skew."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, floor, sequence, unix_seconds

from millrace.operators.tasks import runs_in_tasks

# A time bucket in ``join_within_interval`` spans this many join windows, so most start rows fall in only one bucket.
_JOIN_WINDOWS_PER_BUCKET = 6


def deduplicate(
    df: DataFrame, keys: Sequence[str], watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Drop duplicate rows, identified by ``keys``, across batches and restarts.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a row that is resent repeatedly would
    overload one task. Rows are therefore deduplicated map-side first. ``watermark`` gives an event-time
    column from ``keys`` and the delay threshold after which a row is evicted from state.
    """
    pre_deduped_df = df.mapInArrow(_deduplicate_within_batches, df.schema)
    return (
        pre_deduped_df.withWatermark(*watermark) if watermark else pre_deduped_df
    ).dropDuplicates(list(keys))


@runs_in_tasks
def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def join_within_interval(
    starts_df: DataFrame,
    ends_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    window_seconds: int,
) -> DataFrame:
    """Join each start event to the end events with the same keys that occur 0 to ``window_seconds`` seconds later.

    The join key includes a time bucket, so a row is compared only with rows close in time rather than
    with its key's full history. With watermarks on both time columns, rows that can no longer match
    are evicted from state.
    """
    start, end = col(start_col), col(end_col)
    window_end = start + expr(f"INTERVAL {window_seconds} SECONDS")

    def to_time_bucket(timestamp: Column) -> Column:
        return floor(
            unix_seconds(timestamp)
            / (max(window_seconds, 1) * _JOIN_WINDOWS_PER_BUCKET)
        )

    return (
        starts_df.withColumn(
            "_period",
            explode(sequence(to_time_bucket(start), to_time_bucket(window_end))),
        )
        .join(ends_df.withColumn("_period", to_time_bucket(end)), [*keys, "_period"])
        .filter((end >= start) & (end <= window_end))
        .drop("_period")
    )
