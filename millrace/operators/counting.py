"""Count rows by high-cardinality groups that don't fit in a single task's memory."""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from millrace.operators.tasks import in_parts
from millrace.session import get_shuffle_partitions

ROWS_PER_TASK = 1_000_000


def partial_counts(
    df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Pre-aggregate identical rows of ``df`` into a partial ``count`` and repartition by ``key``.

    Map tasks aggregate about ``rows_per_task`` rows at a time, which bounds their memory use and keeps heavily
    duplicated rows from skewing the shuffle. The input is counted first to allocate one shuffle partition per
    ``rows_per_task`` rows. A later grouping that includes ``key`` sums the partial counts without another shuffle.
    """
    columns = df.columns

    def count_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_parts(batches, rows_per_task):
            counts = (
                pa.Table.from_batches(chunk)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*columns, "count_all"]).rename_columns(
                [*columns, "count"]
            ).to_batches()

    num_partitions = max(
        math.ceil(df.count() / rows_per_task), get_shuffle_partitions(df.sparkSession)
    )
    return df.mapInArrow(
        count_in_chunks, df.schema.toNullable().add("count", LongType())
    ).repartition(num_partitions, key)
