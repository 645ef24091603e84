"""Joins that handle skewed keys.

A lookup table is broadcast if its measured size is small enough. Otherwise hot keys are salted: their rows
are spread across salt buckets, and the matching lookup row is replicated to each bucket.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from millrace.operators.ranking import with_global_aggregate
from millrace.session import get_shuffle_partitions
from millrace.sources.workspace import materialize_with_metrics

# Session config key and default for the broadcast threshold, in bytes of in-memory size.
BROADCAST_LIMIT = "spark.millrace.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Hash table overhead per row in bytes, excluding the values.
_ROW_OVERHEAD = 32

# Target number of salt buckets per task. Smaller buckets balance more evenly across tasks.
_SLICES_PER_TASK = 4

# Keys with at most this many rows are not worth salting.
_MIN_SLICE_ROWS = 100


def fits_in_memory(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether a hash table of ``size_bytes`` is within the session's broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_BYTES))
    )


@dataclass(frozen=True)
class HotKeys:
    """Values of the join ``keys`` with too many rows for one task, and their salt bucket counts (``_slices``).

    A hot key exceeds a fixed fraction of the rows, so there are only a few per shuffle partition and
    they can always be broadcast.
    """

    keys: list[str]
    slices: DataFrame | None = None

    @classmethod
    @lru_cache(maxsize=8)
    def of(cls, rows: DataFrame, *keys: str, min_rows: int = 1) -> "HotKeys":
        """Detect hot keys from row counts. The result is cached for algorithms that join ``rows`` repeatedly.

        A key with ``min_rows`` rows or fewer is never hot.
        """
        counts = with_global_aggregate(
            rows.groupBy(*keys).agg(count("*").alias("_rows")), "_total", F.sum("_rows")
        )
        bucket_size = col("_total") / (
            get_shuffle_partitions(rows.sparkSession) * _SLICES_PER_TASK
        )
        num_buckets = ceil(col("_rows") / greatest(bucket_size, lit(min_rows))).alias(
            "_slices"
        )
        hot_keys, metrics = materialize_with_metrics(
            counts.select(*keys, num_buckets).filter("_slices > 1"), count=count("*")
        )
        return cls(list(keys), hot_keys if metrics["count"] else None)

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        salt: Sequence[Column | str],
        how: str = "inner",
        strategy: str = "merge",
    ) -> DataFrame:
        """Shuffle-join ``rows`` to ``lookup_df`` (one row per key), bucketing hot-key rows by a hash of ``salt``."""
        if self.slices is None:
            return rows.join(lookup_df.hint(strategy), self.keys, how)
        num_buckets = nvl("_slices", lit(1))
        salted = self._sliced(rows, pmod(xxhash64(*salt), num_buckets))
        replicated = self._sliced(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
        return salted.join(replicated.hint(strategy), [*self.keys, "_slice"], how).drop(
            "_slice"
        )

    def _sliced(self, rows: DataFrame, bucket_id: Column) -> DataFrame:
        with_bucket_counts = rows.join(broadcast(self.slices), self.keys, "left")
        return with_bucket_counts.withColumn("_slice", bucket_id).drop("_slices")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup ``table`` with at most one row per key. Its measured size determines the join strategy."""

    table: DataFrame
    measured: Mapping[str, Any]
    only: Column | None = None

    @classmethod
    def of(
        cls, df: DataFrame, only: Column | None = None, **metrics: Column
    ) -> "Lookup":
        """Materialize ``df`` and collect its ``rows`` and ``bytes`` metrics, plus any additional ``metrics``.

        If the filter ``only`` is given, all rows are materialized, but only matching rows are counted and joined.
        """
        row_bytes = (
            _estimate_row_bytes(df)
            if only is None
            else when(only, _estimate_row_bytes(df))
        )
        size_metrics = {
            "rows": count(row_bytes),
            "bytes": nvl(F.sum(row_bytes), lit(0)),
        }
        return cls(*materialize_with_metrics(df, **size_metrics, **metrics), only)

    def named(self, *columns: str) -> "Lookup":
        """Return this lookup with its columns renamed."""
        return Lookup(self._joined_rows().toDF(*columns), self.measured)

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup table on ``keys``. Supports inner joins and the left join types."""
        if fits_in_memory(rows.sparkSession, self.measured["bytes"]):
            return rows.join(broadcast(self._joined_rows()), list(keys), how)
        # Include the partition ID in the salt so that duplicate rows are also spread across buckets.
        return HotKeys.of(rows, *keys).join(
            rows, self._joined_rows(), [spark_partition_id(), *rows.columns], how
        )

    def _joined_rows(self) -> DataFrame:
        return self.table if self.only is None else self.table.filter(self.only)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single-use lookup table with at most one row per key."""
    return Lookup.of(lookup_df).join_to(rows, keys, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table that scales with the input, without materializing the table first.

    ``lookup_df`` must have at most one row per key. Hot keys are salted using the ``salt`` column of ``rows``.
    """
    return HotKeys.of(rows, *keys, min_rows=_MIN_SLICE_ROWS).join(
        rows, lookup_df, [salt], how
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size: overhead, eight bytes per column, and the text length of each string, array or struct."""
    lengths = (
        nvl(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    )
    return sum(lengths, lit(_ROW_OVERHEAD + 8 * len(df.columns)))
