"""Sorting, running aggregates and exact medians that avoid processing a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    log1p,
    nvl,
    signum,
    spark_partition_id,
    unix_date,
)

from millrace.operators.joins import lookup_join
from millrace.operators.ranking import Order
from millrace.sources.workspace import materialize

# Resolution of ``value_bin_index``: each bin's width is about 0.1% of the magnitude of its values.
_BINS_PER_LOG_UNIT = 1024


def sort_by_date(df: DataFrame, date: Column) -> DataFrame:
    """Sort ``df`` by ``date``, nulls first.

    Ties are broken by source partition ID, so a skewed date is spread across tasks even if its rows are
    identical. The date and partition ID are packed into one integer key, which Spark can radix sort.
    """
    day = nvl(unix_date(date), lit(-(2**31))).cast("bigint")
    return (
        df.withColumn("_position", day * 2**31 + spark_partition_id())
        .orderBy("_position")
        .drop("_position")
    )


def with_prefix_sum(
    df: DataFrame,
    order_by: Order,
    chunk: Column,
    value: Column,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each ``keys`` group, ordered by ``chunk``, then ``order_by``.

    The first row gets 0. ``chunk`` must be non-null, and each chunk should be small enough for one task to sort.
    """
    zero = lit(0)
    return _before(
        df,
        keys,
        order_by,
        chunk,
        F.sum,
        lambda a, b: nvl(a, zero) + nvl(b, zero),
        value,
        output_col,
    )


def with_prefix_max(
    df: DataFrame,
    order_by: Order,
    chunk: Column,
    value: Column,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix maximum of ``value``, as in ``with_prefix_sum``. The first row gets null."""
    return _before(df, keys, order_by, chunk, F.max, greatest, value, output_col)


def _before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    chunk: Column,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Compute an exclusive prefix aggregate in parallel chunks. Only the chunk totals are sorted across a group."""
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    df = materialize(df).withColumn("_chunk", chunk)
    chunk_keys = [*keys, "_chunk"]
    chunk_prefixes = (
        df.groupBy(chunk_keys)
        .agg(agg_fn(value).alias("_total"))
        .select(
            *chunk_keys,
            agg_fn("_total")
            .over(preceding.partitionBy(*keys).orderBy("_chunk"))
            .alias("_carried")
        )
    )
    local_prefix = agg_fn(value).over(
        preceding.partitionBy(chunk_keys).orderBy(*order_by)
    )
    # A sort-merge join leaves the rows partitioned by chunk, so the window can reuse that partitioning.
    joined = df.join(chunk_prefixes.hint("merge"), chunk_keys)
    return joined.withColumn(
        output_col, combine_fn(col("_carried"), local_prefix)
    ).drop("_chunk", "_carried")


def value_bin_index(value: Column) -> Column:
    """Return the log-scale bin index of ``value``. The index is monotonically non-decreasing in ``value``."""
    return floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)


def with_rank(df: DataFrame, score: Column, output_col: str) -> DataFrame:
    """Add each row's rank by a non-null numeric ``score``: 1 plus the number of rows with a higher score."""
    scored = df.withColumn("_score", score)
    counts = scored.groupBy("_score").agg(count("*").alias("_rows"))
    offsets = with_prefix_sum(
        counts,
        [desc("_score")],
        -value_bin_index(col("_score")),
        col("_rows"),
        output_col,
    )
    return lookup_join(
        scored,
        offsets.select("_score", (col(output_col) + 1).alias(output_col)),
        ["_score"],
    ).drop("_score")


def exact_medians(
    df: DataFrame, keys: Sequence[str], column: str, min_rows: int = 1
) -> DataFrame:
    """Compute the ``median`` of a numeric column per group with at least ``min_rows`` rows. Inputs must be non-null.

    A histogram with a bounded number of bins per group locates the middle values. Only the
    distinct values in those one or two narrow bins are then sorted.
    """
    value, n = col(column), col("n")
    counts = materialize(
        df.groupBy(*keys, column).agg(
            count("*").alias("n"), value_bin_index(value).alias("range")
        )
    )

    group_window = Window.partitionBy(*keys)
    group_size = col("size")
    preceding_count = col("before")
    contains_median = (preceding_count * 2 <= group_size) & (
        (preceding_count + n) * 2 >= group_size
    )
    median_bins = (
        counts.groupBy(*keys, "range")
        .agg(F.sum(n).alias("n"))
        .withColumns(
            {
                "size": F.sum(n).over(group_window),
                "before": F.sum(n).over(group_window.orderBy("range")) - n,
            }
        )
        .filter((group_size >= min_rows) & contains_median)
        .drop("n")
    )
    bin_window = Window.partitionBy(*keys, "range").orderBy(column)
    return (
        counts.join(median_bins, [*keys, "range"])
        .withColumn("before", preceding_count + F.sum(n).over(bin_window) - n)
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value).alias("median"))
    )
