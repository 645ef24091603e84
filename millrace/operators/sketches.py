"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    spark_partition_id,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# Per-task sketches are first merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 100


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch for ``hll_sketch_estimate``."""
    return hll_sketch_agg(value, _DISTINCT_PRECISION)


def frequent_values(df: DataFrame, value: Column, share: float) -> DataFrame:
    """Return every ``value`` with a relative frequency of at least ``share``, and none below ``share / 2``.

    A frequent-items sketch that tracks m values has an error of at most 3/m of the row count. It is sized so
    that the error of each ``estimate`` is at most ``share / 4`` of the row count.
    """
    max_tracked = math.ceil(12 / share)
    k = math.ceil(2 / share)
    return (
        df.select(
            value.alias("value"), (spark_partition_id() % _MERGE_GROUPS).alias("part")
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        # Without a grouping key, an empty partition would produce an empty sketch, which Spark cannot serialise.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("n").alias("n"),
        )
        .select(
            "n",
            inline(expr(f"approx_top_k_estimate(sketch, {k})")).alias(
                "value", "estimate"
            ),
        )
        .filter(col("estimate") >= col("n") * share * 0.75)
        .drop("n")
    )
