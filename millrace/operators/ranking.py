"""Top-k ranking, percentages of a total, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in ``place``. Each task keeps only its local top ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``place``.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the greatest row by ``columns`` in that order, with nulls lowest.

    Unlike ``dropDuplicates``, the result is deterministic across runs and task retries.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("row"))
        .select(*keys, "row.*")
    )


def percentage(count_col: str, *keys: str) -> Column:
    """Return ``count_col`` as a percentage of its sum within ``keys``. Intended for reports with few rows per group."""
    return col(count_col) * 100.0 / F.sum(count_col).over(Window.partitionBy(*keys))


def with_global_aggregate(
    df: DataFrame, output_col: str, agg_expr: Column
) -> DataFrame:
    """Add a global aggregate to every row without shuffling the rows into a single partition."""
    return df.withColumn(output_col, df.agg(agg_expr).scalar())
