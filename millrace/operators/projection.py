"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame


def select_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and block predicate pushdown, so that downstream filters reuse the computed values.

    Spark pushes a filter below a projection by inlining the projected expressions, which can
    parse the same string several times. It cannot push a filter below a generator.
    """
    return df.select(*columns).selectExpr("inline(array(struct(*)))")
