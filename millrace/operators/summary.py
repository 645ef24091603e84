"""Combine a job's reports into one long-format summary table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from millrace.operators.ranking import top_k_per_group


def build_section(
    report_name: str, df: DataFrame, label: Column | str, **value_cols: str
) -> DataFrame:
    """Build a summary section with the report name, a string ``label``, and ``value_cols`` aliased to their keys."""
    label = col(label) if isinstance(label, str) else label
    aliased_cols = [col(column).alias(name) for name, column in value_cols.items()]
    return df.select(
        lit(report_name).alias("report"),
        label.cast("string").alias("label"),
        *aliased_cols
    )


def union_sections(*sections: DataFrame) -> DataFrame:
    """Union the sections by column name, filling missing columns with null."""
    return reduce(
        lambda acc, section: acc.unionByName(section, allowMissingColumns=True),
        sections,
    )


def print_preview(summary: DataFrame, num_rows: int) -> None:
    """Print the ``num_rows`` rows with the largest values for each report in ``summary``."""
    label_cols = [
        name for name, dtype in summary.drop("report").dtypes if dtype == "string"
    ]
    order_by = [
        desc(name) for name in reversed(summary.drop("report", *label_cols).columns)
    ]
    preview = (
        top_k_per_group(summary, ["report"], [*order_by, *label_cols], num_rows)
        .orderBy("report", "place")
        .drop("place")
    )
    preview.show(preview.count(), truncate=False)
