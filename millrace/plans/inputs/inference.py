"""Infer the schema of each delivered CSV feed by scanning all of its lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    min_by,
    nvl,
    posexplode,
    size,
    when,
)

from millrace.functions.categories import label_at
from millrace.functions.delimited import field_text, split_fields
from millrace.functions.parsing import INTEGER, NUMBER
from millrace.operators.projection import select_once
from millrace.plans.inputs.deliveries import filter_data_lines

# Ordered from narrowest to widest, so a column's type is the maximum of its values' types.
TYPES = ("int", "bigint", "double", "string")
_INT, _BIGINT, _DOUBLE, _STRING = range(1, len(TYPES) + 1)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the narrowest compatible type and the null count for each column in each feed's first header.

    Lines whose field count differs from the header's are ignored. Lines are aggregated by field count
    before joining to the header, which avoids joining the raw lines.
    """
    join_keys = ["feed", "width", "position"]
    text = col("text")
    column_stats = (
        _explode_fields(filter_data_lines(lines))
        .groupBy(join_keys)
        .agg(
            F.max(_infer_narrowest_type(text)).alias("type"),
            count_if(text.isNull()).alias("nulls"),
        )
    )
    headers = (
        lines.filter("line_no = 1")
        .groupBy("feed")
        .agg(min_by("line", "file_id").alias("line"))
    )
    return (
        _explode_fields(headers)
        .join(column_stats, join_keys, "left")
        .select(
            "feed",
            "position",
            text.alias("column_name"),
            label_at(nvl("type", lit(_STRING)), TYPES).alias("data_type"),
            nvl("nulls", lit(0)).alias("null_count"),
        )
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    return (
        select_once(lines, "feed", split_fields(col("line")).alias("fields"))
        .withColumn("width", size("fields"))
        .select("feed", "width", posexplode("fields").alias("index", "field"))
        .select(
            "feed",
            "width",
            (col("index") + 1).alias("position"),
            field_text(col("field")).alias("text"),
        )
    )


def _infer_narrowest_type(text: Column) -> Column:
    integer_type = (
        when(text.try_cast("int").isNotNull(), _INT)
        .when(text.try_cast("bigint").isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        when(text.rlike(INTEGER), integer_type)
        .when(text.rlike(NUMBER), _DOUBLE)
        .when(text.isNotNull(), _STRING)
    )
