"""Parse numbers from strings. Invalid input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, when
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType

# Spark's casts also accept 'NaN', '1d', hexadecimal and control characters, so validate with a regex first.
INTEGER = r"\A *[+-]?\d+ *\z"
NUMBER = r"\A *[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer that fits ``data_type``, ignoring surrounding spaces."""
    return when(text.rlike(INTEGER), text.try_cast(data_type))


def number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double, ignoring surrounding spaces."""
    return when(text.rlike(NUMBER), text.try_cast("double"))


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null on failure."""
    if isinstance(data_type, (IntegerType, LongType)):
        return parse_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return number(text)
    return text.try_cast(data_type)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it and comparisons don't rank it highest."""
    return nanvl(value, lit(None))
