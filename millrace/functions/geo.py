"""Snap coordinates to a 0.1-degree grid for aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, when

from millrace.functions.parsing import number

STEPS_PER_DEGREE = 10

# Numbers that are safe to cast to decimal: a longer exponent would take unbounded time to rescale.
_BOUNDED_EXPONENT_NUMBER = r"\A *[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d{1,3})? *\z"


def grid_coordinate(text: Column) -> Column:
    """Round a coordinate to one decimal place (half away from zero, never -0.0); null if unparseable.

    Casting to decimal avoids floating-point error: as a double, '-87.64999999999999999' would become
    -87.65 and round to the wrong cell. Only values that can't be cast to decimal fall back to double.
    """
    exact = when(
        text.rlike(_BOUNDED_EXPONENT_NUMBER),
        text.try_cast("decimal(38, 1)").cast("double"),
    )
    return coalesce(exact, F.round(number(text), 1))


def location_label(longitude: Column, latitude: Column) -> Column:
    """A cell written like ``(-91.3, 36.0)``; null if either coordinate is."""
    has_coordinates = longitude.isNotNull() & latitude.isNotNull()
    return when(has_coordinates, format_string("(%.1f, %.1f)", longitude, latitude))


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    """Check whether longitude and latitude are both within their valid ranges."""
    return (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
