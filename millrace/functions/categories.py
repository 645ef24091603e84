"""Map values to labelled categories and fixed-width bins."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, lit, try_element_at, when

from millrace.functions.parsing import nan_to_null

PERIODS = ("Morning", "Afternoon", "Evening", "Night")
RATING_BANDS = ("Low", "Medium", "High", "Unknown")
HALF_YEARS = ("Early Year", "Late Year")

FREQUENT_RATER_THRESHOLD = 50


def label_at(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a 1-based index, or null if the index is null."""
    return try_element_at(lit(list(labels)), index)


def argmax_label(counts: Column, labels: Sequence[str]) -> Column:
    """Return the label of the highest count in an array. Ties go to the first; all zeros return null."""
    max_count = array_max(counts)
    return when(
        max_count > 0, label_at(array_position(counts, max_count).cast("int"), labels)
    )


def period_index(hour: Column) -> Column:
    """Map an hour of the day to its 1-based index in ``PERIODS``. Null or invalid hours map to Night."""
    return (
        when(hour.between(5, 11), 1)
        .when(hour.between(12, 16), 2)
        .when(hour.between(17, 21), 3)
        .otherwise(4)
    )


def rating_band(rating: Column) -> Column:
    """Classify a rating as Low (0.5-2.5), Medium (3-4.5), High (above 4.5) or Unknown (anything else)."""
    low, medium, high, unknown = RATING_BANDS
    clean_rating = nan_to_null(rating)
    return (
        when(clean_rating > 4.5, high)
        .when(clean_rating >= 3.0, medium)
        .when(clean_rating.between(0.5, 2.5), low)
        .otherwise(unknown)
    )


def half_year(month: Column) -> Column:
    """Return Early Year for January to June, and Late Year for any other month or null."""
    early, late = HALF_YEARS
    return when(month <= 6, early).otherwise(late)


def rater_class(
    rating_count: Column, frequent_above: int = FREQUENT_RATER_THRESHOLD
) -> Column:
    """Classify a user as a frequent or infrequent rater based on ``rating_count``."""
    return when(rating_count > frequent_above, "Frequent Rater").otherwise(
        "Infrequent Rater"
    )


def bin_start(value: Column, width: int, stop: int) -> Column:
    """Return the lower edge of the left-closed bin containing ``value``, or null outside 0 <= value < ``stop``."""
    return when((value >= 0) & (value < stop), (value - value % width).cast("int"))
