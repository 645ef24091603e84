"""String and array column expressions built from native Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    btrim,
    concat,
    element_at,
    flatten,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

# Characters that are rare in prose but common in markup and spam.
SYMBOLS = "#*$%&|<>"

_SUM_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Pure ASCII text takes a much faster path."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def stripped(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace from ``text``."""
    return btrim(text, lit(string.whitespace))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def split_lines(text: Column) -> Column:
    """Split ``text`` on line feeds. An empty string yields one empty line."""
    return split(text, "\n")


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the zero-based ``positions``. If ``positions`` is null, return ``text`` unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: get(lines, position)), "\n"
        )

    return when(positions.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )


def line_hash(line: Column) -> Column:
    """Return a 128-bit hash of ``line``, wide enough to avoid accidental collisions in any corpus."""
    return unhex(md5(line))


def sums_before(values: Column) -> Column:
    """Return the exclusive prefix sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in blocks to stay fast on long arrays.
    """
    zero = lit(0).cast("bigint")

    def exclusive_scan(numbers: Column, initial: Column) -> Column:
        sums = aggregate(
            numbers,
            array(initial),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )
        return F.slice(sums, 1, size(numbers))

    def split_into_blocks(numbers: Column) -> Column:
        starts = sequence(lit(1), size(numbers), lit(_SUM_BLOCK))
        return transform(starts, lambda start: F.slice(numbers, start, _SUM_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        return flatten(
            zip_with(blocks, exclusive_scan(block_sums, zero), exclusive_scan)
        )

    return let(let(values, split_into_blocks), scan_blocks)
