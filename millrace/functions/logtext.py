"""Extract fields from a storage log line: ``yyMMdd HHmmss thread LEVEL component: message``.

Each field uses the first match of its regex. String fields are empty if there is no match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring,
    substring_index,
    timestamp_seconds,
    when,
)

from millrace.functions import clock

# Regexes for the log format; capture groups hold the field values.
DATE_AND_TIME = r"^(\d{6})\s(\d{6})"
LEVEL = r"\d+\s+\d+\s+\d+\s+(\w+)"
COMPONENT = r"\s([\w.$]+):"
BLOCK = r"(blk_-?\d+)"
SOURCE = r"(/[\d.]+:\d+)"
SIZE = r"size\s+(\d+)"
ACTION = r"\s[\w.$]+:\s+(\w+)"
HOST = r"\d+\.\d+\.\d+\.\d+"
TRANSFER = r"opening blk_-?\d+ from /([\d.]+):\d+ to /([\d.]+):\d+"

# Markers for the start and end of a block transfer, and the log levels that indicate a problem.
OPENING = " opening blk_"
SEALED = " sealed blk_"
PROBLEM_LEVELS = ("WARN", "ERROR", "FATAL")

REPLICATION_FACTOR = 3


def event_seconds(line: Column) -> Column:
    """Parse the line's leading timestamp to epoch seconds (UTC, 2000-2099); null if missing or invalid."""
    date_and_time = concat(substring(line, 1, 6), substring(line, 8, 6))
    return when(
        line.rlike(DATE_AND_TIME),
        clock.parse_utc_seconds(date_and_time, "yyMMddHHmmss"),
    )


def event_time(line: Column) -> Column:
    """Return ``event_seconds`` as a timestamp."""
    return timestamp_seconds(event_seconds(line))


def log_level(line: Column) -> Column:
    """Extract the log level, which follows the date, time and thread ID."""
    # The lookbehind avoids redundant retries from every digit of a long number, which would take quadratic time.
    return regexp_extract(line, rf"(?<!\d){LEVEL}", 1)


def component(line: Column) -> Column:
    """Extract the name of the component that logged the line."""
    return regexp_extract(line, COMPONENT, 1)


def block_id(line: Column) -> Column:
    """Extract the first block ID, such as ``blk_-123``."""
    return regexp_extract(line, BLOCK, 1)


def source(line: Column) -> Column:
    """Extract the first address, including its leading slash and port."""
    return regexp_extract(line, SOURCE, 1)


def hostname(line: Column) -> Column:
    """Extract the first address without its leading slash and port."""
    return substring_index(substr(source(line), lit(2)), ":", 1)


def extract_hosts(line: Column) -> Column:
    """Extract all distinct hosts in the line, whether or not they appear with a slash and port."""
    return array_distinct(regexp_extract_all(line, lit(rf"(?<!\d){HOST}"), 0))


def extract_block_ids(line: Column) -> Column:
    """Extract all distinct block IDs in the line."""
    return array_distinct(regexp_extract_all(line, lit(BLOCK)))


def action(line: Column) -> Column:
    """Extract the first word of the message, such as ``sealed``."""
    return regexp_extract(line, ACTION, 1)


def block_size(line: Column) -> Column:
    """Extract the first size in bytes; null if it is missing or overflows a bigint."""
    # Most lines have no size, and a failed cast is far more expensive than this check.
    return when(line.contains("size"), regexp_extract(line, SIZE, 1).try_cast("bigint"))


def extract_transfer_hosts(line: Column) -> tuple[Column, Column]:
    """Extract the source and destination hosts from a line that starts a block transfer."""
    return regexp_extract(line, TRANSFER, 1), regexp_extract(line, TRANSFER, 2)
