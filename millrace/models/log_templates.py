"""Discover message templates in a log without predefined patterns.

Lines are first reduced to patterns by masking their numbers, which is the only full scan. High-cardinality
word positions in those patterns are then masked too. A template that may be a truncated form of another
references that template but keeps its own row, since it could also be a rare, complete message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    left,
    lit,
    posexplode,
    regexp_replace,
    rtrim,
    size,
    split,
    startswith,
    struct,
    transform,
    trim,
    when,
)

from millrace.functions import logtext
from millrace.operators.joins import lookup_join
from millrace.sources.workspace import materialize, materialize_with_metrics

WILDCARD = "<*>"

# A word is treated as a value from its first digit onward: a number, address, hexadecimal id or timestamp.
_VALUE = r"-?\d(?:[\w.:-]*\w)?"
_LEADING_VALUES = r"^(?:<\*>(?: |$))++"
_REPEATED_WORD = r"(?<![^ ])([^ ]*<\*>)(?: \1(?![^ ]))++"

# Patterns are compared only if they have the same word count, log level, component and first word.
_FIXED_WORDS = 3

# A template is likely truncated if it is a prefix of a common template at least this many times as frequent.
_TRUNCATION_RATIO = 10


def discover_templates(
    lines: DataFrame, max_variants: int = 20, rare_threshold: float = 0.001
) -> DataFrame:
    """Return one row per message ``template``, most frequent first. Each line counts towards exactly one template.

    A position with more than ``max_variants`` distinct words is treated as a variable. ``is_rare`` flags templates
    whose fraction of all lines is below ``rare_threshold``, ``first_seen`` helps identify new messages, and
    ``example_line_id`` references a sample line. ``likely_whole`` is a much more frequent template that has this one
    as a prefix, if any.
    """
    line = col("line")
    event_time = col("event_time")
    patterns, metrics = materialize_with_metrics(
        lines.withColumn("event_time", logtext.event_time(line))
        .groupBy(regexp_replace(line, _VALUE, WILDCARD).alias("template"))
        .agg(
            count("*").alias("line_count"),
            F.min(event_time).alias("first_seen"),
            F.max(event_time).alias("last_seen"),
            F.min("line_id").alias("example_line_id"),
        ),
        lines=F.sum("line_count"),
    )
    fraction = col("line_count") / (metrics["lines"] or 1)
    templates = materialize(
        _aggregate_by_template(_mask_variable_words(patterns, max_variants))
    )
    return (
        _match_truncated_templates(
            templates, templates.filter(fraction >= rare_threshold)
        )
        .withColumns(
            {"percentage": fraction * 100, "is_rare": fraction < rare_threshold}
        )
        .orderBy(desc("line_count"), "template")
    )


def _normalise_template(pattern: Column) -> Column:
    """Normalise whitespace, strip the leading date, time and thread, and collapse repeated wildcards."""
    trimmed = trim(regexp_replace(pattern, r"\s+", " "))
    return regexp_replace(
        regexp_replace(trimmed, _LEADING_VALUES, ""), _REPEATED_WORD, "$1"
    )


def _aggregate_by_template(patterns: DataFrame) -> DataFrame:
    return patterns.groupBy("template").agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example_line_id").alias("example_line_id"),
    )


def _mask_variable_words(patterns: DataFrame, max_variants: int) -> DataFrame:
    family = concat_ws(" ", size("words"), F.slice("words", 1, _FIXED_WORDS))
    patterns = patterns.withColumn(
        "words", split(_normalise_template(col("template")), " ")
    ).withColumn("family", family)
    variable_positions = (
        patterns.select("family", posexplode("words").alias("position", "word"))
        .groupBy("family", "position")
        .agg(count_distinct("word").alias("variants"))
        .filter(col("variants") > max_variants)
        .groupBy("family")
        .agg(collect_list("position").alias("variable"))
    )
    masked = transform(
        "words",
        lambda word, position: when(
            array_contains("variable", position), WILDCARD
        ).otherwise(word),
    )
    return lookup_join(patterns, variable_positions, ["family"], "left").withColumn(
        "template", array_join(masked, " ")
    )


def _match_truncated_templates(
    templates: DataFrame, common_templates: DataFrame
) -> DataFrame:
    """Match each likely truncated template to the most frequent common template that starts with it.

    Common templates must cover a minimum fraction of the lines, which bounds the size of the broadcast.
    """
    # Truncation can leave a value's sign or separator at the end.
    prefix = rtrim("template", lit("-.:"))
    candidates = common_templates.select(
        col("template").alias("whole"), col("line_count").alias("whole_count")
    )
    is_truncated = (
        (left(prefix, lit(1)) == left("whole", lit(1)))
        & startswith("whole", prefix)
        & (col("whole_count") >= col("line_count") * _TRUNCATION_RATIO)
    )
    return (
        templates.join(broadcast(candidates), is_truncated, "left")
        .groupBy(templates.columns)
        .agg(F.max(struct("whole_count", "whole"))["whole"].alias("likely_whole"))
    )
