"""Parse individual CSV lines into fields.

``from_csv`` silently pads short lines and accepts unclosed quotes. Delivery validation has to detect
exactly those errors, so lines are split here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Matches a quoted field (inner quotes escaped by doubling) or an unquoted one. Possessive quantifiers
# keep matching linear on long lines.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_WELL_FORMED_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into an array of raw fields, preserving quotes; null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), fields
    )


def field_text(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner quotes; null if the field is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
