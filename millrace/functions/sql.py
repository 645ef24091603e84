"""DuckDB SQL for reading values from text, shared by the statements that the queries are tested against."""

_INTEGER = r"' *[+-]?[0-9]+ *'"
_NUMBER = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    """The integer in ``text``, or null."""
    return f"CASE WHEN regexp_full_match({text}, {_INTEGER}) THEN TRY_CAST(trim({text}) AS {sql_type}) END"


def parse_number(text: str, sql_type: str = "DOUBLE") -> str:
    """The decimal number in ``text``, or null."""
    return f"CASE WHEN regexp_full_match({text}, {_NUMBER}) THEN TRY_CAST(trim({text}) AS {sql_type}) END"


def parse_timestamp(text: str, time_format: str) -> str:
    """The time that ``text`` spells exactly in a strftime format, or null."""
    parsed = f"try_strptime({text}, '{time_format}')"
    return f"CASE WHEN strftime({parsed}, '{time_format}') = upper({text}) THEN {parsed} END"


def nan_to_null(value: str) -> str:
    """A double, or null if it is NaN."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"
