"""Strict parsing of individual CSV lines.

``from_csv`` and ``cast`` accept stray quotes, padding and literals such as ``1f`` or ``NaN``.
These expressions reject them, so malformed lines are detected rather than partially parsed. All
patterns are possessive, which keeps matching linear and avoids stack overflows on long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields; null if it is empty or has an unclosed or misplaced quote."""
    matches = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return (
        when(line == "", None)
        .when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_LINE_PATTERN), matches)
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint; null for any other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse a double with an optional sign, decimal point and exponent; null for other input."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
