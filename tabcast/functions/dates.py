"""Exact-format date parsing and date part extraction."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    dayofmonth,
    lit,
    month,
    raise_error,
    substring_index,
    when,
    year,
)

from tabcast.functions.values import as_column

DAY_FIRST_FORMAT = "d.M.yyyy"

# Regex for each date format field. Year 0000 is rejected because the calendar has no year 0.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_date(
    text: Column | str, date_format: str = DAY_FIRST_FORMAT, strict: bool = False
) -> Column:
    """Parse a date string that matches ``date_format`` exactly, with no surrounding characters.

    The format must contain a day (``d`` or ``dd``), a month (``M`` or ``MM``) and ``yyyy`` in any
    order, joined by the same separator. Malformed strings and invalid dates return null, or raise
    an error if ``strict``. Null and empty strings always return null.
    """
    text = as_column(text)
    separator, fields = _split_format(date_format)
    pattern = re.escape(separator).join(_FIELD_PATTERNS[field] for field in fields)
    parts = {
        field[0]: substring_index(
            substring_index(text, separator, position), separator, -1
        )
        for position, field in enumerate(fields, 1)
    }
    # Reordering the parts for a cast is several times faster than a date formatter.
    iso_text = concat_ws("-", parts["y"], parts["M"], parts["d"])
    date = when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))
    if not strict:
        return date
    message = concat(lit(f"Not a date in the format {date_format}: "), text)
    return coalesce(date, when(text != "", raise_error(message)))


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return year, month and day-of-month columns, keyed by name."""
    parts = {"year": year(date), "month": month(date), "day": dayofmonth(date)}
    return {name: part.cast("bigint") for name, part in parts.items()}


def month_number(date: Column | str, first_year: int) -> Column:
    """Return the zero-based month index relative to January of ``first_year``."""
    return (12 * (year(date) - first_year) + month(date) - 1).cast("bigint")


def _split_format(date_format: str) -> tuple[str, list[str]]:
    separator = date_format.lstrip("dMy")[:1]
    fields = date_format.split(separator) if separator else []
    all_supported = all(field in _FIELD_PATTERNS for field in fields)
    if not all_supported or sorted(field[0] for field in fields) != ["M", "d", "y"]:
        raise ValueError(f"Unsupported date format {date_format!r}")
    return separator, fields
