"""SQL helpers for building the jobs' DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from tabcast.sources.schemas import DOUBLE, SCHEMAS


def table(name: str) -> str:
    """Build a subquery that selects the table's schema columns, converting NaN to null."""
    columns = [
        (
            f"if(isnan({field.name}), NULL, {field.name}) AS {field.name}"
            if field.dataType == DOUBLE
            else field.name
        )
        for field in SCHEMAS[name]
    ]
    return f"(SELECT {', '.join(columns)} FROM {name})"


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(queries)


def day_first_date_sql(column: str) -> str:
    """Build an expression that parses a day.month.year string to a date, or null if invalid."""
    pattern = "[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}"
    iso_date = f"array_to_string(list_reverse(string_split({column}, '.')), '-')"
    return (
        f"CASE WHEN regexp_full_match({column}, '{pattern}') AND NOT ends_with({column}, '0000') "
        f"THEN try_cast({iso_date} AS DATE) END"
    )


def column_summary_sql(column: str, is_numeric: bool) -> str:
    """Build the aggregate expressions that profile one column."""
    value = f"{column}::DOUBLE" if is_numeric else "NULL::DOUBLE"
    return f"""
        count({column}) AS non_null_count, count(*) - count({column}) AS null_count,
        avg({value}) AS mean_value, stddev_samp({value}) AS std_value, min({value}) AS min_value,
        quantile_cont({value}, 0.25) AS p25, quantile_cont({value}, 0.5) AS p50,
        quantile_cont({value}, 0.75) AS p75, max({value}) AS max_value"""


def correlations(source: str, columns: Sequence[str]) -> str:
    """Build a query that returns the correlation of each ordered pair of columns."""
    return union_all(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_rows,
            CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
                AS correlation
        FROM {source} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a in columns
        for b in columns
    )
