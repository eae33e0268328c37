"""Parse typed records from a table of raw CSV lines.

The table has ``file_name``, ``line_no`` (starting at 1 for the header) and ``line_text``. Each line
is parsed independently, so a large file can be distributed across tasks.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StructType

from tabcast.functions.csv_text import field_text, split_fields, to_double, to_integer
from tabcast.sources.schemas import BIGINT, DOUBLE, STRING

_CONVERTERS = {BIGINT: to_integer, DOUBLE: to_double, STRING: lambda text: text}


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the data lines, adding the schema's columns and an ``is_malformed`` flag.

    A line is malformed if it has an unclosed or misplaced quote, the wrong number of fields, or a
    field that cannot be cast to its type. The parsed values of a malformed line are undefined.
    Headers and empty lines are skipped.
    """
    text_columns = {
        f"text_{i}": field_text(get("fields", i)) for i in range(len(schema))
    }
    typed_columns = {
        field.name: _CONVERTERS[field.dataType](col(text))
        for field, text in zip(schema, text_columns)
    }
    error_conditions = [
        col(text).isNotNull() & col(name).isNull()
        for text, name in zip(text_columns, typed_columns)
    ]
    error_conditions.append(~array_size("fields").eqNullSafe(len(schema)))
    return (
        lines_df.filter(~_is_header() & (col("line_text") != ""))
        .withColumn("fields", split_fields(col("line_text")))
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .select(
            *lines_df.columns,
            *typed_columns,
            reduce(operator.or_, error_conditions).alias("is_malformed"),
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file's header.

    Only well-formed lines with the same field count as the header are considered. Values are
    pre-aggregated by field count, so the header is joined to a few aggregate rows instead of every
    line in its file.
    """
    join_keys = ["file_name", "width", "column_position"]
    text = col("text")
    type_counts_df = (
        _explode_fields(lines_df.filter(~_is_header()))
        .groupBy(*join_keys)
        .agg(
            count(text).alias("values"),
            count(to_integer(text)).alias("integers"),
            count(coalesce(to_integer(text), to_double(text))).alias("numbers"),
        )
    )
    non_null_count = coalesce("values", lit(0))
    inferred_type = (
        when((non_null_count == 0) | (col("numbers") < non_null_count), "string")
        .when(col("integers") < non_null_count, "double")
        .otherwise("bigint")
    )
    return (
        _explode_fields(lines_df.filter(_is_header()))
        .join(type_counts_df, join_keys, "left")
        .select(
            "file_name",
            col("column_position").cast("bigint"),
            text.alias("column_name"),
            inferred_type.alias("inferred_type"),
            non_null_count.alias("non_null_count"),
        )
    )


def _is_header() -> Column:
    return col("line_no") == 1


def _explode_fields(lines_df: DataFrame) -> DataFrame:
    """Explode each well-formed line into one row per field."""
    # With a non-outer explode, the optimizer adds a filter that would split every line again.
    return (
        lines_df.select("file_name", split_fields(col("line_text")).alias("fields"))
        .select(
            "file_name",
            array_size("fields").alias("width"),
            posexplode_outer("fields").alias("column_position", "field"),
        )
        .filter(col("column_position").isNotNull())
        .withColumn("text", field_text(col("field")))
    )
