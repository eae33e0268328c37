"""Single-pass aggregation and reshaping of multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tabcast.functions.values import all_not_null, as_column

Measures = Sequence[str] | Mapping[str, Column | str]
"""Column names, or a mapping of names to expressions."""


def named_columns(measures: Measures) -> dict[str, Column]:
    """Normalize measures to a mapping of names to column expressions."""
    if isinstance(measures, Mapping):
        return {name: as_column(value) for name, value in measures.items()}
    return {name: col(name) for name in measures}


def aggregate_each(
    df: DataFrame,
    measures: Measures,
    name_col: str,
    build_aggregates: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate each measure into one row, with the measure's name in ``name_col``.

    An empty table still yields one row per measure, with each aggregate's result for empty input.
    """
    structs = [
        struct(
            lit(name).alias(name_col),
            *(
                agg_expr.alias(alias)
                for alias, agg_expr in build_aggregates(value).items()
            ),
        )
        for name, value in named_columns(measures).items()
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def group_sum(df: DataFrame, keys: Sequence[str], measures: Measures) -> DataFrame:
    """Sum each measure per group, excluding null keys. An all-null measure sums to 0."""
    sums = [
        coalesce(F.sum(value), lit(0)).alias(name)
        for name, value in named_columns(measures).items()
    ]
    return df.filter(all_not_null(keys)).groupBy(*keys).agg(*sums)


def stack_measures(
    df: DataFrame,
    measures: Measures,
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the measures to long format, with ``keep`` as the identifier columns."""
    values = [column.alias(name) for name, column in named_columns(measures).items()]
    return df.unpivot(list(keep), values, name_col, value_col)


def tag_rows(
    df: DataFrame, conditions: Mapping[str, Column], tag_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``tag_col``."""
    tags = array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
    matched_df = df.filter(reduce(operator.or_, conditions.values()))
    return matched_df.select(explode(tags).alias(tag_col), "*")
