"""Data profiling: shape, types, null counts, summary statistics and distinct values.

The number of passes over a table does not depend on how many columns a profile covers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from tabcast.functions.values import all_not_null
from tabcast.operators.frequencies import QUARTILES, Frequencies, bracketed_summary
from tabcast.operators.measures import aggregate_each, stack_measures
from tabcast.sources.scratch import materialize
from tabcast.sources.tables import create_literal_table

NUMERIC_SUMMARY = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [field.name for field in df.schema if _is_numeric(field)]


def table_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null counts and the table's shape."""
    counts = aggregate_each(
        df,
        df.columns,
        "column_name",
        lambda value: {"row_count": count("*"), "non_null_count": count(value)},
    )
    position = array_position(lit(df.columns), col("column_name")) - 1
    data_types = lit([data_type for _, data_type in df.dtypes])
    return counts.select(
        "column_name",
        position.alias("column_position"),
        data_types[position].alias("data_type"),
        "row_count",
        lit(len(df.columns)).cast("bigint").alias("column_count"),
        "non_null_count",
        (col("row_count") - col("non_null_count")).alias("null_count"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``table_info`` and summary statistics for every column of the given tables.

    The summary has the mean, sample standard deviation, min, max and exact quartiles, and is null
    for non-numeric columns. Each table is scanned twice and only values near a quartile are
    shuffled, so this scales to columns in which every value is distinct.
    """
    return _profile_tables(
        tables, lambda values: bracketed_summary(values, "column_no")
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return one row per column with its null counts and, if numeric, its summary statistics.

    Scans the table once and shuffles its distinct values, which suits low-cardinality columns.
    """
    profile = _profile_tables(
        {"table": df},
        lambda values: Frequencies.count(values, "value", ["column_no"]).summary(),
    )
    return profile.select(
        "column_name", "non_null_count", "null_count", *NUMERIC_SUMMARY
    )


def _profile_tables(
    tables: Mapping[str, DataFrame], summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    # Use integer column IDs until the final join: they are cheaper keys than table and column names.
    catalog, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        values = posexplode(array(*map(_profiled_value, df.schema))).alias(
            "position", "value"
        )
        column_no = (col("position") + len(catalog)).alias("column_no")
        unpivoted_dfs.append(df.select(values).select(column_no, "value"))
        for position, field in enumerate(df.schema):
            column_info = (
                len(catalog),
                table_name,
                field.name,
                position,
                len(df.schema),
            )
            catalog.append(
                (*column_info, field.dataType.simpleString(), _is_numeric(field))
            )
    summary = summarize(reduce(DataFrame.union, unpivoted_dfs))
    catalog_df = create_literal_table(
        summary.sparkSession,
        catalog,
        "column_no int, table_name string, column_name string, column_position bigint, "
        "column_count bigint, data_type string, is_numeric boolean",
    )
    return (
        catalog_df.join(summary, "column_no", "left")
        .fillna(0, ["non_null_count", "null_count"])
        .select(
            "table_name",
            "column_name",
            "column_position",
            "data_type",
            (col("non_null_count") + col("null_count")).alias("row_count"),
            "column_count",
            "non_null_count",
            "null_count",
            *(
                when(col("is_numeric"), col(name)).alias(name)
                for name in NUMERIC_SUMMARY
            ),
        )
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode (lowest string on ties)."""
    counts = (
        _stack_as_text(df, columns)
        .dropna()
        .groupBy("column_name", "value_text")
        .count()
    )

    def summarize(column_filter: Column) -> dict[str, Column]:
        frequency = when(column_filter, col("count"))
        mode = F.min(when(column_filter, struct(-col("count"), "value_text")))
        return {
            "non_null_count": coalesce(F.sum(frequency), lit(0)),
            "distinct_count": count(frequency),
            "top_value": mode["value_text"],
            "top_count": coalesce(F.max(frequency), lit(0)),
        }

    return aggregate_each(
        counts, _column_name_filters(columns), "column_name", summarize
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and distinct value, cast to string. Nulls are included."""
    return _stack_as_text(df, columns).distinct()


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""
    return aggregate_each(
        distinct_values(df, columns).dropna(),
        _column_name_filters(columns),
        "column_name",
        lambda column_filter: {"distinct_count": count_if(column_filter)},
    )


def approximate_distinct_counts(
    df: DataFrame, combinations: Mapping[str, Sequence[str]], precision: int = 15
) -> DataFrame:
    """Estimate distinct counts of column combinations with HyperLogLog, without shuffling rows.

    Combinations containing a null are excluded. The standard error is ``2 ** (-precision / 2)``.
    """
    hashes = {
        name: when(all_not_null(columns), xxhash64(*columns))
        for name, columns in combinations.items()
    }
    return aggregate_each(
        df,
        hashes,
        "counted",
        lambda value: {
            "estimate": hll_sketch_estimate(hll_sketch_agg(value, precision))
        },
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], sketch_size: int = 16_384
) -> DataFrame:
    """Estimate the quartiles of each column with a KLL sketch, without shuffling any rows.

    With high probability, the rank error is within ``3 / sketch_size`` times the number of values.
    """

    def build_sketch(value: Column) -> dict[str, Column]:
        return {
            "value_count": count(value),
            "sketch": kll_sketch_agg_double(value.cast("double"), sketch_size),
        }

    estimates = kll_sketch_get_quantile_double("sketch", lit(list(QUARTILES.values())))
    estimate = when(col("value_count") > 0, element_at(estimates, col("quartile")))
    return (
        aggregate_each(df, columns, "column_name", build_sketch)
        .withColumn("quartile", explode(lit([1, 2, 3])))
        .withColumns({"quartile": col("quartile").cast("bigint"), "estimate": estimate})
        .select("column_name", "quartile", "value_count", "estimate")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` and relative frequency (``share``) of each non-null value."""
    counts = materialize(
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    return counts.withColumn(
        "share", col("row_count") / counts.agg(F.sum("row_count")).scalar()
    )


def min_max(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Return the min and max of each numeric column that has non-null values."""
    ranges = aggregate_each(
        df,
        {name: col(name).cast("double") for name in columns},
        "column_name",
        lambda value: {"low": F.min(value), "high": F.max(value)},
    )
    return {name: (low, high) for name, low, high in ranges.dropna().collect()}


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _profiled_value(field: StructField) -> Column:
    """Cast numeric values to double. Map other non-null values to 0.0 so they can be counted."""
    value = col(field.name)
    return value.cast("double") if _is_numeric(field) else when(value.isNotNull(), 0.0)


def _stack_as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_cols = {name: col(name).cast("string") for name in columns}
    return stack_measures(df, string_cols, "column_name", "value_text")


def _column_name_filters(columns: Sequence[str]) -> dict[str, Column]:
    return {name: col("column_name") == name for name in columns}
