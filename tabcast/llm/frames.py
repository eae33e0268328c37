"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

ROW_COL = "row"
"""Struct column that holds the input columns so they cannot collide with intermediate columns."""


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into the ``ROW_COL`` struct and add the given intermediate columns."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias(ROW_COL), *aliased_cols)


def unwrap_rows(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Unpack ``ROW_COL`` and add the result columns, replacing any with the same name."""
    row = col(ROW_COL)
    for name, column in result_cols.items():
        row = row.withField(f"`{name}`", column)
    return df.select(row.alias(ROW_COL)).select(f"{ROW_COL}.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it in a loop."""
    return get(transform(array(value), lambda x: body(x)), 0)


def salt(df: DataFrame, *salt_by: Column | str) -> Column:
    """Hash the given columns to a deterministic salt below the number of shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*salt_by), lit(num_partitions)).cast("int")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, using salting to handle key skew.

    Rows of ``df`` are salted by ``salt_by``, and each lookup row is replicated once per salt that
    occurs for its key. Hot keys are therefore spread evenly across partitions at no extra cost for
    rare keys. ``df`` is read twice.
    """
    salted_df = df.withColumn("salt", salt(df, salt_by))
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(
        replicated_df.repartition(join_key, "salt"), [join_key, "salt"], "left"
    ).drop("salt")
