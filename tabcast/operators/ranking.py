"""Deterministic top-N rows, top groups and rankings. Ties are kept or broken by a sort key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, row_number

from tabcast.functions.bins import bin_by_edges
from tabcast.operators.broadcasting import broadcast_if_small
from tabcast.operators.imputation import Statistic, group_statistic
from tabcast.sources.scratch import materialize


def head(
    df: DataFrame, order_by: Sequence[str] | None = None, rows: int = 5
) -> DataFrame:
    """Return the first rows sorted by ``order_by`` or all columns, nulls last, numbered from 1."""
    sort_cols = [asc_nulls_last(name) for name in order_by or df.columns]
    row_no = row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    return df.orderBy(*sort_cols).limit(rows).select(row_no.alias("row_no"), "*")


def flag_maximum(
    df: DataFrame, column: str, within: Sequence[str] = (), decimals: int = 2
) -> DataFrame:
    """Add ``is_best``, flagging the maximum value globally or in each ``within`` group.

    Values are rounded to ``decimals`` places before comparison, because floating-point sums
    depend on summation order. For the same reason, the input is materialized once.
    """
    materialized_df = materialize(df)
    value = F.round(column, decimals)
    max_df = materialized_df.groupBy(*within).agg(F.max(value).alias("highest"))
    if within:
        with_max_df = materialized_df.join(
            broadcast_if_small(max_df), list(within), "left"
        )
    else:
        with_max_df = materialized_df.withColumn("highest", max_df.scalar())
    is_best = coalesce(value == col("highest"), lit(False))
    return with_max_df.select(*df.columns, is_best.alias("is_best"))


def top_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    statistic: Statistic = "sum",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the groups with the highest statistic, globally or per ``within`` partition."""
    scores = group_statistic(df, column, statistic, keys, column)
    return flag_maximum(scores, column, within).filter("is_best").drop("is_best")


def top_group_rows(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    statistic: Statistic = "sum",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return all rows of the groups selected by ``top_group``."""
    top_keys_df = top_group(df, keys, column, statistic, within).select(*keys)
    return df.join(broadcast_if_small(top_keys_df), list(keys), "left_semi").select(
        df.columns
    )


def rank_into_groups(
    df: DataFrame, order_by: Sequence[Column], sizes: Sequence[int]
) -> DataFrame:
    """Add a 1-based ``rank`` and ``subgroup``: rank buckets of the given sizes, plus a remainder.

    Ranking runs in a single task, so use it on small inputs, e.g. one row per model or column.
    """
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )
    return ranked_df.withColumn(
        "subgroup", bin_by_edges("rank", list(accumulate(sizes))) + 1
    )
