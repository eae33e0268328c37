"""Dense time series per key, and the model inputs built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from tabcast.functions.values import all_not_null
from tabcast.operators.joins import left_join_fill, prune_to_keys


def period_columns(periods: Sequence[int]) -> list[str]:
    """Return the pivot column names for the given periods."""
    return [f"m_{period}" for period in periods]


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    periods: Sequence[int],
    aggregate: str = "sum",
) -> DataFrame:
    """Pivot to one row per key seen in ``periods``, with a sum column per period (0 if empty).

    ``aggregate`` may name another single-column Spark aggregate, such as ``mean`` or ``max``.
    Passing the periods explicitly avoids a scan to infer them. It also guarantees a column for
    periods with no rows, which keeps the lags aligned.
    """
    if not aggregate.isidentifier():
        raise ValueError(f"Not the name of an aggregate: {aggregate!r}")
    aggregated_df = (
        df.filter(all_not_null(keys) & col(period_col).isin(*periods))
        .select(*keys, col(period_col).alias("period"), col(value_col).alias("value"))
        .groupBy(*keys, "period")
        .agg(expr(f"{aggregate}(value) AS value"))
    )
    # Filtered aggregates use whole-stage codegen. ``pivot`` does not and is far slower.
    pivot_cols = [
        expr(f"coalesce(max(value) FILTER (WHERE period = {period:d}), 0) AS `{name}`")
        for period, name in zip(periods, period_columns(periods))
    ]
    # Repartition before pivoting; otherwise each task would buffer a wide row for most keys.
    return aggregated_df.repartition(*keys).groupBy(*keys).agg(*pivot_cols)


def series_for_keys(
    keys_df: DataFrame,
    df: DataFrame,
    on: Sequence[str],
    period_col: str,
    value_col: str,
    periods: Sequence[int],
) -> DataFrame:
    """Left-join the pivoted sums to ``keys_df``. Keys without history are zero-filled."""
    history = pivot_sum(
        prune_to_keys(df, keys_df, on), on, period_col, value_col, periods
    )
    return left_join_fill(keys_df, history, on)


def sequence_windows(
    series: DataFrame, key: str, periods: Sequence[int], keep: Sequence[str] = ()
) -> DataFrame:
    """Split each pivoted series into training and inference windows for one-step forecasting.

    ``train_input`` holds all periods but the last, which is the ``train_label``.
    ``forecast_input`` holds all but the first: the same window shifted forward by one period.
    """
    columns = period_columns(periods)
    return series.select(
        key,
        *keep,
        array(*columns[:-1]).alias("train_input"),
        col(columns[-1]).alias("train_label"),
        array(*columns[1:]).alias("forecast_input"),
    )
