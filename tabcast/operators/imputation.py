"""Missing-value imputation using exact statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit, when

from tabcast.functions.values import all_not_null
from tabcast.operators.frequencies import Frequencies
from tabcast.operators.joins import conditional_lookup
from tabcast.sources.scratch import materialize

Statistic = str | Callable[[Column], Column]
"""``"median"``, the name of a Spark aggregate such as ``"mean"``, or a function that builds one."""


def group_statistic(
    df: DataFrame, column: str, statistic: Statistic, keys: Sequence[str], into: str
) -> DataFrame:
    """Compute the statistic as column ``into``, with one row per group with non-null values."""
    valid_df = df.filter(all_not_null([*keys, column]))
    if statistic == "median":
        return Frequencies.count(valid_df, column, keys).quantiles({into: 0.5})
    value = col(column)
    agg_expr = (
        statistic(value) if callable(statistic) else call_function(statistic, value)
    )
    return valid_df.groupBy(*keys).agg(agg_expr.alias(into))


def impute_by_group(
    df: DataFrame,
    column: str,
    statistic: Statistic,
    keys: Sequence[str],
    into: str | None = None,
) -> DataFrame:
    """Impute nulls with their group's statistic, replacing ``column`` or writing to ``into``.

    A value stays null if any of its keys is null or its group has no non-null values.
    """
    fill_values = materialize(
        group_statistic(df, column, statistic, keys, "group_fill")
    )
    return (
        conditional_lookup(df, col(column).isNull(), fill_values, keys)
        .withColumn(into or column, coalesce(column, "group_fill"))
        .drop("group_fill")
    )


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Impute nulls with the column's global median."""
    return df.withColumn(column, coalesce(column, lit(_weighted_median(df, column))))


def impute_cascade(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Impute nulls with the group median, falling back to the partially imputed column's median.

    ``<column>_source`` records each value's origin: ``given``, ``group`` or ``overall``. Both
    medians come from one pass, since the frequency table also holds each group's null count.
    """
    counts = Frequencies.count(df, column, keys)
    group_medians = materialize(counts.quantiles({"group_fill": 0.5}))
    group_imputed = coalesce("value", "group_fill")
    fallback = _weighted_median(
        counts.beside(group_medians, keep_all=True), group_imputed, "weight"
    )
    source = (
        when(col(column).isNotNull(), "given")
        .when(col("group_fill").isNotNull(), "group")
        .otherwise("overall")
    )
    imputed = coalesce(column, "group_fill", lit(fallback))
    return (
        conditional_lookup(df, col(column).isNull(), group_medians, keys)
        .withColumns({f"{column}_source": source, column: imputed})
        .drop("group_fill")
    )


def _weighted_median(
    df: DataFrame, value: Column | str, weight: str | None = None
) -> float | None:
    counts = Frequencies.count(
        df.withColumn("everything", lit(0)), value, ["everything"], weight
    )
    row = counts.quantiles({"median": 0.5}).first()
    return None if row is None else row.median
