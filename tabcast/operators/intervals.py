"""Group means with 95% confidence intervals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    xxhash64,
)
from pyspark.sql.types import StructType

from tabcast.functions.values import all_not_null
from tabcast.sources.schemas import BIGINT, DOUBLE, build_schema

_Z_SCORE_95 = 1.96
_STRATA_PER_DOUBLING = 16
_INTERVAL_SCHEMA = build_schema(
    row_count=BIGINT, mean_value=DOUBLE, ci_low=DOUBLE, ci_high=DOUBLE
)


def group_mean_ci(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute group means with normal-approximation intervals (null for single-row groups)."""
    mean = avg(column)
    margin = _Z_SCORE_95 * stddev_samp(column) / sqrt(F.count("*"))
    return (
        df.filter(all_not_null([*keys, column]))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            mean.alias("mean_value"),
            (mean - margin).alias("ci_low"),
            (mean + margin).alias("ci_high"),
        )
    )


def pooled_mean_ci(
    df: DataFrame, keys: Sequence[str], count_col: str, sum_col: str, var_col: str
) -> DataFrame:
    """Compute ``group_mean_ci`` from a few partial counts, sums and population variances."""
    window = Window.partitionBy(*keys)
    count = F.sum(count_col)
    delta = col(sum_col) / col(count_col) - F.sum(sum_col).over(window) / count.over(
        window
    )
    sum_squares_df = df.withColumn(
        "scatter", col(count_col) * (col(var_col) + delta * delta)
    )
    mean = F.sum(sum_col) / count
    margin = _Z_SCORE_95 * sqrt(try_divide(F.sum("scatter"), count - 1) / count)
    return sum_squares_df.groupBy(*keys).agg(
        count.alias("row_count"),
        mean.alias("mean_value"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    )


def group_mean_bootstrap(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute group means with percentile bootstrap intervals, suitable for long-tailed data.

    A single aggregation bins the rows into log-scale strata, each about 4% wide, so a group has
    a few hundred strata regardless of its row count. Resampling its rows with replacement then
    reduces to a multinomial draw over its strata, so the resampling cost does not grow with the
    data.
    """
    value = col(column).cast("double")
    strata = (
        df.filter(all_not_null([*keys, column]))
        .groupBy(
            *keys,
            signum(value).alias("sign"),
            floor(log2(F.abs(value)) * _STRATA_PER_DOUBLING).alias("magnitude"),
        )
        .agg(
            F.count("*").alias("size"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumn("seed", shiftrightunsigned(xxhash64(lit(seed), *keys), 1))
    )

    def compute_ci(group: pa.Table) -> pa.Table:
        results = _bootstrap(group.sort_by("low"), resamples)
        return pa.table({key: group[key][:1] for key in keys} | results)

    # Repartition explicitly: AQE would coalesce the few strata, but resampling is CPU-intensive.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    schema = StructType([*strata.select(*keys).schema, *_INTERVAL_SCHEMA])
    return (
        strata.repartition(parallelism, *keys)
        .groupBy(*keys)
        .applyInArrow(compute_ci, schema)
    )


def _bootstrap(strata: pa.Table, resamples: int) -> dict[str, list]:
    size, mean, variance, low, high = (
        strata[name].to_numpy() for name in ("size", "mean", "variance", "low", "high")
    )
    rng = np.random.default_rng(strata["seed"][0].as_py())
    row_count = int(size.sum())
    draws = rng.multinomial(row_count, size / row_count, resamples)
    # Approximate the small within-stratum variance with Gaussian noise.
    totals = draws @ mean + np.sqrt(draws @ variance) * rng.standard_normal(resamples)
    ci_low, ci_high = np.percentile(totals / row_count, [2.5, 97.5]).clip(
        low.min(), high.max()
    )
    return {
        "row_count": [row_count],
        "mean_value": [size @ mean / row_count],
        "ci_low": [ci_low],
        "ci_high": [ci_high],
    }
