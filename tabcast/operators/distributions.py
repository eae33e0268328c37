"""Aggregations for histograms, density curves, box plots and pair plots.

The first three take ``Frequencies``, so several plots of a column share a single scan.
Each group in the frequencies is a facet with its own range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exp,
    explode,
    inline,
    least,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from tabcast.functions.bins import bin_edge, left_closed_bin
from tabcast.operators.frequencies import QUARTILES, Frequencies
from tabcast.operators.profiling import min_max


def histogram(counts: Frequencies, bins: int | None = None) -> DataFrame:
    """Count rows in equal-width ``[lo, hi)`` bins over each group's range, including empty bins.

    If ``bins`` is None, the bin count is chosen from the data. A constant group has a single bin.
    """
    low, high = col("min_value"), col("max_value")
    if bins is None:
        ranges_df = counts.summary()
        target_bins = _automatic_bin_count()
    else:
        ranges_df = counts.ranges()
        target_bins = lit(bins)
    bin_count = when(high > low, target_bins).otherwise(1).cast("bigint")
    bin_specs_df = ranges_df.select(*counts.keys, low, high, bin_count.alias("bins"))
    value, bin_no = col("value"), col("bin_no")
    value_bin = left_closed_bin(value, low, high, col("bins"))
    # Explode each group's minimum across all bins so that empty bins appear in the output.
    all_bins = sequence(lit(0), col("bins") - 1)
    output_bins = when(value == low, all_bins).otherwise(array(value_bin))
    return (
        counts.beside(bin_specs_df)
        .withColumn("bin_no", explode(output_bins))
        .groupBy(*bin_specs_df.columns, bin_no)
        .agg(_weighted_count_if(bin_no == value_bin).alias("row_count"))
        .select(
            *counts.keys,
            bin_no,
            bin_edge(bin_no, low, high, col("bins")).alias("lo"),
            bin_edge(bin_no + 1, low, high, col("bins")).alias("hi"),
            "row_count",
        )
    )


def density_curve(counts: Frequencies, points: int = 200) -> DataFrame:
    """Estimate a Gaussian kernel ``density`` at evenly spaced points ``x`` over each group's range.

    The bandwidth follows Scott's rule. Groups with fewer than two distinct values are omitted.
    """
    low = col("min_value")
    high = col("max_value")
    sample_size = col("non_null_count")
    bandwidth = col("std_value") * F.pow(sample_size, -1 / 5)
    stats_df = counts.summary().select(
        *counts.keys, low, high, sample_size, bandwidth.alias("bandwidth")
    )
    distance = (col("x") - col("value")) / col("bandwidth")
    kernel = exp(-0.5 * distance * distance) / (
        col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        counts.beside(stats_df)
        .filter(high > low)
        .withColumn(
            "point_no", explode(sequence(lit(0).cast("bigint"), lit(points - 1)))
        )
        .withColumn("x", bin_edge(col("point_no"), low, high, points - 1))
        .groupBy(*counts.keys, "point_no", "x")
        .agg(F.sum(kernel * col("weight") / sample_size).alias("density"))
    )


def box_stats(counts: Frequencies, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return the quartiles, whiskers and outlier counts of each group that has values.

    Each whisker ends at the furthest value within ``iqr_multiplier`` times the IQR of the box.
    """
    value = col("value")
    margin = iqr_multiplier * (col("p75") - col("p25"))
    low_fence = col("p25") - margin
    high_fence = col("p75") + margin
    inlier = when(value.between(low_fence, high_fence), value)
    return (
        counts.beside(counts.quantiles(QUARTILES))
        .groupBy(*counts.keys, *QUARTILES)
        .agg(
            F.min(inlier).alias("low_whisker"),
            F.max(inlier).alias("high_whisker"),
            _weighted_count_if(value < low_fence).alias("low_outliers"),
            _weighted_count_if(value > high_fence).alias("high_outliers"),
        )
    )


def pair_distribution(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram with equal-width bins for each column pair, omitting empty cells."""
    ranges = min_max(df, columns)

    def assign_bin(name: str) -> Column:
        low, high = (lit(bound) for bound in ranges.get(name, (0.0, 0.0)))
        return left_closed_bin(col(name).cast("double"), low, high, bins).alias(name)

    cells = [
        struct(
            lit(first).alias("column_a"),
            lit(second).alias("column_b"),
            col(first).alias("bin_a"),
            col(second).alias("bin_b"),
        )
        for first, second in combinations(columns, 2)
    ]
    return (
        df.groupBy(*map(assign_bin, columns))
        .agg(count("*").alias("row_count"))
        .select(inline(array(*cells)), "row_count")
        .dropna()
        .groupBy("column_a", "column_b", "bin_a", "bin_b")
        .agg(F.sum("row_count").alias("row_count"))
    )


def _weighted_count_if(condition: Column) -> Column:
    return F.sum(when(condition, col("weight")).otherwise(0))


def _automatic_bin_count() -> Column:
    """Choose the bin count using the narrower of the Sturges and Freedman-Diaconis bin widths."""
    sample_size = col("non_null_count")
    span = col("max_value") - col("min_value")
    sturges = span / (log2(sample_size) + 1)
    freedman_diaconis = 2 * (col("p75") - col("p25")) / F.pow(sample_size, 1 / 3)
    return ceil(span / least(sturges, when(freedman_diaconis > 0, freedman_diaconis)))
