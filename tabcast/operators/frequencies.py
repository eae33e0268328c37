"""Exact quantiles and moments from a table of value counts.

Spark's exact ``percentile`` and ``median`` buffer all distinct values of a group in one task's
memory. This module scans the input once into counts per group and value, so a hot value takes one
row. Quantiles are computed from the cumulative counts. A group with too many distinct values for
one task to sort is first reduced, in parallel, to the values around the target ranks.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    floor,
    get,
    least,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from tabcast.functions.values import all_not_null, as_column
from tabcast.operators.broadcasting import (
    broadcast_if_small,
    broadcast_limit,
    row_bytes,
)
from tabcast.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

SORT_LIMIT = 500_000
"""Maximum number of distinct values per group to sort in a single task."""

_MAX_BUCKETS = 512
_STATISTICS_BYTES = 80

# A bracket extends three times the sketch's rank error on either side of its quantile.
_SKETCH_ACCURACY = 1000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY


@dataclass(frozen=True)
class Frequencies:
    """A per-group frequency table with the ``keys`` columns, ``value`` and ``weight``.

    The table also counts null values, and rows with a null key, which belong to no group.
    """

    table: DataFrame
    keys: list[str]
    most_values: int
    groups_fit_broadcast: bool

    @classmethod
    def count(
        cls,
        df: DataFrame,
        value: Column | str,
        keys: Sequence[str],
        weight: str | None = None,
    ) -> Frequencies:
        """Count numeric values per group in one pass, optionally weighted by ``weight``."""
        if not keys:
            raise ValueError(
                "Frequencies need a key; stack_measures gives a whole column one"
            )
        row_count = F.count("*") if weight is None else F.sum(weight)
        grouped = df.groupBy(*keys, as_column(value).cast("double").alias("value"))
        return cls._store(grouped.agg(row_count.alias("weight")), list(keys))

    @classmethod
    def _store(cls, counts: DataFrame, keys: list[str]) -> Frequencies:
        table = materialize(counts)
        valid_df = table.filter(all_not_null(keys))
        cardinalities = valid_df.groupBy(*keys).agg(F.count("value").alias("values"))
        max_cardinality, size_bytes = cardinalities.agg(
            F.max("values"), F.sum(row_bytes(cardinalities) + _STATISTICS_BYTES)
        ).first()
        groups_fit_broadcast = (size_bytes or 0) <= broadcast_limit(table.sparkSession)
        return cls(table, keys, max_cardinality or 0, groups_fit_broadcast)

    @property
    def present(self) -> DataFrame:
        """The counts whose keys and value are all non-null."""
        return self.table.filter(all_not_null([*self.keys, "value"]))

    def beside(self, stats_df: DataFrame, keep_all: bool = False) -> DataFrame:
        """Join per-group statistics to the non-null counts, or left-join to all if ``keep_all``."""
        lookup_df = (
            broadcast(stats_df) if self.groups_fit_broadcast else materialize(stats_df)
        )
        if keep_all:
            return self.table.join(lookup_df, self.keys, "left")
        return self.present.join(lookup_df, self.keys)

    def ranges(self) -> DataFrame:
        """Return ``min_value`` and ``max_value`` for each group with non-null values."""
        return self.present.groupBy(*self.keys).agg(
            F.min("value").alias("min_value"), F.max("value").alias("max_value")
        )

    def quantiles(
        self, probs: Mapping[str, float], sort_limit: int = SORT_LIMIT
    ) -> DataFrame:
        """Compute the named quantiles for each group with non-null values.

        Quantile p interpolates linearly at position ``p * (n - 1)`` of the n sorted values.
        """
        if not all(0 <= p <= 1 for p in probs.values()):
            raise ValueError(f"Probabilities lie between 0 and 1, got {dict(probs)}")
        counts = self
        while counts.most_values > sort_limit:
            narrowed = counts._narrow(probs.values(), sort_limit)
            if narrowed.most_values == counts.most_values:
                raise ValueError(
                    f"{len(probs)} quantiles need a sort limit above {sort_limit}"
                )
            counts = narrowed
        return (
            _with_ranks(counts.present, self.keys)
            .groupBy(*self.keys)
            .agg(*(_interpolate_quantile(p).alias(name) for name, p in probs.items()))
        )

    def summary(self) -> DataFrame:
        """Compute counts, mean, sample standard deviation, min, max and quartiles per group."""
        # Centering on the median keeps the one-pass variance accurate for values far from zero.
        offset = col("value") - col("p50")
        weight = col("weight")
        count = F.sum(when(col("value").isNotNull(), weight).otherwise(0))
        mean_offset = try_divide(F.sum(weight * offset), count)
        sum_squares = (
            F.sum(weight * offset * offset) - count * mean_offset * mean_offset
        )
        return (
            self.beside(self.quantiles(QUARTILES), keep_all=True)
            .filter(all_not_null(self.keys))
            .groupBy(*self.keys)
            .agg(
                count.alias("non_null_count"),
                (F.sum(weight) - count).alias("null_count"),
                (F.max("p50") + mean_offset).alias("mean_value"),
                sqrt(try_divide(sum_squares, count - 1)).alias("std_value"),
                F.min("value").alias("min_value"),
                *(F.max(name).alias(name) for name in QUARTILES),
                F.max("value").alias("max_value"),
            )
        )

    def _narrow(self, probs: Collection[float], sort_limit: int) -> Frequencies:
        """Compact the frequency table while preserving the requested quantiles.

        A sketch splits each oversized group into buckets of roughly equal cardinality. A bucket
        that contains no target rank only contributes its weight, so it is collapsed to one row.
        Sketch error affects how much the table shrinks, never the result.
        """
        bucket_count = max(2, min(_MAX_BUCKETS, sort_limit // 2))
        split_probs = [i / bucket_count for i in range(1, bucket_count)]
        sketch = percentile_approx("value", split_probs, accuracy=2 * bucket_count)
        splits = materialize(
            self.present.groupBy(*self.keys)
            .agg(F.count("*").alias("values"), sketch.alias("cuts"))
            .filter(col("values") > sort_limit)
        )
        joined_df = self.present.join(broadcast_if_small(splits), self.keys, "left")
        bucketed_df = _with_bucket(joined_df, bucket_count)
        bucket_keys = [*self.keys, "bucket"]
        totals = bucketed_df.groupBy(*bucket_keys).agg(
            F.min("value").alias("value"), F.sum("weight").alias("weight")
        )
        has_target_rank = reduce(
            operator.or_,
            (_contains_rank(rank) for p in probs for rank in _neighbour_ranks(p)),
        )
        buckets = materialize(
            _with_ranks(totals, self.keys).withColumn("open", has_target_rank)
        )
        target_buckets = broadcast_if_small(
            buckets.filter(col("open")).select(*bucket_keys)
        )
        candidates_df = bucketed_df.join(target_buckets, bucket_keys).select(
            self.table.columns
        )
        collapsed_df = buckets.filter(~col("open")).select(self.table.columns)
        return self._store(candidates_df.union(collapsed_df), self.keys)


def bracketed_summary(df: DataFrame, key: str) -> DataFrame:
    """Compute ``Frequencies.summary`` of ``value`` for a few large groups with a smaller shuffle.

    The first pass uses a sketch to find a narrow bracket around each quartile. The second clamps
    values outside the brackets to a bracket edge, which preserves the ranks inside them, and counts
    the roughly 2% of distinct values that remain. Moments, min and max use the unclamped values,
    so all results are exact.
    """
    probs = [p + sign * _BRACKET_MARGIN for p in QUARTILES.values() for sign in (-1, 1)]
    sketch = percentile_approx("value", probs, _SKETCH_ACCURACY).alias("edges")
    # In a smaller group, the two ranks around a quartile may lie outside its bracket.
    is_large = (F.count("value") >= 2 * _SKETCH_ACCURACY).alias("is_large")
    brackets = materialize(df.groupBy(key).agg(sketch, is_large))

    value, edges = col("value"), col("edges")
    clamped = when(~col("is_large") | value.isNull(), value)
    for i in reversed(range(0, len(probs), 2)):
        clamped = clamped.when(value >= edges[i], least(value, edges[i + 1]))
    center = edges[len(probs) // 2]
    partials_df = materialize(
        df.join(broadcast_if_small(brackets), key)
        .groupBy(key, clamped.otherwise(edges[0]).alias("moved"))
        .agg(
            F.count("*").alias("weight"),
            F.max(center).alias("centre"),
            F.sum(value - center).alias("offsets"),
            F.sum((value - center) * (value - center)).alias("squares"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    count = F.sum(when(col("moved").isNotNull(), col("weight")).otherwise(0))
    mean_offset = try_divide(F.sum("offsets"), count)
    sum_squares = F.sum("squares") - count * mean_offset * mean_offset
    moments = partials_df.groupBy(key).agg(
        count.alias("non_null_count"),
        (F.sum("weight") - count).alias("null_count"),
        (F.max("centre") + mean_offset).alias("mean_value"),
        sqrt(try_divide(sum_squares, count - 1)).alias("std_value"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
    quartiles = Frequencies.count(partials_df, "moved", [key], "weight").quantiles(
        QUARTILES
    )
    return moments.join(quartiles, key, "left")


def _with_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``rank_end`` (inclusive cumulative weight) and ``rank_total`` (total group weight)."""
    window = Window.partitionBy(*keys).orderBy("value")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.sum("weight")
    return counts.withColumns(
        {"rank_end": weight.over(running), "rank_total": weight.over(full)}
    )


def _quantile_position(probability: float) -> Column:
    return (col("rank_total") - 1) * float(probability)


def _neighbour_ranks(probability: float) -> tuple[Column, Column]:
    return floor(_quantile_position(probability)), ceil(_quantile_position(probability))


def _contains_rank(rank: Column) -> Column:
    return (col("rank_end") - col("weight") <= rank) & (rank < col("rank_end"))


def _interpolate_quantile(probability: float) -> Column:
    lower, upper = _neighbour_ranks(probability)
    low, high = (
        F.max(when(_contains_rank(rank), col("value"))) for rank in (lower, upper)
    )
    fraction = F.max(_quantile_position(probability) - lower)
    return when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)


def _with_bucket(df: DataFrame, bucket_count: int) -> DataFrame:
    """Add ``bucket`` by binary search: the number of sorted ``cuts`` below the value, or 0."""
    bucket = col("bucket")
    df = df.withColumn("bucket", lit(0))
    for power in reversed(range((bucket_count - 1).bit_length())):
        is_below = get("cuts", bucket + (2**power - 1)) < col("value")
        df = df.withColumn("bucket", bucket + when(is_below, 2**power).otherwise(0))
    return df
