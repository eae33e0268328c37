"""Target rates: the mean label per feature level or bin."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, desc_nulls_last, lit, row_number

from tabcast.functions.bins import right_closed_bin
from tabcast.operators.measures import Measures, stack_measures
from tabcast.operators.profiling import min_max
from tabcast.sources.tables import create_literal_table

# Lower the first reported edge by this fraction of the range so that its bin includes the minimum.
_LOWER_EDGE_MARGIN = 0.001


def target_rate(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute ``row_count`` and the mean label (``rate``) per level of each categorical feature.

    ``rate_rank`` ranks a feature's levels by descending rate, breaking ties by ``level_text``.
    """
    levels = {name: col(name).cast("string") for name in features}
    rank_window = Window.partitionBy("feature").orderBy(
        desc_nulls_last("rate"), "level_text"
    )
    return _aggregate_rates(df, levels, "level_text", label).withColumn(
        "rate_rank", row_number().over(rank_window).cast("bigint")
    )


def target_rate_by_bin(
    df: DataFrame, features: Sequence[str], label: str, bins: int = 5
) -> DataFrame:
    """Compute ``row_count`` and ``rate`` per equal-width right-closed bin, including empty bins."""
    ranges = min_max(df, features)
    bin_indices = {
        name: right_closed_bin(col(name), *map(lit, ranges.get(name, (0.0, 0.0))), bins)
        for name in features
    }
    all_bins = create_literal_table(
        df.sparkSession,
        [
            (name, *edges)
            for name, bounds in ranges.items()
            for edges in _bin_edges(*bounds, bins)
        ],
        "feature string, bin_no bigint, lo double, hi double",
    )
    rates = _aggregate_rates(df, bin_indices, "bin_no", label)
    return all_bins.join(rates, ["feature", "bin_no"], "left").fillna(0, ["row_count"])


def _aggregate_rates(
    df: DataFrame, levels: Measures, level_col: str, label: str
) -> DataFrame:
    return (
        stack_measures(df, levels, "feature", level_col, keep=[label])
        .filter(col(level_col).isNotNull())
        .groupBy("feature", level_col)
        .agg(count("*").alias("row_count"), avg(label).alias("rate"))
    )


def _bin_edges(
    low: float, high: float, bins: int
) -> Iterator[tuple[int, float, float]]:
    span = high - low
    inner_edges = [low + i * span / bins for i in range(1, bins)] if span else []
    edges = [low - _LOWER_EDGE_MARGIN * span, *inner_edges, high]
    return zip(range(bins), edges, edges[1:])
