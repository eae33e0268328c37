"""Column expressions for binning numeric values.

Histograms use left-closed bins and feature bands use right-closed bins. The two differ only for
values exactly on a bin edge, which is common with integer data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, greatest, least, lit, when

from tabcast.functions.values import as_column


def bin_by_edges(value: Column | str, edges: Sequence[float]) -> Column:
    """Return the zero-based right-closed bin index: the number of edges strictly below the value."""
    value = as_column(value)
    return sum(((value > edge).cast("bigint") for edge in edges), lit(0).cast("bigint"))


def left_closed_bin(
    value: Column, low: Column, high: Column, bins: Column | int
) -> Column:
    """Return the index among equal-width ``[lo, hi)`` bins. The last bin includes ``high``."""
    return _clamp_bin_index(floor(_bin_position(value, low, high, bins)), bins)


def right_closed_bin(
    value: Column, low: Column, high: Column, bins: Column | int
) -> Column:
    """Return the index among equal-width ``(lo, hi]`` bins. The first bin includes ``low``."""
    return _clamp_bin_index(ceil(_bin_position(value, low, high, bins)) - 1, bins)


def bin_edge(
    edge_index: Column, low: Column, high: Column, bins: Column | int
) -> Column:
    """Return an equal-width bin edge. Edges 0 and ``bins`` are exactly ``low`` and ``high``."""
    return when(edge_index == bins, high).otherwise(
        low + edge_index * (high - low) / bins
    )


def _bin_position(
    value: Column, low: Column, high: Column, bins: Column | int
) -> Column:
    """Return the offset from ``low`` in bin widths, or 0 if the range has zero width."""
    return when(high > low, bins * (value - low) / (high - low)).when(
        value.isNotNull(), 0.0
    )


def _clamp_bin_index(bin_index: Column, bins: Column | int) -> Column:
    return when(
        bin_index.isNotNull(), greatest(least(bin_index, lit(bins) - 1), lit(0))
    )
