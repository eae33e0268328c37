"""Feature encoding: equal-width binning and one-hot encoding."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tabcast.functions.bins import right_closed_bin
from tabcast.operators.profiling import min_max

MAX_LEVELS = 10_000


def cut_equal_width(
    df: DataFrame, columns: Mapping[str, str], bins: int = 5
) -> DataFrame:
    """Add equal-width, right-closed bin indices. ``columns`` maps input to output column names."""
    ranges = min_max(df, list(columns))

    def bin_index(name: str) -> Column:
        low, high = (lit(bound) for bound in ranges.get(name, (0.0, 0.0)))
        return right_closed_bin(col(name), low, high, bins)

    return df.withColumns(
        {output_col: bin_index(name) for name, output_col in columns.items()}
    )


@dataclass(frozen=True)
class Indicator:
    """A binary feature for one level of a categorical column.

    ``name`` contains the level verbatim. ``column`` is the output column name: Spark column names
    are case-insensitive, so levels such as ``S`` and ``s`` need names that differ beyond case.
    """

    source: str
    level: object
    column: str

    @property
    def name(self) -> str:
        """The feature name, built from the source column and level, e.g. ``embarked_Q``."""
        return f"{self.source}_{self.level}"

    def is_set(self) -> Column:
        """Return a predicate that is true for this level and false otherwise, including nulls."""
        return col(self.source).eqNullSafe(self.level)


def fit_indicators(
    df: DataFrame,
    columns: Sequence[str],
    drop_first: bool = True,
    max_levels: int = MAX_LEVELS,
) -> list[Indicator]:
    """Build an indicator for each observed level of the columns in a single pass.

    Levels are sorted in their native type, and ``drop_first`` omits each column's lowest level.
    Every level becomes a column, so more than ``max_levels`` in total raises ``ValueError``.
    """
    # Emit one row per value, with the other columns null, to scan mixed types in a single pass.
    structs = [
        struct(
            *(when(lit(other == name), col(other)).alias(other) for other in columns)
        )
        for name in columns
    ]
    rows = (
        df.select(inline(array(*structs))).dropna("all").distinct().take(max_levels + 1)
    )
    if len(rows) > max_levels:
        raise ValueError(
            f"{list(columns)} have more than {max_levels} levels; bin them first"
        )

    indicators = []
    used_names = {name.lower() for name in df.columns}
    for name in columns:
        levels = sorted(row[name] for row in rows if row[name] is not None)
        for level in levels[1:] if drop_first else levels:
            column = _make_unique_name(
                re.sub(r"[^A-Za-z0-9_]", "_", f"{name}_{level}"), used_names
            )
            used_names.add(column.lower())
            indicators.append(Indicator(name, level, column))
    return indicators


def one_hot(df: DataFrame, indicators: Sequence[Indicator]) -> DataFrame:
    """Add a 0/1 column per indicator. Dropped, null and unseen levels encode as all zeros."""
    return df.select(
        "*", *(ind.is_set().cast("bigint").alias(ind.column) for ind in indicators)
    )


def _make_unique_name(base_name: str, used_names: set[str]) -> str:
    name, suffix = base_name, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}__{suffix}"
    return name
