"""Scalar column transformations that preserve nulls."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    lit,
    nanvl,
    raise_error,
    when,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it through sums."""
    return nanvl(value, lit(None))


def all_not_null(values: Iterable[Column | str]) -> Column:
    """Return a predicate that is true when all values are non-null."""
    return reduce(
        operator.and_, (as_column(value).isNotNull() for value in values), lit(True)
    )


def update_where(value: Column | str, condition: Column, replacement: object) -> Column:
    """Return ``replacement`` where the condition is true, otherwise the original value."""
    return when(condition, replacement).otherwise(as_column(value))


def clip_negatives(value: Column | str) -> Column:
    """Replace negative values with zero."""
    return update_where(value, as_column(value) < 0, 0)


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``.

    Avoids ``least`` and ``greatest``, which skip nulls and would replace a null with a bound.
    """
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def map_values(value: Column | str, mapping: Mapping, strict: bool = False) -> Column:
    """Map values by exact match. Unmapped values return null, or raise an error if ``strict``."""
    value = as_column(value)
    cases = [when(value == old, lit(new)) for old, new in mapping.items()]
    if strict:
        message = concat(lit("No code for value: "), value.cast("string"))
        cases.append(when(~value.isin(*mapping), raise_error(message)))
    return coalesce(*cases)


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the columns named in ``weights``."""
    return reduce(
        operator.add, (col(name) * float(weight) for name, weight in weights.items())
    )


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + exp(-value))


def score_to_class(score: Column | str) -> Column:
    """Return class 1 for probabilities above 0.5, otherwise class 0 (round half to even)."""
    return (nan_to_null(score) > 0.5).cast("bigint")
