"""Pearson correlations between the columns of a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations_with_replacement, islice
from statistics import median_low

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, stddev_pop, try_divide, when

from tabcast.operators.profiling import numeric_columns
from tabcast.sources.tables import create_literal_table

Pair = tuple[int, int]

_CENTRING_SAMPLE_SIZE = 101

# With more columns, the aggregate has too many sums for whole-stage code generation.
_MAX_AGGREGATED_COLUMNS = 7

# A centred sum of squares below this fraction of the raw one loses too many digits to cancellation.
_MIN_SPREAD = 1e-4


def corr_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per ordered pair of columns, with ``pair_rows`` and ``correlation``.

    Each pair uses the rows where both values are non-null. The correlation is null if there are
    fewer than two such rows or either column is constant on them.

    A single global aggregate computes six sums per pair, with each column centred on a sample
    median. Pairs whose values lie too far from those centres for accurate sums are recomputed with
    running moments, so the centres only affect performance. For wide DataFrames, each task computes
    the same sums as matrix products.
    """
    columns = list(columns or numeric_columns(df))
    double_cols = [
        col(name).cast("double").alias(f"v{n}") for n, name in enumerate(columns)
    ]
    numeric_df = df.select(double_cols)
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    results, unstable_pairs = {}, []
    for pair, (count, x, y, xx, yy, xy) in _pair_sums(
        _centre_columns(numeric_df), pairs
    ).items():
        if count < 2 or not xx or not yy:
            results[pair] = count, None
            continue
        sq_dev_x = xx - x * x / count
        sq_dev_y = yy - y * y / count
        if sq_dev_x > _MIN_SPREAD * xx and sq_dev_y > _MIN_SPREAD * yy:
            results[pair] = count, (xy - x * y / count) / math.sqrt(
                sq_dev_x
            ) / math.sqrt(sq_dev_y)
        else:
            unstable_pairs.append(pair)
    if unstable_pairs:
        results |= _aggregate_pairs(
            numeric_df, {pair: _correlation_exprs(*pair) for pair in unstable_pairs}
        )

    rows = []
    for (first, second), (count, pearson) in sorted(results.items()):
        if pearson is not None:
            pearson = 1.0 if first == second else min(max(pearson, -1.0), 1.0)
        for a, b in sorted({(first, second), (second, first)}):
            rows.append((columns[a], columns[b], count, pearson))
    schema = "column_a string, column_b string, pair_rows bigint, correlation double"
    return create_literal_table(df.sparkSession, rows, schema)


def mean_correlation(corr_df: DataFrame) -> DataFrame:
    """Average each column's non-null values in a ``corr_matrix``, including self-correlation."""
    return corr_df.groupBy(col("column_a").alias("column_name")).agg(
        avg("correlation").alias("mean_correlation")
    )


def _centre_columns(df: DataFrame) -> DataFrame:
    sample_rows = df.take(_CENTRING_SAMPLE_SIZE)

    def sample_median(name: str) -> float:
        return median_low(
            [row[name] for row in sample_rows if row[name] is not None] or [0.0]
        )

    return df.select(
        [(col(name) - sample_median(name)).alias(name) for name in df.columns]
    )


def _pair_sums(centred_df: DataFrame, pairs: list[Pair]) -> dict[Pair, tuple]:
    """Return each pair's row count and its sums of x, y, x * x, y * y and x * y."""
    num_cols = len(centred_df.columns)
    if num_cols <= _MAX_AGGREGATED_COLUMNS:
        return _aggregate_pairs(centred_df, {pair: _sum_exprs(*pair) for pair in pairs})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, squares, products = np.zeros((4, num_cols, num_cols))
        for batch in batches:
            not_null = np.array(
                [np.asarray(column.is_valid()) for column in batch.columns], float
            )
            values = np.array(
                [column.fill_null(0).to_numpy() for column in batch.columns]
            )
            counts += not_null @ not_null.T
            sums += values @ not_null.T
            squares += values**2 @ not_null.T
            products += values @ values.T
        a, b = np.transpose(pairs)
        totals = {"pair": np.arange(len(pairs)), "n": counts[a, b].astype(np.int64)}
        totals |= {
            "x": sums[a, b],
            "y": sums[b, a],
            "xx": squares[a, b],
            "yy": squares[b, a],
        }
        yield pa.record_batch(totals | {"xy": products[a, b]})

    partial_sums_df = centred_df.mapInArrow(
        sum_partition,
        "pair bigint, n bigint, x double, y double, xx double, yy double, xy double",
    )
    totals = partial_sums_df.groupBy("pair").sum(*partial_sums_df.columns[1:]).collect()
    return dict.fromkeys(pairs, (0,) * 6) | {pairs[row.pair]: row[1:] for row in totals}


def _sum_exprs(first: int, second: int) -> list[Column]:
    x, y = _pairwise_complete_exprs(first, second)
    terms = x, y, f"{x} * v{first}", f"{y} * v{second}", f"v{first} * v{second}"
    return [F.expr(f"count({x})"), *(F.expr(f"sum({term})") for term in terms)]


def _correlation_exprs(first: int, second: int) -> list[Column]:
    x, y = map(F.expr, _pairwise_complete_exprs(first, second))
    # Rounding can give a constant column a tiny variance, so compare its min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return [F.count(x), when(both_vary, pearson)]


def _pairwise_complete_exprs(first: int, second: int) -> tuple[str, str]:
    return (
        f"if(v{second} IS NULL, NULL, v{first})",
        f"if(v{first} IS NULL, NULL, v{second})",
    )


def _aggregate_pairs(
    df: DataFrame, pair_exprs: Mapping[Pair, list[Column]]
) -> dict[Pair, tuple]:
    values = iter(
        df.agg(*(expr for exprs in pair_exprs.values() for expr in exprs)).collect()[0]
    )
    return {
        pair: tuple(islice(values, len(exprs))) for pair, exprs in pair_exprs.items()
    }
