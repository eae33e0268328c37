"""Equi-joins that enrich or filter a large table.

A side is broadcast only when its estimated or measured size fits the limit. Otherwise the joins
shuffle, with the large table on the side where adaptive execution can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when, xxhash64

from tabcast.operators.broadcasting import broadcast_if_small, fits_broadcast
from tabcast.sources.scratch import materialize


def natural_star_join(fact: DataFrame, dimensions: Iterable[DataFrame]) -> DataFrame:
    """Inner-join each dimension in order, on the columns it shares with the accumulated result."""
    for dimension in dimensions:
        join_keys = [name for name in dimension.columns if name in fact.columns]
        if not join_keys:
            raise ValueError(
                f"{dimension.columns} shares no column with {fact.columns}"
            )
        dim_cols = [name for name in dimension.columns if name not in join_keys]
        fact = fact.join(broadcast_if_small(dimension), join_keys).select(
            *fact.columns, *dim_cols
        )
    return fact


def left_join_fill(
    keys_df: DataFrame, df: DataFrame, on: Sequence[str], fill: float = 0.0
) -> DataFrame:
    """Left-join ``df`` to ``keys_df``, replacing nulls in the added columns with ``fill``."""
    filled = [
        coalesce(name, lit(fill)).alias(name) for name in df.columns if name not in on
    ]
    return keys_df.join(df, list(on), "left").select(*keys_df.columns, *filled)


def conditional_lookup(
    df: DataFrame, condition: Column, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key to the rows that match ``condition``.

    Other rows get nulls. If the lookup table is too large to broadcast, they also skip the shuffle.
    """
    lookup_cols = [name for name in lookup_df.columns if name not in on]
    if fits_broadcast(lookup_df):
        # Rows that fail the condition get null join keys, so Spark skips their lookup.
        aliases = {key: f"looked_up_{key}" for key in on}
        join_on = [
            when(condition, col(key)) == col(alias) for key, alias in aliases.items()
        ]
        joined_df = df.join(
            broadcast(lookup_df.withColumnsRenamed(aliases)), join_on, "left"
        )
        return joined_df.select(*df.columns, *lookup_cols)
    joined_df = df.filter(condition).join(lookup_df.hint("merge"), list(on), "left")
    joined_df = joined_df.select(*df.columns, *lookup_cols)
    return joined_df.unionByName(
        df.filter(~condition.eqNullSafe(True)), allowMissingColumns=True
    )


def prune_to_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop nearly all rows with no match in ``keys_df``, using a broadcast semi-join if possible.

    Use this as a pre-filter before aggregation. Only key hashes are broadcast, as they are smaller
    and faster to probe. If even the hashes are too large, ``df`` is returned unchanged:
    aggregating first is then cheaper, and it removes key skew before the join.
    """
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in on))
    hashes_df = keys_df.select(key_hash.alias("wanted_hash"))
    if not fits_broadcast(hashes_df):
        return df
    return df.join(broadcast(hashes_df), key_hash == col("wanted_hash"), "left_semi")


def restrict_to_domain(
    df: DataFrame, reference_df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Keep rows whose values occur in ``reference_df``, checking each column independently."""
    for name in columns:
        domain = materialize(reference_df.select(name).distinct())
        df = df.join(broadcast_if_small(domain), name, "left_semi").select(df.columns)
    return df


def split_by_membership(
    df: DataFrame, key: str, key_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Semi-join ``df`` to each named table on ``key`` and return the results by name."""
    return {
        name: df.join(table.select(key), key, "left_semi").select(df.columns)
        for name, table in key_tables.items()
    }


def attach_predictions(df: DataFrame, predictions: DataFrame, key: str) -> DataFrame:
    """Left-join the predictions on ``key``, replacing existing columns of the same name."""
    prediction_cols = [name for name in predictions.columns if name != key]
    base_df = df.drop(*prediction_cols)
    return base_df.join(predictions, key, "left").select(
        *base_df.columns, *prediction_cols
    )


def union_by_name(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, with table names in ``source_col``. Missing columns are null."""
    tagged_dfs = (
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
