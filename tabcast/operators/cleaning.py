"""Filtering, patching and imputation of invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, isnan

from tabcast.functions.values import all_not_null, update_where
from tabcast.operators.broadcasting import broadcast_if_small
from tabcast.operators.joins import conditional_lookup, prune_to_keys
from tabcast.sources.scratch import materialize


def drop_rows(df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows whose keys appear in ``exclude_df``. Null keys never match."""
    keys_df = broadcast_if_small(materialize(exclude_df.select(*keys).distinct()))
    return df.join(keys_df, list(keys), "left_anti").select(df.columns)


def patch_cells(df: DataFrame, patches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite values from ``patches_df``, which has one row per key. Null patches are ignored."""
    patch_cols = {
        name: f"patch_{name}" for name in patches_df.columns if name not in keys
    }
    renamed_df = materialize(patches_df.withColumnsRenamed(patch_cols))
    return (
        df.join(broadcast_if_small(renamed_df), list(keys), "left")
        .withColumns(
            {name: coalesce(patch, name) for name, patch in patch_cols.items()}
        )
        .select(df.columns)
    )


def trim_outliers(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Keep the rows strictly below every limit. Rows with a null in those columns are dropped."""
    for name, limit in limits.items():
        df = df.filter(col(name) < limit)
    return df


def peer_means(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return ``peer_count`` and ``peer_mean`` of the positive values in groups with negatives."""
    value = col(column)
    affected_keys = materialize(
        df.filter((value < 0) & all_not_null(keys)).select(*keys).distinct()
    )
    peers_df = prune_to_keys(
        df.filter((value > 0) & ~isnan(value)), affected_keys, keys
    )
    means_df = peers_df.groupBy(*keys).agg(
        count("*").alias("peer_count"), avg(value).alias("peer_mean")
    )
    return materialize(means_df.join(affected_keys, list(keys), "left_semi"))


def impute_negatives_by_group(
    df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Replace negatives with the mean of their group's positive values, or null if it has none."""
    is_negative = col(column) < 0
    return (
        conditional_lookup(df, is_negative, peer_means(df, column, keys), keys)
        .withColumn(column, update_where(column, is_negative, col("peer_mean")))
        .select(df.columns)
    )
