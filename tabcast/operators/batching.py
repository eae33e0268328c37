"""Deterministic shuffling of training rows into batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    sequence,
    shiftright,
    xxhash64,
)

from tabcast.operators.running import running_totals


def epoch_shuffle_key(key: str, epoch_no: Column | int, seed: int) -> Column:
    """Return a pseudo-random 64-bit sort key that defines the row order for an epoch.

    Unlike ``rand``, it does not depend on partitioning, so a retried task gets the same values.
    """
    return xxhash64(lit(seed).cast("bigint"), lit(epoch_no).cast("bigint"), key)


def shuffle_batches(
    df: DataFrame, key: str, batch_size: int, epochs: int, seed: int = 0
) -> DataFrame:
    """Assign each unique key a ``batch_no`` and ``slot_no`` per epoch, with no gaps.

    The high bits of the shuffle key split an epoch of n rows into about ``sqrt(n)`` evenly sized
    blocks, which are numbered in parallel. This limits any sort to about ``sqrt(n)`` rows or blocks.
    """
    block_bits = max(1, df.count().bit_length() // 2)
    epoch_numbers = sequence(lit(0).cast("bigint"), lit(epochs - 1))
    hashed_df = (
        df.select(explode(epoch_numbers).alias("epoch_no"), key, lit(1).alias("place"))
        .withColumn("draw", epoch_shuffle_key(key, col("epoch_no"), seed))
        .withColumn("block", shiftright("draw", 64 - block_bits))
    )
    row_idx = col("place") - 1
    return running_totals(
        hashed_df, ["epoch_no"], "block", ["draw", key], ["place"]
    ).select(
        "epoch_no",
        key,
        floor(row_idx / batch_size).alias("batch_no"),
        (row_idx % batch_size).alias("slot_no"),
    )
