"""Skew joins that salt only known hot keys. All other keys cost the same as in a regular join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tabcast.sources.tables import create_literal_table

ROWS_PER_SALT = 50_000


@dataclass(frozen=True)
class HotKeys:
    """The most frequent bigint keys of a table, each with its number of salt buckets.

    The number of keys is capped at the number of shuffle partitions, so the list is safe to
    broadcast, and any key beyond the cap has fewer rows than an average partition.
    """

    shares: tuple[tuple[int, int], ...]

    @classmethod
    def among(
        cls, counts_df: DataFrame, rows_per_share: int = ROWS_PER_SALT
    ) -> HotKeys:
        """Detect hot keys in a DataFrame with two columns: the key and its row count."""
        num_partitions = int(
            counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hot_keys_df = counts_df.toDF("key", "rows").filter(col("rows") > rows_per_share)
        top_keys = (
            hot_keys_df.orderBy(desc("rows"), "key").limit(num_partitions).collect()
        )
        return cls(
            tuple((key, -(-num_rows // rows_per_share)) for key, num_rows in top_keys)
        )

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
    ) -> DataFrame:
        """Left-join ``lookup_df``, which has one row per key, salting hot keys by ``salt_by``."""
        if not self.shares:
            return df.join(lookup_df, join_key, "left")
        hot_keys_df = broadcast(
            create_literal_table(
                df.sparkSession, self.shares, f"{join_key} long, shares long"
            )
        )
        num_salts = coalesce("shares", lit(1))
        salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
            "salt", pmod(xxhash64(salt_by), num_salts)
        )
        salt_values = explode(sequence(lit(0), num_salts - 1))
        replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
            "salt", salt_values
        )
        return (
            salted_df.drop("shares")
            .join(replicated_df.drop("shares"), [join_key, "salt"], "left")
            .drop("salt")
        )
