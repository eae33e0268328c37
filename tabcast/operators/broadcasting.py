"""Size checks that decide whether a DataFrame is broadcast.

Spark estimates a filter or aggregate of a large table to be large too, and adaptive query execution
(AQE) only corrects that after both sides are shuffled. Measuring the small side first avoids
shuffling the large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, octet_length
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

BROADCAST_LIMIT_KEY = "spark.tabcast.broadcastBytes"
"""Maximum bytes of row data that the library broadcasts. A negative value disables broadcasts."""

_DEFAULT_LIMIT_BYTES = 64 * 1024 * 1024
_WORD_BYTES = 8
_FIXED_WIDTH_TYPES = NumericType | BooleanType | DateType | TimestampType

# Safety factor for Spark's size estimates, which are based on compressed file sizes.
_ESTIMATE_MARGIN = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast limit in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_LIMIT_BYTES)))


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size, for numeric, string and numeric array columns."""
    size = lit(_WORD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            size += coalesce(octet_length(name), lit(0))
        elif data_type.startswith("array"):
            size += _WORD_BYTES * coalesce(array_size(name), lit(0))
    return size


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Check whether ``df`` fits the broadcast limit, scanning it unless it is clearly small.

    Repeated strings compress arbitrarily well, so data with strings or arrays is always measured.
    Every action on a join broadcasts again, so the limit is divided by the number of ``copies``
    that may be in memory at once.
    """
    limit = broadcast_limit(df.sparkSession) // copies
    if limit < 0:
        return False
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema):
        estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        if estimated_bytes * _ESTIMATE_MARGIN <= limit:
            return True
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame, copies: int = 1) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the limit, or a sort-merge join hint otherwise.

    Without a hint, Spark would still broadcast it whenever its files look small. Call
    ``materialize`` on an aggregate first. That avoids computing it twice, and AQE only splits a
    skewed key when both sides of the join come directly from a shuffle.
    """
    return df.hint("broadcast" if fits_broadcast(df, copies) else "merge")
