"""A persistent table of sums with exactly-once merging of incremental deliveries.

The totals are aggregated from a few Parquet parts, listed in the latest manifest::

    <path>/manifests/00000007.json        active parts after the seventh commit
    <path>/deliveries/<id>/7-<random>/    sums from a single delivery
    <path>/compactions/6-<random>/        sums compacted from several earlier parts

Each commit writes one part, then atomically publishes the next manifest, so a crash at any point
cannot lose or double-count rows. Only one job may write to a table at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabcast.functions.values import all_not_null
from tabcast.sources import filesystem

_DELIVERY_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_MANIFEST_NUMBERS = range(1, 10**8)

Parts = dict[str, int]
"""Maps each of the table's part directories to its size in bytes, oldest first."""


@dataclass(frozen=True)
class StoredTotals:
    """Persistent sums per key. ``period`` names the month key; all non-key columns are summed.

    A merge writes only the rows of its delivery. When the table exceeds ``max_parts`` parts,
    size-tiered compaction combines the newest parts of similar size. This keeps write
    amplification logarithmic and bounds the number of directories that a read opens.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    period: str
    max_parts: int = 16

    def merge(self, delivery_id: str, increments: DataFrame) -> bool:
        """Merge a delivery's sums. If the ID was already merged, do nothing and return False."""
        if not _DELIVERY_ID_PATTERN.fullmatch(delivery_id):
            raise ValueError(
                f"Use only letters, digits and inner '.', '_', '-' in {delivery_id!r}"
            )
        delivery_dir = f"deliveries/{delivery_id}"
        if self._is_committed(delivery_dir):
            return False
        cast_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        valid_df = increments.filter(all_not_null(self.keys)).select(cast_columns)
        version, parts = self._commit(*self._current(), delivery_dir, valid_df)
        if len(parts) > self.max_parts:
            self._combine(version, parts, self._similar_newest(parts))
        return True

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Return the current totals, optionally filtered to the given periods."""
        totals = self._sum_of(self._current()[1])
        return (
            totals
            if periods is None
            else totals.filter(col(self.period).isin(list(periods)))
        )

    def compact(self) -> None:
        """Compact all parts into one. Useful for tables that are read frequently."""
        version, parts = self._current()
        if len(parts) > 1:
            self._combine(version, parts, list(parts))

    def superseded_files(self) -> list[str]:
        """List the data files that the table no longer references and its owner may delete.

        Do not delete their directories: they record which deliveries have been merged.
        """
        active_files = set(self._sum_of(self._current()[1]).inputFiles())
        reader = self.spark.read.schema(self.schema)
        all_parts_df = reader.parquet(
            self.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return sorted(set(all_parts_df.inputFiles()) - active_files)

    def _sum_of(self, parts: Collection[str]) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        df = self.spark.read.schema(self.schema).parquet(*map(self._located, parts))
        return df.groupBy(*self.keys).agg(*sums).select(self.schema.names)

    def _similar_newest(self, parts: Parts) -> list[str]:
        """Select the newest parts to compact, adding older ones up to twice their combined size."""
        names, sizes = list(parts), list(parts.values())
        start = self.max_parts - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return names[start:]

    def _combine(self, version: int, parts: Parts, to_compact: list[str]) -> None:
        remaining_parts = {
            name: size for name, size in parts.items() if name not in to_compact
        }
        self._commit(version, remaining_parts, "compactions", self._sum_of(to_compact))

    def _commit(
        self, version: int, parts: Parts, subdir: str, df: DataFrame
    ) -> tuple[int, Parts]:
        """Write the DataFrame as a new part and publish manifest ``version + 1``."""
        name = f"{subdir}/{version + 1}-{uuid.uuid4().hex}"
        # Sort by period so that filtered reads can skip the row groups of other periods.
        df.sortWithinPartitions(self.period).write.parquet(self._located(name))
        parts = parts | {
            name: filesystem.get_size_bytes(self.spark, self._located(name))
        }
        filesystem.publish_text(
            self.spark, self._manifest(version + 1), json.dumps(parts)
        )
        return version + 1, parts

    def _is_committed(self, subdir: str) -> bool:
        """Return whether any write attempt in ``subdir`` is listed in its target manifest."""
        attempts = filesystem.list_names(self.spark, self._located(subdir))
        return any(
            f"{subdir}/{name}" in self._parts(int(name.split("-")[0]))
            for name in attempts
        )

    def _current(self) -> tuple[int, Parts]:
        """Find the latest version and its parts by binary search, as versions are contiguous."""
        version = bisect_left(
            _MANIFEST_NUMBERS, True, key=lambda n: not self._has_manifest(n)
        )
        if not version and filesystem.has_glob_match(
            self.spark, self._located("v*/_COMMITTED")
        ):
            raise ValueError(
                f"{self.path} holds versioned months; merge them into a new table"
            )
        return version, self._parts(version)

    def _parts(self, version: int) -> Parts:
        if not self._has_manifest(version):
            return {}
        return json.loads(filesystem.read_text(self.spark, self._manifest(version)))

    def _has_manifest(self, version: int) -> bool:
        return filesystem.exists(self.spark, self._manifest(version))

    def _manifest(self, version: int) -> str:
        return self._located(f"manifests/{version:08d}.json")

    def _located(self, relative_path: str) -> str:
        return filesystem.join(self.path, relative_path)
