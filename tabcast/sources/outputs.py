"""Versioned storage for job outputs.

Each write goes to a new version folder, and a commit marker is added once the write completes::

    <out_dir>/submission/v00000001/_COMMITTED
    <out_dir>/submission/v00000002/            an incomplete write
    <out_dir>/submission/v00000003/_COMMITTED  the current version

Readers use the latest committed version, so a rerun replaces the previous output atomically, a
failed run leaves it intact, and nothing is ever deleted. Each folder supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabcast.session import run_concurrently
from tabcast.sources import filesystem
from tabcast.sources.csv_files import read_csv_table, write_csv_table
from tabcast.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

OUTPUT_ROOT_SETTING = "spark.tabcast.outputRoot"
"""Config key for the output root. Jobs without an ``out_dir`` write to ``<root>/<job_name>``."""

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PATTERN = re.compile(r"v[0-9]{8}")


@dataclass(frozen=True)
class VersionedFolder:
    """A folder that holds the successive versions of one output."""

    spark: SparkSession
    path: str

    def latest(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        for name in reversed(self._names()):
            if filesystem.exists(
                self.spark, filesystem.join(self.path, name, _COMMIT_MARKER)
            ):
                return filesystem.join(self.path, name)
        return None

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without error."""
        next_version = max((int(name[1:]) for name in self._names()), default=0) + 1
        version_path = filesystem.join(self.path, f"v{next_version:08d}")
        yield version_path
        filesystem.create_marker(
            self.spark, filesystem.join(version_path, _COMMIT_MARKER)
        )
        logger.info("Stored %s", version_path)

    def _names(self) -> list[str]:
        return list(
            filter(
                _VERSION_PATTERN.fullmatch, filesystem.list_names(self.spark, self.path)
            )
        )


def default_out_dir(spark: SparkSession, job_name: str) -> str | None:
    """Return the job's folder under the session's output root, or ``None`` if no root is set."""
    root = spark.conf.get(OUTPUT_ROOT_SETTING, None)
    return filesystem.join(root, job_name) if root else None


class JobOutputs:
    """Reads and writes the named tables, CSV files and models of one job.

    Every ``write_*`` method reads its output back and returns it, so downstream steps use the
    stored data. Without an ``out_dir``, outputs go to scratch space and a warning is logged.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.out_dir = str(out_dir or new_scratch_path(spark, "outputs"))
        if not out_dir:
            logger.warning(
                "Results go to the scratch folder %s, which may be removed when the session ends. "
                "Pass out_dir or set %s to keep them.",
                self.out_dir,
                OUTPUT_ROOT_SETTING,
            )

    def claim(self, parameters: Mapping[str, object]) -> None:
        """Record the run parameters, failing if different ones are already recorded."""
        path = filesystem.join(self.out_dir, "parameters.json")
        requested_json = json.dumps(parameters, sort_keys=True)
        if not filesystem.exists(self.spark, path):
            filesystem.publish_text(self.spark, path, requested_json)
        elif (stored_json := filesystem.read_text(self.spark, path)) != requested_json:
            raise ValueError(
                f"{self.out_dir} holds a run with {stored_json}, not with {requested_json}"
            )

    def has(self, name: str) -> bool:
        """Return whether the named output has a committed version."""
        return self._folder(name).latest() is not None

    def path(self, name: str) -> str:
        """Return the path of the latest committed version of the named output."""
        path = self._folder(name).latest()
        if path is None:
            raise FileNotFoundError(
                f"No finished result named {name} in {self.out_dir}"
            )
        return path

    def table(self, name: str) -> DataFrame:
        """Read the latest committed version of the named table."""
        return self.spark.read.parquet(self.path(name))

    def model(self, name: str) -> PipelineModel:
        """Load the latest committed version of the named model."""
        return PipelineModel.load(self.path(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet, partitioned by the ``partition_by`` columns."""
        # Rebalancing limits the number of files per partition value but still splits skewed ones.
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        with self._folder(name).new_version() as path:
            rebalanced_df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def write_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write_table(name, builders[name]())

        return run_concurrently(
            self.spark, {name: partial(build_and_write, name) for name in builders}
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as a folder of CSV files, each with a header."""
        with self._folder(name).new_version() as path:
            write_csv_table(df, path)
        has_string_columns = any(data_type == "string" for _, data_type in df.dtypes)
        return read_csv_table(self.spark, path, df.schema, multiline=has_string_columns)

    def write_model(self, name: str, model: PipelineModel) -> PipelineModel:
        """Save a fitted model."""
        with self._folder(name).new_version() as path:
            model.save(path)
        return PipelineModel.load(path)

    def model_or_fit(
        self, name: str, fit: Callable[[], PipelineModel]
    ) -> PipelineModel:
        """Load the named model, or fit and save it if no committed version exists."""
        return self.model(name) if self.has(name) else self.write_model(name, fit())

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, filesystem.join(self.out_dir, name))
