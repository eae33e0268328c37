"""Persist intermediate results to shared storage so they survive executor loss.

The location is configured by ``spark.checkpoint.dir``. Only local-mode sessions may leave it unset;
they fall back to a temporary directory that is removed when the process exits.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabcast.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage, setting it up if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        elif configured_dir and not filesystem.is_child(
            spark, current_dir, configured_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the scratch directory."""
    return filesystem.join(get_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a Parquet table that lives as long as the scratch directory.

    The returned table is much smaller than a checkpoint and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Yield the DataFrame as a temporary Parquet table that is deleted on exit.

    Useful for a large result that is read by several actions, each needing only a few columns.
    """
    spark = df.sparkSession
    with filesystem.temporary_subfolder(spark, get_scratch_dir(spark)) as path:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)


def _create_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tabcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
