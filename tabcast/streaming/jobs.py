"""Helpers for reading file streams and running streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from tabcast.sources import filesystem
from tabcast.sources.schemas import SCHEMAS
from tabcast.sources.tables import nans_to_null

# Per-type sentinels that never occur in real data. The reader fills missing columns with them.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "double": "-1.2345678987654321E308D",
    "string": "'(the file has no such column: 5f0c1d7e)'",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's session, its writers, and a function that reads its result."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Poll for new files at the given interval until the returned queries are stopped."""
        return [
            writer.trigger(processingTime=interval).start() for writer in self.writers
        ]

    def catch_up(self) -> DataFrame:
        """Process all available files, then stop and return the result."""
        with ExitStack() as cleanup:
            queries = []
            for writer in self.writers:
                queries.append(writer.trigger(availableNow=True).start())
                cleanup.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()
        return self.result()


def read_table_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the declared schema of table ``name``.

    If a column that the job uses is missing or named differently in a file, the stream fails before
    committing that batch. Replace the file with a corrected one and restart the job.
    """

    def with_sentinel_default(field: StructField) -> StructField:
        metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        }
        return StructField(field.name, field.dataType, metadata=metadata)

    def require_column(field: StructField) -> Column:
        is_missing = col(field.name) == expr(
            _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        )
        error_message = concat(
            "_metadata.file_path", lit(f" lacks the column {field.name}")
        )
        return when(is_missing, raise_error(error_message)).otherwise(col(field.name))

    reader = spark.readStream.schema(
        StructType(list(map(with_sentinel_default, SCHEMAS[name])))
    )
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(str(landing_dir), recursiveFileLookup=True)
    return nans_to_null(
        df.select([require_column(field).alias(field.name) for field in SCHEMAS[name]])
    )


def with_state_partitions(stream: DataFrame, num_partitions: int) -> DataFrame:
    """Return the stream in an isolated session with the given number of shuffle partitions.

    Spark keeps one state store per shuffle partition and commits each in every micro-batch, so jobs
    with small state should use few partitions. The caller's session is not modified.
    """
    spark = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Spark rejects SparkContext-level settings, which both sessions already share.
        with suppress(AnalysisException):
            new_session.conf.set(name, value)
    new_session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
    stream.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{new_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def build_checkpointed_writer(
    stream: DataFrame, out_dir: str, name: str
) -> DataStreamWriter:
    """Build a stream writer that checkpoints its offsets and state under ``out_dir``."""
    return stream.writeStream.option(
        "checkpointLocation", filesystem.join(out_dir, "progress", name)
    )


def append_to_table(stream: DataFrame, out_dir: str, name: str) -> StreamJob:
    """Append the stream to a Parquet table. The sink's metadata log hides uncommitted files."""
    spark = stream.sparkSession
    path = filesystem.join(out_dir, name)
    writer = (
        build_checkpointed_writer(stream, out_dir, name)
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(
        spark, [writer], lambda: spark.read.schema(stream.schema).parquet(path)
    )
