"""CSV I/O in the common dialect: header row, double quotes escaped by doubling, empty as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults would alter string values: they escape with a backslash, trim whitespace on
# write, and treat a NUL inside quotes as an escape character on read.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = ",",
    infer_types: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or folder, failing on malformed records instead of returning nulls.

    Without a schema, types are inferred from all values, or left as strings if ``infer_types`` is
    false. ``multiline`` allows line breaks inside quoted fields. Disable it when there are none,
    so that Spark can split a large file across tasks.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=sep, multiLine=multiline, mode="FAILFAST"
    )
    if schema is None:
        return reader.csv(path, inferSchema=infer_types)
    return reader.csv(path, schema=schema, enforceSchema=False)


def write_csv_table(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write CSV files with headers to a new folder. Empty strings are written the same as nulls."""
    df.write.options(**_CSV_OPTIONS, sep=sep, emptyValue="").csv(path)
