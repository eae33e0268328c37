"""Read input tables using their declared schemas.

A data directory stores each table as ``<name>.parquet`` or ``<name>.csv``, either a single file or
a directory of files. Columns are matched by name, ignoring order, case and underscores.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabcast.functions.values import nan_to_null
from tabcast.sources import filesystem
from tabcast.sources.csv_files import read_csv_table
from tabcast.sources.schemas import COLUMN_ALIASES, SCHEMAS

# Only these tables can contain multiline text. CSV files for all other tables remain splittable.
_MULTILINE_TABLES = frozenset({"shops", "item_categories", "item_catalog"})


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a declared table, or a subset of its columns, converting NaN to null."""
    return nans_to_null(read_raw_table(spark, data_dir, name, columns))


def read_raw_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a declared table with NaN preserved, allowing predicate pushdown on double columns."""
    schema = SCHEMAS[name]
    if columns is not None:
        schema = StructType([schema[column] for column in columns])
    stem = filesystem.join(data_dir, name)
    if filesystem.exists(spark, f"{stem}.parquet"):
        source_df = _read_parquet(spark, f"{stem}.parquet")
    elif filesystem.exists(spark, f"{stem}.csv"):
        multiline = name in _MULTILINE_TABLES
        source_df = read_csv_table(
            spark, f"{stem}.csv", infer_types=False, multiline=multiline
        )
    else:
        raise FileNotFoundError(f"Neither {stem}.parquet nor {stem}.csv exists")
    return conform_to_schema(source_df, schema, name)


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select, rename and cast columns to match the schema. Raise ValueError if any are missing.

    Passing the schema to the Parquet reader would silently fill missing columns with nulls.
    """
    if df.schema == schema:
        return df
    column_lookup = {_normalize_column_name(column): column for column in df.columns}
    source_columns = {
        name: column_lookup.get(_normalize_column_name(name))
        or column_lookup.get(COLUMN_ALIASES.get(name))
        for name in schema.names
    }
    missing = [name for name, source in source_columns.items() if source is None]
    if missing:
        raise ValueError(f"Table {table_name} lacks the columns {', '.join(missing)}")
    return df.select(
        [
            col(source_columns[field.name]).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return (
        df.withColumns({name: nan_to_null(name) for name in float_cols})
        if float_cols
        else df
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Arrow inlines it in the plan, avoiding a job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, caching the schema until the path is modified because inference runs a job."""
    mtime = filesystem.get_modification_time(spark, path)
    reader = (
        spark.read.schema(_read_parquet_schema(spark, path, mtime))
        if mtime
        else spark.read
    )
    return reader.parquet(path)


@lru_cache(maxsize=256)
def _read_parquet_schema(spark: SparkSession, path: str, _version: int) -> StructType:
    return spark.read.parquet(path).schema


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()
