"""Ingest delivered CSV files into typed tables and export the item catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabcast.functions.dates import parse_date
from tabcast.operators.broadcasting import broadcast_if_small
from tabcast.plans.registry import job
from tabcast.sources.csv_lines import infer_column_types, parse_lines
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.schemas import SCHEMAS
from tabcast.sources.scratch import temporary_table
from tabcast.sources.tables import read_table


@job
def sales_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the sales feed and return each line's ``status``, with parsed values if ``ok``.

    Writes valid rows to ``accepted``, and ``malformed`` and ``bad_date`` lines to ``quarantine``.
    """
    schema = SCHEMAS["daily_sales"]
    lines = read_table(spark, data_dir, "csv_lines").filter(col("feed") == "sales")
    status = (
        when(col("is_malformed"), "malformed")
        .when(col("sale_date").isNotNull() & col("date").isNull(), "bad_date")
        .otherwise("ok")
    )
    parsed = (
        parse_lines(lines, schema)
        .withColumn("date", parse_date("sale_date"))
        .withColumns({"status": status, "sale_date": col("date")})
    )
    return _write_valid_and_rejected(
        JobOutputs(spark, out_dir), parsed, ["line_id"], schema.names
    )


@job
def passenger_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest both passenger feeds and return each line's ``status``, with parsed values if ``ok``.

    Writes valid rows from both feeds to ``accepted``, with a null label for test passengers, and
    ``malformed`` lines to ``quarantine``.
    """
    lines = read_table(spark, data_dir, "csv_lines")
    train, test = (
        parse_lines(lines.filter(col("feed") == feed), SCHEMAS[f"passengers_{feed}"])
        for feed in ("train", "test")
    )
    status = when(col("is_malformed"), "malformed").otherwise("ok")
    parsed = train.unionByName(test, allowMissingColumns=True).withColumn(
        "status", status
    )
    value_cols = SCHEMAS["passengers_train"].names
    return _write_valid_and_rejected(
        JobOutputs(spark, out_dir), parsed, ["line_id", "feed"], value_cols
    )


@job
def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to help detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "csv_lines"))


@job
def catalog_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write items with their category names to the ``catalog`` CSV and read it back."""
    items = read_table(spark, data_dir, "item_catalog")
    categories = read_table(spark, data_dir, "item_categories")
    enriched = items.join(broadcast_if_small(categories), "item_category_id", "left")
    catalog = enriched.select(*items.columns, "item_category_name")
    return JobOutputs(spark, out_dir).write_csv("catalog", catalog)


def _write_valid_and_rejected(
    outputs: JobOutputs,
    parsed: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Write valid and rejected lines to separate tables and return the union of those tables."""
    is_ok = col("status") == "ok"
    diagnostic_cols = ["status", "file_name", "line_no", "line_text"]
    # Lines are parsed once; after that, only rejected lines need their raw text.
    pruned = parsed.withColumn("line_text", when(~is_ok, col("line_text")))
    with temporary_table(
        pruned.select(*id_cols, *value_cols, *diagnostic_cols)
    ) as lines:
        stored = outputs.write_tables(
            {
                "accepted": lambda: lines.filter(is_ok).select(*id_cols, *value_cols),
                "quarantine": lambda: lines.filter(~is_ok).select(
                    *id_cols, *diagnostic_cols
                ),
            }
        )
    accepted = stored["accepted"].select(
        *id_cols, lit("ok").alias("status"), *value_cols
    )
    rejected = stored["quarantine"].select(*id_cols, "status")
    return accepted.unionByName(rejected, allowMissingColumns=True)
