"""Apply manually maintained corrections to the daily sales.

Sales rows have no primary key, so a correction applies to all rows matching its date string, shop
and item. A ``drop`` deletes those rows. Otherwise the latest ``patch`` sets their price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, when

from tabcast.functions.values import all_not_null
from tabcast.operators.broadcasting import broadcast_if_small
from tabcast.operators.cleaning import drop_rows, patch_cells
from tabcast.operators.joins import prune_to_keys
from tabcast.plans.registry import job
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.scratch import materialize
from tabcast.sources.tables import read_table

CORRECTION_KEYS = ["sale_date", "shop_id", "item_id"]


def remove_dropped_rows(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Remove the sales rows that match a ``drop`` correction."""
    return drop_rows(sales, corrections.filter(_is_drop()), CORRECTION_KEYS)


def apply_corrections(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the corrected sales, with the ``correction_id`` of the patch that set a row's price.

    Idempotent: applying the same corrections to the result changes nothing.
    """
    updates = _aggregate_corrections(corrections).withColumnRenamed(
        "winning_patch", "correction_id"
    )
    if "correction_id" not in sales.columns:
        sales = sales.withColumn("correction_id", lit(None).cast("bigint"))
    patched = patch_cells(
        sales.withColumn("is_dropped", lit(False)), updates, CORRECTION_KEYS
    )
    return patched.filter(~col("is_dropped")).select(sales.columns)


def audit_corrections(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the ``matched_rows`` count and ``status`` of each correction.

    The status is the first that applies: ``unusable`` (incomplete or of an unknown kind),
    ``unmatched``, ``overridden`` (a patch superseded by a drop or a newer patch) or ``applied``.
    """
    match_counts = (
        prune_to_keys(sales, corrections, CORRECTION_KEYS)
        .groupBy(*CORRECTION_KEYS)
        .agg(count("*").alias("matched_rows"))
    )
    targets = broadcast_if_small(
        materialize(
            _aggregate_corrections(corrections).join(match_counts, CORRECTION_KEYS)
        )
    )
    is_active_patch = ~col("is_dropped") & (
        col("correction_id") == col("winning_patch")
    )
    is_valid = all_not_null(CORRECTION_KEYS) & (_is_drop() | _is_patch())
    status = (
        when(~is_valid, "unusable")
        .when(col("matched_rows") == 0, "unmatched")
        .when(_is_drop() | is_active_patch, "applied")
        .otherwise("overridden")
    )
    return (
        corrections.join(targets, CORRECTION_KEYS, "left")
        .fillna(0, ["matched_rows"])
        .select("correction_id", "fix_kind", "matched_rows", status.alias("status"))
    )


@job
def sales_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of each correction, as a dry run before merging."""
    return audit_corrections(
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "sales_corrections"),
    )


@job
def sales_corrections_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the corrections into a new copy of the sales.

    Writes ``corrected_sales`` and ``corrections_audit``. The input tables are not modified.
    """
    sales = read_table(spark, data_dir, "daily_sales")
    corrections = read_table(spark, data_dir, "sales_corrections")
    written = JobOutputs(spark, out_dir).write_tables(
        {
            "corrected_sales": lambda: apply_corrections(sales, corrections),
            "corrections_audit": lambda: audit_corrections(sales, corrections),
        }
    )
    return written["corrected_sales"]


def _aggregate_corrections(corrections: DataFrame) -> DataFrame:
    """Aggregate corrections to their net effect, one row per join key, to avoid join fan-out."""
    patch_id = when(_is_patch(), col("correction_id"))
    return corrections.groupBy(*CORRECTION_KEYS).agg(
        bool_or(_is_drop()).alias("is_dropped"),
        F.max(patch_id).alias("winning_patch"),
        max_by("new_price", patch_id).alias("item_price"),
    )


def _is_drop() -> Column:
    return col("fix_kind").eqNullSafe("drop")


def _is_patch() -> Column:
    return col("fix_kind").eqNullSafe("patch") & col("new_price").isNotNull()
