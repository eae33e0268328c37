"""Data quality checks for the daily sales, and the job that publishes the cleaned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tabcast.functions.dates import month_number, parse_date
from tabcast.operators.broadcasting import broadcast_if_small
from tabcast.operators.cleaning import peer_means
from tabcast.operators.measures import tag_rows
from tabcast.plans.registry import job
from tabcast.plans.sales.preparation import (
    CLEAN_COLUMNS,
    COUNT_LIMIT,
    MONTH_SHOP_ITEM,
    NAME_COLUMNS,
    PRICE_LIMIT,
    SHOP_ITEM,
    SalesTables,
    repair_sales,
)
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.tables import nans_to_null, read_table

FIRST_YEAR = 2021
"""January of this year is month 0."""


@job
def sales_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the sales to the shop, item and category dimensions."""
    return SalesTables.read(spark, data_dir, NAME_COLUMNS).joined()


@job
def negative_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined sales rows with a negative price or count, once per ``reason``."""
    tables = SalesTables.read(spark, data_dir, ["shop_name", "item_category_name"])
    reasons = {
        "negative_price": col("item_price") < 0,
        "negative_count": col("item_cnt_day") < 0,
    }
    negative_df = nans_to_null(tag_rows(tables.sales, reasons, "reason"))
    return tables.listed(negative_df).select(
        *negative_df.columns, "shop_name", "item_category_name"
    )


@job
def negative_price_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each joined sales row that has a negative price, along with its imputed price."""
    tables = SalesTables.read(spark, data_dir)
    means_df = peer_means(tables.sales, "item_price", MONTH_SHOP_ITEM)
    negative_df = tables.listed(
        nans_to_null(tables.sales.filter(col("item_price") < 0))
    )
    return negative_df.join(
        broadcast_if_small(means_df), list(MONTH_SHOP_ITEM), "left"
    ).select(
        *tables.sales.columns,
        coalesce("peer_count", lit(0)).alias("peer_count"),
        col("peer_mean").alias("repaired_price"),
    )


@job
def negative_price_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined sales rows used to impute negative prices, along with the imputed price."""
    tables = SalesTables.read(spark, data_dir)
    means_df = peer_means(tables.sales, "item_price", MONTH_SHOP_ITEM)
    positive_df = nans_to_null(tables.sales).filter(col("item_price") > 0)
    peers_df = positive_df.join(broadcast_if_small(means_df), list(MONTH_SHOP_ITEM))
    repaired_price = col("peer_mean").alias("repaired_price")
    return tables.listed(peers_df).select(*tables.sales.columns, repaired_price)


@job
def sales_date_validation(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Validate each date string against the day-first format and its ``date_block_num``."""
    status = (
        when(coalesce("sale_date", lit("")) == "", "missing")
        .when(col("parsed_date").isNull(), "invalid")
        .when(col("date_block_num") == col("date_month"), "ok")
        .otherwise("other_month")
    )
    return (
        read_table(spark, data_dir, "daily_sales")
        .groupBy("sale_date", "date_block_num")
        .agg(F.count("*").alias("sales_rows"))
        .withColumn("parsed_date", parse_date("sale_date"))
        .withColumn("date_month", month_number("parsed_date", first_year))
        .withColumn("status", status)
        .select(
            "sale_date",
            "date_block_num",
            "parsed_date",
            "date_month",
            "status",
            "sales_rows",
        )
    )


def date_report(sales_df: DataFrame, parsed_date: Column) -> DataFrame:
    """Return one row with the total row count and the count of null or invalid sale dates."""
    date_counts_df = sales_df.groupBy("sale_date").count()
    return date_counts_df.agg(
        _sum_where(lit(True), "count").alias("sales_rows"),
        _sum_where(parsed_date.isNull(), "count").alias("invalid_dates"),
    )


@job
def sales_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped or modified by each join and cleaning stage, and those remaining."""
    counts_df = _compute_audit_counts(SalesTables.read(spark, data_dir))
    is_matched = col("category_listed") & col("shop_listed")
    matched_count = _sum_where(is_matched, "rows")
    # Each entry is (stage, rows remaining, rows modified). Only stages that modify rows set the last.
    stages = [
        ("raw", _sum_where(lit(True), "rows"), None),
        ("item", _sum_where(col("item_listed"), "rows"), None),
        ("category", _sum_where(col("category_listed"), "rows"), None),
        ("shop", matched_count, None),
        ("price_repair", matched_count, _sum_where(is_matched, "repaired")),
        ("count_floor", matched_count, _sum_where(is_matched, "floored")),
        ("price_trim", _sum_where(is_matched, "price_kept"), None),
        ("count_trim", _sum_where(is_matched, "both_kept"), None),
    ]
    stage_structs, prev_remaining = [], stages[0][1]
    for stage_no, (stage, remaining, modified) in enumerate(stages):
        stage_structs.append(
            struct(
                lit(stage_no).cast("bigint").alias("stage_no"),
                lit(stage).alias("stage"),
                (prev_remaining - remaining if modified is None else modified).alias(
                    "rows_affected"
                ),
                remaining.alias("rows_left"),
            )
        )
        prev_remaining = remaining
    return counts_df.agg(array(*stage_structs).alias("stages")).select(inline("stages"))


@job
def sales_clean_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the cleaned sales with parsed dates and revenue.

    Writes ``clean_sales`` and its ``date_report``. Rows with an invalid date are kept with a null
    date. ``partition_by`` enables partition pruning, e.g. by month, but requires a full shuffle.
    """
    clean_df = SalesTables.read(spark, data_dir).clean().select(*CLEAN_COLUMNS)
    outputs = JobOutputs(spark, out_dir)
    parsed_df = clean_df.withColumn("sale_date", parse_date("sale_date"))
    stored_df = outputs.write_table("clean_sales", parsed_df, partition_by)
    outputs.write_table("date_report", date_report(stored_df, col("sale_date")))
    return stored_df


def _compute_audit_counts(tables: SalesTables) -> DataFrame:
    """Count repaired and retained rows per shop and item, and flag which dimensions match."""
    price = col("item_price")
    count = col("item_cnt_day")
    flagged_df = tables.sales.withColumns({"repaired": price < 0, "floored": count < 0})

    def add_match_flag(dimension_df: DataFrame, flag_column: str) -> DataFrame:
        return broadcast_if_small(dimension_df.withColumn(flag_column, lit(True)))

    return (
        repair_sales(flagged_df)
        .groupBy(*SHOP_ITEM)
        .agg(
            F.count("*").alias("rows"),
            count_if("repaired").alias("repaired"),
            count_if("floored").alias("floored"),
            count_if(price < PRICE_LIMIT).alias("price_kept"),
            count_if((price < PRICE_LIMIT) & (count < COUNT_LIMIT)).alias("both_kept"),
        )
        .join(add_match_flag(tables.items, "item_listed"), "item_id", "left")
        .join(
            add_match_flag(tables.categories, "category_listed"),
            "item_category_id",
            "left",
        )
        .join(add_match_flag(tables.shops, "shop_listed"), "shop_id", "left")
    )


def _sum_where(condition: Column, column: str) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))
