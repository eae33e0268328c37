"""Revenue aggregations over the cleaned sales, by period, shop, item and category."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit

from tabcast.functions.dates import date_parts, parse_date
from tabcast.operators.intervals import group_mean_bootstrap, group_mean_ci
from tabcast.operators.measures import group_sum, stack_measures
from tabcast.operators.ranking import flag_maximum, top_group, top_group_rows
from tabcast.plans.registry import job
from tabcast.plans.sales.preparation import CLEAN_COLUMNS, MONTH_SHOP_ITEM, SalesTables

INTERVAL_COLUMN_ALIASES = {"row_count": "sales_rows", "mean_value": "mean_revenue"}

_GROUP_KEYS = ["scope", "group_id"]


@job
def monthly_item_rollup(
    spark: SparkSession, data_dir: str, aggregate: str = "sum"
) -> DataFrame:
    """Aggregate cleaned units and revenue by month, shop and item, omitting months with no sales.

    ``aggregate`` names the Spark aggregate function to apply, such as ``mean`` or ``max``.
    """
    tables = SalesTables.read(spark, data_dir)
    if aggregate == "sum":
        return tables.monthly().select(*MONTH_SHOP_ITEM, "item_cnt_month", "revenue")
    grouped = tables.clean().dropna(subset=MONTH_SHOP_ITEM).groupBy(*MONTH_SHOP_ITEM)
    return grouped.agg(
        call_function(aggregate, "item_cnt_day").alias("item_cnt_month"),
        call_function(aggregate, "revenue").alias("revenue"),
    )


def revenue_totals(
    spark: SparkSession, data_dir: str, name_columns: Sequence[str] = ()
) -> DataFrame:
    """Sum revenue and count rows by month and ``name_columns``, flagging the top-revenue group."""
    clean_df = SalesTables.read(spark, data_dir, name_columns).clean()
    measures = {"revenue": "revenue", "sales_rows": lit(1)}
    return flag_maximum(
        group_sum(clean_df, ["date_block_num", *name_columns], measures), "revenue"
    )


@job
def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by month and flag the top month."""
    return revenue_totals(spark, data_dir)


@job
def shop_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by month and shop name and flag the top pair. Same-named shops are combined."""
    return revenue_totals(spark, data_dir, ["shop_name"])


@job
def category_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by month and category name and flag the top pair."""
    return revenue_totals(spark, data_dir, ["item_category_name"])


def calendar_counts(daily_df: DataFrame) -> DataFrame:
    """Sum ``sales_rows`` by year, month of year and day of month, ignoring invalid dates."""
    parsed_df = daily_df.withColumn("date", parse_date("sale_date"))
    date_parts_df = stack_measures(
        parsed_df, date_parts("date"), "calendar_unit", "unit_value", ["sales_rows"]
    )
    return group_sum(date_parts_df, ["calendar_unit", "unit_value"], ["sales_rows"])


@job
def sales_calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned sales rows by year, month of year and day of month."""
    clean_df = SalesTables.read(spark, data_dir).clean()
    return calendar_counts(group_sum(clean_df, ["sale_date"], {"sales_rows": lit(1)}))


@job
def mean_revenue_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean revenue per cleaned row by category and by shop, with a 95% normal CI."""
    scoped_df = _explode_scopes(SalesTables.read(spark, data_dir).clean())
    return group_mean_ci(scoped_df, _GROUP_KEYS, "revenue").withColumnsRenamed(
        INTERVAL_COLUMN_ALIASES
    )


@job
def mean_revenue_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean revenue per cleaned row by category and by shop, with a 95% bootstrap CI."""
    scoped_df = _explode_scopes(SalesTables.read(spark, data_dir).clean())
    return group_mean_bootstrap(scoped_df, _GROUP_KEYS, "revenue").withColumnsRenamed(
        INTERVAL_COLUMN_ALIASES
    )


@job
def best_seller_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows for the top category and the top shop by mean revenue per row."""
    scoped_df = _explode_scopes(SalesTables.read(spark, data_dir).clean())
    top_rows_df = top_group_rows(
        scoped_df, _GROUP_KEYS, "revenue", "mean", within=["scope"]
    )
    return top_rows_df.select("scope", *CLEAN_COLUMNS)


@job
def best_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows for the month with the highest revenue."""
    tables = SalesTables.read(spark, data_dir)
    top_month_df = top_group(tables.clean(), ["date_block_num"], "revenue")
    # Each month is cleaned independently, so filter first to avoid reading the other months.
    is_top_month = col("date_block_num").isin(
        [row.date_block_num for row in top_month_df.collect()]
    )
    return (
        replace(tables, sales=tables.sales.filter(is_top_month))
        .clean()
        .select(*CLEAN_COLUMNS)
    )


def _explode_scopes(clean_df: DataFrame) -> DataFrame:
    """Emit each row once per scope (category and shop) so both can be aggregated in one pass."""
    scope_columns = {"category": "item_category_id", "shop": "shop_id"}
    return stack_measures(clean_df, scope_columns, *_GROUP_KEYS, keep=CLEAN_COLUMNS)
