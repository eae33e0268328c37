"""Profile the retail tables before and during cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabcast.operators import profiling
from tabcast.operators.correlation import corr_matrix
from tabcast.operators.distributions import box_stats
from tabcast.operators.frequencies import Frequencies
from tabcast.operators.measures import stack_measures
from tabcast.operators.outliers import sigma_bounds, sigma_outliers
from tabcast.operators.ranking import head
from tabcast.plans.registry import job
from tabcast.plans.sales.preparation import (
    MONTH_SHOP_ITEM,
    NAME_COLUMNS,
    PRICE_LIMIT,
    SHOP_ITEM,
    SalesTables,
)
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.tables import read_table

RETAIL_TABLES = (
    "daily_sales",
    "forecast_keys",
    "item_categories",
    "item_catalog",
    "shops",
    "model_forecasts",
)
_NAME_AND_ID_COLUMNS = (
    "shop_name",
    "shop_id",
    "item_category_name",
    "item_name",
    "item_id",
)


@job
def sales_inputs_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_names: Sequence[str] = RETAIL_TABLES,
) -> DataFrame:
    """Profile the raw input tables: shape, types, missing values and summary statistics.

    Writes the ``profile`` and a five-row ``preview_<table>`` of each table.
    """
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    builders = {f"preview_{name}": partial(head, df) for name, df in tables.items()}
    builders["profile"] = partial(profiling.profile_tables, tables)
    return JobOutputs(spark, out_dir).write_tables(builders)["profile"]


@job
def joined_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and summary statistics for the sales joined to their dimensions."""
    return profiling.describe_numeric(
        SalesTables.read(spark, data_dir, NAME_COLUMNS).joined()
    )


@job
def sales_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between all numeric columns of the joined sales, including ids."""
    return corr_matrix(SalesTables.read(spark, data_dir).joined())


@job
def sales_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct shops, categories and items in the joined sales, by name and by id."""
    return profiling.distinct_values(
        _read_sold_pairs(spark, data_dir), _NAME_AND_ID_COLUMNS
    )


@job
def sales_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shops, categories and items with sales. Fewer names than ids means duplicate names."""
    return profiling.distinct_counts(
        _read_sold_pairs(spark, data_dir), _NAME_AND_ID_COLUMNS
    )


@job
def sales_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of shop, item, shop-item and month-shop-item keys in raw sales."""
    key_columns = {
        "shop": ["shop_id"],
        "item": ["item_id"],
        "shop_item": SHOP_ITEM,
        "month_shop_item": MONTH_SHOP_ITEM,
    }
    sales = read_table(spark, data_dir, "daily_sales")
    return profiling.approximate_distinct_counts(sales, key_columns)


@job
def sales_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each numeric column of the raw sales."""
    sales = read_table(spark, data_dir, "daily_sales")
    return profiling.approximate_quartiles(sales, profiling.numeric_columns(sales))


def outlier_measures() -> dict[str, Column]:
    """Return the price and count expressions for outlier analysis of the repaired sales.

    Price outliers are removed first, so the count is null unless the price is below its limit.
    """
    price = col("item_price")
    return {
        "item_price": price,
        "item_cnt_day": when(price < PRICE_LIMIT, col("item_cnt_day")),
    }


@job
def sales_sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds for price and count: three standard deviations around the mean."""
    return sigma_bounds(SalesTables.read(spark, data_dir).mended(), outlier_measures())


@job
def sales_sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repaired rows whose price or count is over three standard deviations above the mean."""
    tables = SalesTables.read(spark, data_dir)
    return sigma_outliers(
        tables.mended().select(tables.sales.columns), outlier_measures()
    )


@job
def sales_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the repaired prices and counts."""
    repaired = SalesTables.read(spark, data_dir).mended()
    values = stack_measures(repaired, outlier_measures(), "measure", "value")
    return box_stats(Frequencies.count(values, "value", ["measure"]))


def _read_sold_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop-item pairs with sales, deduplicating first to join dimensions once per pair."""
    tables = SalesTables.read(spark, data_dir, NAME_COLUMNS)
    return tables.listed(tables.sales.select(*SHOP_ITEM).distinct())
