"""Build the monthly time series of net units used by the sequence forecasters.

Series are built from raw sales: returns are netted against sales, and no outliers are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode_outer

from tabcast.operators import series
from tabcast.plans.registry import job
from tabcast.plans.sales.preparation import SHOP_ITEM
from tabcast.sources.tables import read_table

LAST_MONTH = 33
"""The latest full month of sales. Forecasts are for the month after it."""


def months_through(last_month: int) -> range:
    """Return the month indices from 0 through ``last_month``, inclusive."""
    return range(last_month + 1)


def build_monthly_series(
    keys: DataFrame, sales: DataFrame, last_month: int
) -> DataFrame:
    """Return each forecast key with its monthly net units in columns ``m_0``, ``m_1``, etc."""
    months = months_through(last_month)
    return series.series_for_keys(
        keys, sales, SHOP_ITEM, "date_block_num", "item_cnt_day", months
    )


@job
def monthly_count_pivot(
    spark: SparkSession,
    data_dir: str,
    last_month: int = LAST_MONTH,
    aggregate: str = "sum",
) -> DataFrame:
    """Pivot net units into one column per month, for each shop-item pair that has sales."""
    sales = read_table(spark, data_dir, "daily_sales")
    months = months_through(last_month)
    return series.pivot_sum(
        sales, SHOP_ITEM, "date_block_num", "item_cnt_day", months, aggregate
    )


@job
def forecast_key_history(
    spark: SparkSession, data_dir: str, last_month: int = LAST_MONTH
) -> DataFrame:
    """Return monthly net units for every forecast key, zero-filled where there are no sales."""
    keys = read_table(spark, data_dir, "forecast_keys")
    return build_monthly_series(
        keys, read_table(spark, data_dir, "daily_sales"), last_month
    )


@job
def sequence_windows(
    spark: SparkSession, data_dir: str, last_month: int = LAST_MONTH
) -> DataFrame:
    """Return each key's training input, label and forecast input, with one row per time step."""
    history = forecast_key_history(spark, data_dir, last_month)
    windows = series.sequence_windows(history, "id", months_through(last_month))
    return windows.select(
        "*", posexplode_outer("train_input").alias("step", "value")
    ).select(
        "id",
        col("step").cast("bigint").alias("step_no"),
        col("value").alias("train_input"),
        get("forecast_input", "step").alias("forecast_input"),
        "train_label",
    )
