"""Maintain a table of monthly unit totals, updated incrementally with each sales delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabcast.functions.values import nan_to_null
from tabcast.operators.measures import group_sum
from tabcast.plans.sales.preparation import MONTH_SHOP_ITEM
from tabcast.sources.schemas import BIGINT, DOUBLE, build_schema
from tabcast.sources.stored_totals import StoredTotals

_SCHEMA = build_schema(
    date_block_num=BIGINT,
    shop_id=BIGINT,
    item_id=BIGINT,
    item_cnt_month=DOUBLE,
    sales_rows=BIGINT,
)


def merge_sales_delivery(table_dir: str, delivery_id: str, sales: DataFrame) -> bool:
    """Merge raw daily sales into the monthly counts. Late-arriving rows update their own month.

    Idempotent: returns False and changes nothing if ``delivery_id`` was already merged. To recover
    from an interruption, replay the unacknowledged deliveries.
    """
    measures = {"item_cnt_month": nan_to_null("item_cnt_day"), "sales_rows": lit(1)}
    increments = group_sum(sales, MONTH_SHOP_ITEM, measures)
    return _open_monthly_totals(sales.sparkSession, table_dir).merge(
        delivery_id, increments
    )


def read_monthly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read net units and sales row counts per month, shop and item across all merged deliveries."""
    return _open_monthly_totals(spark, table_dir).read()


def _open_monthly_totals(spark: SparkSession, table_dir: str) -> StoredTotals:
    return StoredTotals(
        spark, str(table_dir), _SCHEMA, MONTH_SHOP_ITEM, "date_block_num"
    )
