"""Cleaning rules for the raw daily sales.

1. Join: keep only rows whose shop, item and item category exist in the dimension tables.
2. Repair: replace a negative price with the mean positive price for its month, shop and item, or
   null if there is none. Clip a negative count, which represents a return, to 0.
3. Remove outliers: keep only rows whose price and count are below their limits.

The dimension joins depend only on shop and item, so they give the same result at any stage. They
run last, where they process fewer rows.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tabcast.functions.values import all_not_null, clip_negatives
from tabcast.operators.cleaning import impute_negatives_by_group, trim_outliers
from tabcast.operators.joins import natural_star_join
from tabcast.sources.tables import nans_to_null, read_raw_table, read_table

PRICE_LIMIT = 100_000
COUNT_LIMIT = 1_000
SHOP_ITEM = ("shop_id", "item_id")
MONTH_SHOP_ITEM = ("date_block_num", *SHOP_ITEM)
NAME_COLUMNS = ("shop_name", "item_name", "item_category_name")

CLEAN_COLUMNS = (
    "sale_date",
    *MONTH_SHOP_ITEM,
    "item_category_id",
    "item_price",
    "item_cnt_day",
    "revenue",
)

_DIMENSION_TABLES = ("shops", "item_catalog", "item_categories")


@dataclass(frozen=True)
class SalesTables:
    """The daily sales fact table, which may contain NaN, and its three dimension tables."""

    sales: DataFrame
    shops: DataFrame
    items: DataFrame
    categories: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, name_columns: Collection[str] = ()
    ) -> SalesTables:
        """Read the four tables. Dimensions keep only their ids and the requested ``NAME_COLUMNS``.

        Name columns dominate a dimension's size, which determines whether it can be broadcast.
        """
        drop_columns = [name for name in NAME_COLUMNS if name not in name_columns]
        dimensions = (
            read_table(spark, data_dir, name).drop(*drop_columns)
            for name in _DIMENSION_TABLES
        )
        return cls(read_raw_table(spark, data_dir, "daily_sales"), *dimensions)

    def listed(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the shop, item and category dimensions."""
        return natural_star_join(df, [self.shops, self.items, self.categories])

    def joined(self) -> DataFrame:
        """Return the uncleaned sales joined to the dimensions, with NaN converted to null."""
        return self.listed(nans_to_null(self.sales))

    def mended(self) -> DataFrame:
        """Return the repaired sales joined to the dimensions, before outlier removal."""
        return self.listed(repair_sales(self.sales))

    def clean(self) -> DataFrame:
        """Return the cleaned sales, with ``revenue``."""
        return self.listed(remove_outliers(repair_sales(self.sales)))

    def monthly(self) -> DataFrame:
        """Return the cleaned sales aggregated by month, shop and item."""
        return self.listed(clean_monthly_totals(self.sales))


def repair_sales(sales: DataFrame) -> DataFrame:
    """Impute negative prices and clip negative counts to 0. No rows are dropped."""
    repaired = nans_to_null(
        impute_negatives_by_group(sales, "item_price", MONTH_SHOP_ITEM)
    )
    return repaired.withColumn("item_cnt_day", clip_negatives("item_cnt_day"))


def remove_outliers(repaired: DataFrame) -> DataFrame:
    """Remove the rows with an out-of-range or missing price or count, and add ``revenue``."""
    filtered = trim_outliers(
        repaired, {"item_price": PRICE_LIMIT, "item_cnt_day": COUNT_LIMIT}
    )
    return filtered.withColumn("revenue", col("item_price") * col("item_cnt_day"))


def clean_monthly_totals(sales: DataFrame) -> DataFrame:
    """Compute ``item_cnt_month``, ``revenue`` and ``sales_rows`` per month, shop and item.

    Equivalent to aggregating ``remove_outliers(repair_sales(sales))``, but with one scan, one
    shuffle and no join. All negative prices in a group get the same imputed value, so those rows
    can be summed separately and multiplied by that price afterwards.
    """
    price = col("item_price")
    units = clip_negatives("item_cnt_day")
    is_valid = (price >= 0) & (price < PRICE_LIMIT) & (units < COUNT_LIMIT)
    needs_repair = (price < 0) & (units < COUNT_LIMIT)
    repaired_price = avg(when(price > 0, price))

    def sum_if(condition: Column, value: Column | int) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    def include_if_repaired(amount: Column) -> Column:
        return when(repaired_price < PRICE_LIMIT, amount).otherwise(0)

    mispriced_units = sum_if(needs_repair, units)
    totals = {
        "item_cnt_month": sum_if(is_valid, units)
        + include_if_repaired(mispriced_units),
        "revenue": sum_if(is_valid, price * units)
        + include_if_repaired(repaired_price * mispriced_units),
        "sales_rows": sum_if(is_valid, 1)
        + include_if_repaired(sum_if(needs_repair, 1)),
    }
    return (
        nans_to_null(sales.filter(all_not_null(MONTH_SHOP_ITEM)))
        .groupBy(*MONTH_SHOP_ITEM)
        .agg(*(amount.alias(name) for name, amount in totals.items()))
        .filter(col("sales_rows") > 0)
    )
