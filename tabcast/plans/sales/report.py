"""End-to-end sales report as a single job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, replace, var_pop

from tabcast.operators.broadcasting import fits_broadcast
from tabcast.operators.correlation import corr_matrix
from tabcast.operators.intervals import pooled_mean_ci
from tabcast.operators.joins import natural_star_join, union_by_name
from tabcast.operators.measures import group_sum, stack_measures
from tabcast.operators.outliers import bounds_of_profile
from tabcast.operators.profiling import describe_numeric
from tabcast.operators.ranking import flag_maximum
from tabcast.plans.registry import job
from tabcast.plans.sales.preparation import (
    NAME_COLUMNS,
    SalesTables,
    repair_sales,
    remove_outliers,
)
from tabcast.plans.sales.profiles import outlier_measures
from tabcast.plans.sales.revenue import INTERVAL_COLUMN_ALIASES, calendar_counts
from tabcast.session import run_concurrently
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.scratch import materialize, temporary_table

# Aliases that preserve the raw values of the two columns modified by repair_sales.
_RAW_COLUMN_ALIASES = {"item_price": "given_price", "item_cnt_day": "given_count"}
_REPAIRED_PREFIX = "mended_"


@job
def sales_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the raw tables and return the top month, shop-month and category-month by revenue.

    Writes ``profile`` and ``correlations`` for sales of catalog items, ``outlier_bounds``,
    ``revenue_totals`` for all three scopes, ``calendar_counts`` and ``seller_means``.
    """
    totals = write_report(
        SalesTables.read(spark, data_dir, NAME_COLUMNS), JobOutputs(spark, out_dir)
    )
    return totals.filter("is_best").drop("is_best")


def write_report(tables: SalesTables, outputs: JobOutputs) -> DataFrame:
    """Write all report sections and return the stored revenue totals.

    The sales are scanned five times: twice to repair prices, and once each for the profile and
    outlier bounds, the correlations, and all revenue metrics.
    """
    raw_columns = {alias: col(name) for name, alias in _RAW_COLUMN_ALIASES.items()}
    repaired_df = tables.listed(repair_sales(tables.sales.withColumns(raw_columns)))
    if fits_broadcast(tables.items):
        return _write_sections(outputs, tables, repaired_df)
    # The catalog join shuffles the sales, so materialize it once and reuse it for all sections.
    with temporary_table(repaired_df) as materialized_df:
        return _write_sections(outputs, tables, materialized_df)


def _write_sections(
    outputs: JobOutputs, tables: SalesTables, repaired_df: DataFrame
) -> DataFrame:
    measures = {
        _REPAIRED_PREFIX + name: expr for name, expr in outlier_measures().items()
    }
    raw_columns = {name: col(alias) for name, alias in _RAW_COLUMN_ALIASES.items()}
    sales_df = (
        repaired_df.withColumns(measures)
        .withColumns(raw_columns)
        .drop(*_RAW_COLUMN_ALIASES.values())
    )
    tasks = {
        "profile": partial(_write_profile, outputs, sales_df),
        "pairs": lambda: outputs.write_table(
            "correlations", corr_matrix(sales_df.drop(*measures))
        ),
        "revenue": partial(
            _write_revenue, outputs, tables, remove_outliers(repaired_df)
        ),
    }
    return run_concurrently(outputs.spark, tasks)["revenue"]


def _write_profile(outputs: JobOutputs, rows: DataFrame) -> None:
    profile = materialize(describe_numeric(rows))
    column_name = col("column_name")
    is_repaired = column_name.startswith(_REPAIRED_PREFIX)
    unprefixed_name = replace(column_name, lit(_REPAIRED_PREFIX))
    bounds = bounds_of_profile(
        profile.filter(is_repaired).withColumn("column_name", unprefixed_name)
    )
    raw_profile = profile.filter(~is_repaired)
    outputs.write_tables(
        {"profile": lambda: raw_profile, "outlier_bounds": lambda: bounds}
    )


def _write_revenue(
    outputs: JobOutputs, tables: SalesTables, clean: DataFrame
) -> DataFrame:
    month = "date_block_num"
    shop = "shop_id"
    category = "item_category_id"
    grouping_sets = [[month, shop], [month, category], ["sale_date"]]
    aggregated_df = materialize(
        clean.groupingSets(grouping_sets, month, shop, category, "sale_date").agg(
            count("*").alias("sales_rows"),
            F.sum("revenue").alias("revenue"),
            var_pop("revenue").alias("variance"),
        )
    )
    sections = {
        "revenue_totals": lambda: _aggregate_revenue_by_scope(aggregated_df, tables),
        "calendar_counts": lambda: calendar_counts(aggregated_df),
        "seller_means": lambda: _compute_group_means(aggregated_df),
    }
    return outputs.write_tables(sections)["revenue_totals"]


def _aggregate_revenue_by_scope(
    aggregated_df: DataFrame, tables: SalesTables
) -> DataFrame:
    """Sum monthly revenue overall, by shop and by category, flagging the maximum in each scope."""
    by_shop = natural_star_join(aggregated_df, [tables.shops])
    by_category = natural_star_join(aggregated_df, [tables.categories])
    scopes = {
        "month": by_shop.withColumn("group_name", lit("all")),
        "shop": by_shop.withColumnRenamed("shop_name", "group_name"),
        "category": by_category.withColumnRenamed("item_category_name", "group_name"),
    }
    combined_df = union_by_name(scopes, "scope")
    totals = group_sum(
        combined_df, ["scope", "date_block_num", "group_name"], ["revenue"]
    )
    return flag_maximum(totals, "revenue", within=["scope"])


def _compute_group_means(aggregated_df: DataFrame) -> DataFrame:
    group_columns = {"category": "item_category_id", "shop": "shop_id"}
    keys = ["scope", "group_id"]
    moments = ["sales_rows", "revenue", "variance"]
    partial_stats = stack_measures(aggregated_df, group_columns, *keys, moments).filter(
        col("group_id").isNotNull()
    )
    return pooled_mean_ci(partial_stats, keys, *moments).withColumnsRenamed(
        INTERVAL_COLUMN_ALIASES
    )
