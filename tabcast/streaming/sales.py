"""Streaming jobs over daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tabcast.functions.values import clip_negatives
from tabcast.operators.broadcasting import broadcast_if_small
from tabcast.operators.joins import prune_to_keys
from tabcast.operators.measures import group_sum
from tabcast.plans.forecasting.history import LAST_MONTH
from tabcast.plans.sales.preparation import (
    COUNT_LIMIT,
    MONTH_SHOP_ITEM,
    PRICE_LIMIT,
    SHOP_ITEM,
)
from tabcast.sources import filesystem
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.schemas import BIGINT, DOUBLE, build_schema
from tabcast.sources.stored_totals import StoredTotals
from tabcast.streaming.jobs import (
    StreamJob,
    append_to_table,
    build_checkpointed_writer,
    with_state_partitions,
)

# Prices and daily counts above these thresholds are flagged as outliers for review.
PRICE_OUTLIER_THRESHOLD = 6080.0
COUNT_OUTLIER_THRESHOLD = 9.0


def track_shop_revenue(
    sales: DataFrame, shops: DataFrame, out_dir: str, state_partitions: int = 8
) -> StreamJob:
    """Maintain ``shop_month_revenue`` and append invalid rows to ``quarantine``.

    Negative prices are quarantined rather than imputed, since the rows needed for imputation may
    not have arrived yet. State is one row per shop and month, so each micro-batch can write the
    complete result. ``state_partitions`` is fixed on the first run.
    """
    sales = with_state_partitions(sales, state_partitions)
    price = col("item_price")
    count = col("item_cnt_day")
    reason = (
        when(col("is_listed").isNull(), "unlisted_shop")
        .when(col("date_block_num").isNull(), "no_month")
        .when(price.isNull() | (price < 0) | (price >= PRICE_LIMIT), "bad_price")
        .when(count.isNull() | (count >= COUNT_LIMIT), "bad_count")
    )
    shop_lookup = broadcast_if_small(
        shops.select("shop_id", lit(True).alias("is_listed"))
    )
    flagged_df = sales.join(shop_lookup, "shop_id", "left").withColumn("reason", reason)
    revenue = F.sum(price * clip_negatives(count))
    totals = (
        flagged_df.filter(col("reason").isNull())
        .groupBy("date_block_num", "shop_id")
        .agg(F.count("*").alias("sales_rows"), revenue.alias("revenue"))
    )
    invalid_df = flagged_df.filter(col("reason").isNotNull()).select(
        "reason", *sales.columns
    )
    outputs = JobOutputs(sales.sparkSession, out_dir)
    name = "shop_month_revenue"

    def add_shop_names(batch_df: DataFrame) -> DataFrame:
        enriched_df = batch_df.join(shops, "shop_id", "left")
        return enriched_df.select(
            "date_block_num", "shop_id", "shop_name", "sales_rows", "revenue"
        )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        outputs.write_table(name, add_shop_names(batch_df))

    def read_result() -> DataFrame:
        if outputs.has(name):
            return outputs.table(name)
        return add_shop_names(outputs.spark.createDataFrame([], totals.schema))

    writer = (
        build_checkpointed_writer(totals, out_dir, name)
        .outputMode("complete")
        .foreachBatch(write_batch)
    )
    quarantine_job = append_to_table(invalid_df, out_dir, "quarantine")
    return StreamJob(outputs.spark, [writer, *quarantine_job.writers], read_result)


def collect_unusual_sales(
    sales: DataFrame,
    shops: DataFrame,
    items: DataFrame,
    out_dir: str,
    price_limit: float = PRICE_OUTLIER_THRESHOLD,
    count_limit: float = COUNT_OUTLIER_THRESHOLD,
) -> StreamJob:
    """Append rows over the price or count limit to ``unusual_sales``, with shop and item names."""
    high_price = col("item_price") > price_limit
    high_count = col("item_cnt_day") > count_limit
    reason = (
        when(high_price & high_count, "both")
        .when(high_price, "price")
        .otherwise("count")
    )
    outliers_df = (
        sales.filter(high_price | high_count)
        .join(broadcast_if_small(shops), "shop_id", "left")
        .join(broadcast_if_small(items), "item_id", "left")
        .select(reason.alias("reason"), *sales.columns, "shop_name", "item_name")
    )
    return append_to_table(outliers_df, out_dir, "unusual_sales")


def track_forecast_inputs(
    sales: DataFrame, keys: DataFrame, out_dir: str, last_month: int = LAST_MONTH
) -> StreamJob:
    """Maintain ``forecast_inputs``: monthly net units per key over the forecast's input window.

    State per key and month is too large to duplicate in a state store. The output table is the
    only state, and each micro-batch is merged into it idempotently by batch ID.
    """
    stored_totals = StoredTotals(
        sales.sparkSession,
        filesystem.join(out_dir, "forecast_inputs"),
        build_schema(id=BIGINT, date_block_num=BIGINT, item_cnt_month=DOUBLE),
        keys=["id", "date_block_num"],
        period="date_block_num",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        pruned_df = prune_to_keys(batch_df, keys, SHOP_ITEM)
        units = group_sum(
            pruned_df, MONTH_SHOP_ITEM, {"item_cnt_month": "item_cnt_day"}
        )
        stored_totals.merge(
            f"batch-{batch_id}", units.join(keys, list(SHOP_ITEM)).drop(*SHOP_ITEM)
        )

    history_df = sales.filter(col("date_block_num").between(1, last_month))
    writer = build_checkpointed_writer(
        history_df, out_dir, "forecast_inputs"
    ).foreachBatch(merge_batch)
    return StreamJob(stored_totals.spark, [writer], stored_totals.read)
