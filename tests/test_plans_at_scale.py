"""Tests for the physical plan properties that determine whether jobs scale to large data."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, repeat

from tabcast.operators.broadcasting import BROADCAST_LIMIT_KEY, fits_broadcast
from tabcast.operators.cleaning import drop_rows, patch_cells, impute_negatives_by_group
from tabcast.operators.correlation import corr_matrix
from tabcast.operators.frequencies import Frequencies
from tabcast.operators.imputation import impute_by_group
from tabcast.operators.joins import natural_star_join, restrict_to_domain
from tabcast.operators.ranking import top_group_rows
from tabcast.plans.forecasting import history
from tabcast.plans.passengers import evaluation, features
from tabcast.plans.sales import quality, report, revenue
from tabcast.plans.sales.preparation import NAME_COLUMNS, SalesTables
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.scratch import materialize
from tests.support import (
    NO_BROADCAST_CONF,
    get_executed_plan,
    get_sample_data_dir,
    settings,
    write_data,
)


@pytest.fixture
def data_dir():
    return get_sample_data_dir("sf0.001")


def count_shuffles(plan):
    return len(re.findall(r"[- ]Exchange ", plan))


def test_fits_broadcast_measures_bytes_not_rows(spark):
    small_df = spark.range(100_000).filter(col("id") < 10)
    with settings(spark, {BROADCAST_LIMIT_KEY: "10000"}):
        assert fits_broadcast(small_df)
        assert not fits_broadcast(small_df.withColumn("text", repeat(lit("x"), 2000)))
        assert not fits_broadcast(spark.range(100_000))
    with settings(spark, NO_BROADCAST_CONF):
        assert not fits_broadcast(small_df)


def test_compressed_catalog_is_broadcast_only_when_long_names_are_pruned(
    spark, tmp_path
):
    data_dir = write_data(
        tmp_path,
        daily_sales=[(None, 0, 1, 2, 3.0, 4.0)],
        shops=[(1, "shop")],
        item_catalog=[(item, "long name " * 200, 3) for item in range(2000)],
        item_categories=[(3, "category")],
    )
    assert (tmp_path / "item_catalog.parquet").stat().st_size < 50_000
    with settings(spark, {BROADCAST_LIMIT_KEY: "1000000"}):
        names_plan = get_executed_plan(quality.sales_star_join(spark, data_dir))
        ids_plan = get_executed_plan(revenue.monthly_item_rollup(spark, data_dir))
    assert (
        "SortMergeJoin [item_id" in names_plan
        and "BroadcastHashJoin [item_id" not in names_plan
    )
    assert "BroadcastHashJoin [item_id" in ids_plan and "SortMergeJoin" not in ids_plan


def test_corr_matrix_uses_single_aggregation_without_row_expansion(
    spark, data_dir, monkeypatch
):
    joined = SalesTables.read(spark, data_dir).joined()
    plans = []
    original_collect = type(joined).collect

    def record_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(type(joined), "collect", record_plan_and_collect)
    corr_matrix(joined)
    [full_scan_plan] = [plan for plan in plans if "CollectLimit" not in plan]
    assert not re.search("Generate|Expand|hashpartitioning", full_scan_plan)


def test_report_scans_sales_five_times(spark, data_dir, tmp_path):
    tables = SalesTables.read(spark, data_dir, NAME_COLUMNS)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    sales = materialize(tables.sales.repartition(8))
    instrumented_tables = replace(
        tables, sales=sales.mapInArrow(count_rows, sales.schema)
    )
    report.write_report(instrumented_tables, JobOutputs(spark, tmp_path))
    assert rows_read.value // sales.count() == 5


def test_cleaning_avoids_shuffle_with_small_lookup_tables(spark, data_dir):
    assert (
        count_shuffles(get_executed_plan(SalesTables.read(spark, data_dir).clean()))
        == 0
    )


def test_monthly_rollup_uses_one_scan_and_one_shuffle(spark, data_dir):
    plan = get_executed_plan(revenue.monthly_item_rollup(spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[date_block_num", plan)) == 1
    assert count_shuffles(plan) == 1
    assert "partial_sum" in plan and "sale_date" not in plan and "item_name" not in plan


def test_negative_sales_filter_is_pushed_down(spark, data_dir):
    plan = get_executed_plan(quality.negative_sales_rows(spark, data_dir))
    assert "Or(LessThan(item_price,0.0),LessThan(item_cnt_day,0.0))" in plan


def test_sales_are_aggregated_before_join_when_keys_cannot_be_broadcast(
    spark, data_dir
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(history.forecast_key_history(spark, data_dir))
    assert plan.rindex("Join") < plan.index("partial_sum")


@pytest.mark.parametrize(
    "job", [features.training_batches, evaluation.running_batch_loss]
)
def test_row_level_window_is_partitioned_by_block(spark, data_dir, job):
    plan = get_executed_plan(job(spark, data_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert "SinglePartition" not in plan
    [row_window] = [line for line in windows if "_carried" not in line]
    partition_keys = row_window.split("], [")[-2]
    assert "block#" in partition_keys


ROW_JOINS = {
    "star_join": lambda df, items: natural_star_join(df, [items]),
    "restrict": lambda df, items: restrict_to_domain(df, items, ["item"]),
    "drop": lambda df, items: drop_rows(df, items.filter("item > 0"), ["item"]),
    "patch": lambda df, _: patch_cells(df, df.dropDuplicates(["item"]), ["item"]),
    "repair": lambda df, _: impute_negatives_by_group(df, "x", ["item"]),
    "impute": lambda df, _: impute_by_group(df, "gaps", "mean", ["item"]),
    "top_rows": lambda df, _: top_group_rows(df, ["item"], "x", "count"),
    "summary": lambda df, _: Frequencies.count(df, "x", ["item"]).summary(),
}


@pytest.mark.parametrize("join", ROW_JOINS.values(), ids=ROW_JOINS)
def test_aqe_splits_skewed_partition_in_shuffle_join(spark, join):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS item",
        "double(xxhash64(id)) AS x",
        "if(id % 7 = 0, id, NULL) AS gaps",
    )
    items = spark.range(0, 5000, 1, 2).selectExpr("id + 0 AS item")
    skew_join_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(join(skewed_df, items))


def test_pivot_widens_rows_only_after_last_shuffle(spark, tmp_path):
    sales = [
        (None, month, 1, 2, 1.0, units) for month, units in [(0, 2), (0, -5), (1, None)]
    ]
    pivot = history.monthly_count_pivot(spark, write_data(tmp_path, daily_sales=sales))
    plan = get_executed_plan(pivot)
    assert plan.rindex("FILTER (WHERE") < plan.index("Exchange")
    assert plan.rindex("Exchange") < plan.index("partial_sum")
    assert pivot.collect() == [(1, 2, -3, *[0] * 33)]
