"""Tests for sales and delivery behavior with no SQL equivalent: estimates, reports and reruns."""

from pathlib import Path

import numpy as np
import pytest

from tabcast.plans.deliveries import csv_feeds
from tabcast.plans.deliveries.monthly_counts import (
    merge_sales_delivery,
    read_monthly_counts,
)
from tabcast.plans.sales import corrections, profiles, quality, report, revenue, sql
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.schemas import SCHEMAS
from tabcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb_sql,
    write_data,
)


@pytest.fixture
def out(spark, tmp_path):
    return JobOutputs(spark, tmp_path / "out")


@pytest.mark.parametrize(
    "aggregate, expected", [("sum", (6, 70)), ("mean", (2, 70 / 3)), ("max", (4, 40))]
)
def test_rollup_applies_selected_aggregate_to_clean_rows(
    spark, tmp_path, aggregate, expected
):
    sales = [
        (0, 10.0, 4.0),
        (0, -1.0, 2.0),
        (0, 20.0, -3.0),
        (0, None, 1.0),
        (None, 5.0, 1.0),
    ]
    data_dir = write_data(
        tmp_path,
        daily_sales=[
            ("01.01.2021", month, 1, 2, price, units) for month, price, units in sales
        ],
        shops=[(1, "shop")],
        item_catalog=[(2, "item", 3)],
        item_categories=[(3, "category")],
    )
    actual = collect_sorted_rows(
        revenue.monthly_item_rollup(spark, data_dir, aggregate)
    )
    assert actual == [pytest.approx((0, 1, 2, *expected))]


def test_report_writes_all_sections(spark, awkward_data, out):
    report.sales_report(spark, awkward_data, out.out_dir)
    sections = {
        "profile": sql.JOINED_SALES_PROFILE,
        "correlations": sql.SALES_CORRELATION_MATRIX,
        "outlier_bounds": sql.SALES_SIGMA_BOUNDS,
        "calendar_counts": sql.SALES_CALENDAR_COUNTS,
        "seller_means": sql.MEAN_REVENUE_INTERVALS,
    }
    for name, statement in sections.items():
        assert_same_rows(
            out.table(name).toArrow(), run_duckdb_sql(statement, awkward_data)
        )
    shop_totals = out.table("revenue_totals").filter("scope = 'shop'")
    assert (
        shop_totals.count()
        == run_duckdb_sql(sql.SHOP_MONTH_REVENUE, awkward_data).num_rows
    )


def test_input_profile_accepts_custom_table_list(spark, awkward_data, out):
    profile = profiles.sales_inputs_profile(
        spark, awkward_data, out.out_dir, ["training_log"]
    )
    assert collect_sorted_rows(profile, "column_position", "column_name") == list(
        enumerate(SCHEMAS["training_log"].names)
    )
    assert out.table("preview_training_log").count() == 5


def test_rerun_overwrites_clean_table(spark, awkward_data, tmp_path, out):
    quality.sales_clean_table(spark, awkward_data, out.out_dir)
    small_data_dir = write_data(
        tmp_path,
        daily_sales=[
            (text, 5, 1, 2, 3.0, 4.0) for text in ("1.6.2021", "31.6.2021", "", None)
        ],
        shops=[(1, "shop")],
        item_catalog=[(2, "item", 3)],
        item_categories=[(3, "category")],
    )
    quality.sales_clean_table(spark, small_data_dir, out.out_dir)
    assert (
        collect_sorted_rows(out.table("clean_sales"), "date_block_num", "revenue")
        == [(5, 12.0)] * 4
    )
    assert collect_sorted_rows(out.table("date_report")) == [(4, 3)]


def test_clean_table_can_be_partitioned_by_month(spark, awkward_data, out):
    result = quality.sales_clean_table(
        spark, awkward_data, out.out_dir, ["date_block_num"]
    )
    assert_same_rows(
        result.toArrow(), run_duckdb_sql(sql.SALES_CLEAN_TABLE, awkward_data)
    )
    assert Path(out.path("clean_sales"), "date_block_num=33").is_dir()


def test_corrections_are_idempotent(spark, awkward_data, out):
    source_path = Path(awkward_data, "daily_sales.parquet")
    original_bytes = source_path.read_bytes()
    corrected_once = corrections.sales_corrections_merge(
        spark, awkward_data, out.out_dir
    )
    corrections_df = read_table(spark, awkward_data, "sales_corrections")
    corrected_twice = corrections.apply_corrections(corrected_once, corrections_df)
    assert collect_sorted_rows(corrected_twice) == collect_sorted_rows(corrected_once)
    assert source_path.read_bytes() == original_bytes
    statuses = {row.status for row in out.table("corrections_audit").collect()}
    assert statuses == {"unusable", "unmatched", "overridden", "applied"}


def test_approx_distinct_counts_are_within_tolerance(spark, awkward_data):
    sales = read_table(spark, awkward_data, "daily_sales").toPandas()
    columns = {"month": "date_block_num", "shop": "shop_id", "item": "item_id"}
    estimates = dict(
        profiles.sales_distinct_counts_approx(spark, awkward_data).collect()
    )
    assert set(estimates) == {"shop", "item", "shop_item", "month_shop_item"}
    for name, estimate in estimates.items():
        exact = len(
            sales[[columns[part] for part in name.split("_")]]
            .dropna()
            .drop_duplicates()
        )
        assert estimate == pytest.approx(exact, rel=0.02)


def test_approx_quartiles_are_within_rank_tolerance(spark, awkward_data):
    sales = read_table(spark, awkward_data, "daily_sales").toPandas()
    estimates = profiles.sales_quartiles_approx(spark, awkward_data).collect()
    assert len(estimates) == 15
    for column, quartile, count, estimate in estimates:
        values = np.sort(sales[column].dropna())
        rank = count * quartile // 4
        assert count == len(values)
        assert values[rank - 2] <= estimate <= values[rank + 1]


def test_estimates_handle_empty_input(spark, empty_data):
    distinct_counts = profiles.sales_distinct_counts_approx(spark, empty_data)
    assert collect_sorted_rows(distinct_counts, "estimate") == [(0,)] * 4
    quartiles = profiles.sales_quartiles_approx(spark, empty_data)
    assert collect_sorted_rows(quartiles, "value_count", "estimate") == [(0, None)] * 15
    assert collect_sorted_rows(revenue.mean_revenue_bootstrap(spark, empty_data)) == []


def test_bootstrap_intervals_contain_exact_means(spark, awkward_data):
    result = revenue.mean_revenue_bootstrap(spark, awkward_data).toArrow()
    ci_columns = ["ci_low", "ci_high"]
    exact = run_duckdb_sql(sql.MEAN_REVENUE_INTERVALS, awkward_data)
    assert_same_rows(result.drop_columns(ci_columns), exact.drop_columns(ci_columns))
    assert all(
        0 <= r["ci_low"] <= r["mean_revenue"] <= r["ci_high"]
        for r in result.to_pylist()
    )


def test_ingest_quarantines_bad_lines_and_is_idempotent(spark, tmp_path, out):
    # Synthetic lines; two are deliberately invalid.
    texts = [
        "header",
        "1.1.2021,0,1,2,3,4",
        "1.1.2021,0,?,2,3,4",
        "",
        "1.13.2021,0,1,2,3,4",
    ]
    lines = [(i, "sales", "a.csv", i, text) for i, text in enumerate(texts, 1)]
    data_dir = write_data(tmp_path, csv_lines=lines)
    for _ in range(2):
        csv_feeds.sales_csv_ingest(spark, data_dir, out.out_dir)
    assert collect_sorted_rows(out.table("accepted"), "line_id", "item_price") == [
        (2, 3.0)
    ]
    assert collect_sorted_rows(
        out.table("quarantine"), "file_name", "line_no", "status", "line_text"
    ) == [
        ("a.csv", 3, "malformed", texts[2]),
        ("a.csv", 5, "bad_date", texts[4]),
    ]


@pytest.mark.parametrize("order", ["abca", "cbba"])
def test_monthly_counts_are_independent_of_delivery_order(
    spark, table, tmp_path, order
):
    deliveries = {
        "a": [(0, 1, 2.0), (0, 1, 2.0), (0, 2, float("nan"))],
        "b": [(1, 1, 5.0), (None, 1, 1.0)],
        "c": [(0, 1, -1.0), (1, None, 1.0), (0, 2, None)],
    }
    for name in order:
        rows = [
            (None, month, shop, 9, None, units)
            for month, shop, units in deliveries[name]
        ]
        merge_sales_delivery(
            tmp_path, name, table(SCHEMAS["daily_sales"].toDDL(), rows)
        )
    assert collect_sorted_rows(read_monthly_counts(spark, tmp_path)) == [
        (0, 1, 9, 3.0, 3),
        (0, 2, 9, 0.0, 2),
        (1, 1, 9, 5.0, 1),
    ]
