"""Tests for streaming jobs with per-file batches and restarts, against pure-Python results."""

from collections import Counter, defaultdict
from math import isnan

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabcast.operators.broadcasting import BROADCAST_LIMIT_KEY
from tabcast.plans.passengers.survival import fit_survival_model, score_passengers
from tabcast.sources.tables import read_table
from tabcast.streaming.jobs import read_table_stream, with_state_partitions
from tabcast.streaming.passengers import score_arriving_passengers
from tabcast.streaming.sales import (
    collect_unusual_sales,
    track_forecast_inputs,
    track_shop_revenue,
)
from tests.awkward import make_edge_case_tables
from tests.support import collect_sorted_rows, settings, write_rows

TABLES = make_edge_case_tables()
SALES = [
    tuple(None if isinstance(value, float) and isnan(value) else value for value in row)
    for row in TABLES["daily_sales"]
]
SHOP_NAMES = dict(TABLES["shops"])


@pytest.fixture
def static(spark, awkward_data):
    return lambda table_name: read_table(spark, awkward_data, table_name)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a runner that processes two files, then restarts to replay the second and read a third."""

    def run(table_name, build_job):
        landing_dir = tmp_path / "landing"
        out_dir = tmp_path / "out"

        def process_available_files():
            stream = read_table_stream(
                spark, landing_dir, table_name, files_per_batch=1
            )
            return build_job(stream, str(out_dir)).catch_up()

        for part in (0, 1):
            write_rows(
                landing_dir / f"{part}.parquet", table_name, TABLES[table_name][part::3]
            )
        process_available_files()
        # Simulate a crash between writing a micro-batch and committing it to the checkpoint.
        commit_files = [*out_dir.glob("progress/*/commits/*1*")]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        write_rows(landing_dir / "2.parquet", table_name, TABLES[table_name][2::3])
        return process_available_files()

    return run


def test_shop_revenue_processes_each_row_exactly_once(spark, feed, static, tmp_path):
    row_counts = Counter()
    revenue = defaultdict(float)
    for _, month, shop, _, price, count in SALES:
        if shop in SHOP_NAMES and None not in (month, price, count):
            if 0 <= price < 100_000 and count < 1000:
                row_counts[month, shop] += 1
                revenue[month, shop] += price * max(count, 0)

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    result = feed(
        "daily_sales",
        lambda sales, out: track_shop_revenue(sales, static("shops"), out),
    )
    assert collect_sorted_rows(result) == [
        (*key, SHOP_NAMES[key[1]], row_counts[key], pytest.approx(revenue[key]))
        for key in sorted(row_counts)
    ]
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert quarantine.count() == len(SALES) - row_counts.total()
    assert len([*tmp_path.glob("out/progress/*/state/0/[0-9]*")]) == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_unusual_sales_are_appended_exactly_once(feed, static):
    item_names = {item: name for item, name, _ in TABLES["item_catalog"]}
    reasons = {(True, False): "price", (False, True): "count", (True, True): "both"}
    expected = Counter(
        (
            reasons[exceeds_thresholds],
            *row,
            SHOP_NAMES.get(row[2]),
            item_names.get(row[3]),
        )
        for row in SALES
        if any(exceeds_thresholds := ((row[4] or 0) > 7000, (row[5] or 0) > 9))
    )
    lookups = static("shops"), static("item_catalog")
    result = feed(
        "daily_sales",
        lambda sales, out: collect_unusual_sales(sales, *lookups, out, 7000),
    )
    assert Counter(collect_sorted_rows(result)) == expected


def test_forecast_inputs_count_late_and_replayed_rows_once(feed, static):
    ids = {(shop, item): key for key, shop, item in TABLES["forecast_keys"]}
    units = defaultdict(float)
    for _, month, shop, item, _, count in SALES:
        if (shop, item) in ids and month in range(1, 34):
            units[ids[shop, item], month] += count or 0
    keys = static("forecast_keys")
    result = feed(
        "daily_sales", lambda sales, out: track_forecast_inputs(sales, keys, out)
    )
    assert collect_sorted_rows(result) == sorted(
        (*key, total) for key, total in units.items()
    )


def test_restart_reuses_model_from_first_run(feed, static):
    train_df = static("passengers_train")
    training_sets = iter([train_df, train_df.filter("survived = 1")])
    result = feed(
        "passengers_test",
        lambda stream, out: score_arriving_passengers(stream, next(training_sets), out),
    )
    batch_scores = score_passengers(
        fit_survival_model(train_df).model, static("passengers_test")
    )
    assert collect_sorted_rows(result) == [
        pytest.approx(row) for row in collect_sorted_rows(batch_scores, *result.columns)
    ]


def test_running_job_processes_new_files(spark, static, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    sales = read_table_stream(spark, landing_dir, "daily_sales")
    job = track_shop_revenue(sales, static("shops"), str(tmp_path / "out"))
    assert collect_sorted_rows(job.result()) == []
    write_rows(tmp_path / "a.parquet", "daily_sales", [(None, 0, 1, 2, 3.0, 4.0)])
    queries = job.start("100 milliseconds")
    try:
        (tmp_path / "a.parquet").rename(landing_dir / "a.parquet")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(job.result(), "shop_id", "revenue") == [(1, 12.0)]


@pytest.mark.parametrize("spelling", ["ItemCntDay", "other"])
def test_file_with_missing_column_fails_until_corrected(
    spark, static, tmp_path, spelling
):
    key, shop, item = TABLES["forecast_keys"][0]
    file = tmp_path / "landing" / "a.parquet"
    write_rows(file, "daily_sales", [(None, 2, shop, item, 3.0, 5.0)])
    valid_table = pq.read_table(file)
    pq.write_table(valid_table.rename_columns({"item_cnt_day": spelling}), file)

    def build_job():
        sales = read_table_stream(spark, file.parent, "daily_sales")
        return track_forecast_inputs(
            sales, static("forecast_keys"), str(tmp_path / "out")
        )

    with pytest.raises(
        StreamingQueryException, match="a.parquet lacks the column item_cnt_day"
    ):
        build_job().catch_up()
    assert collect_sorted_rows(build_job().result()) == []
    pq.write_table(valid_table, file)
    assert collect_sorted_rows(build_job().catch_up()) == [(key, 2, 5.0)]


def test_isolated_stream_session_inherits_caller_conf(spark, tmp_path):
    sales = read_table_stream(spark, tmp_path, "daily_sales")
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    caller_conf = {"spark.checkpoint.dir": str(tmp_path), BROADCAST_LIMIT_KEY: "123"}
    with settings(spark, {reject_core_confs_key: "false"}), settings(
        spark, caller_conf
    ):
        with settings(spark, {reject_core_confs_key: "true"}):
            stream_conf = with_state_partitions(sales, 3).sparkSession.conf
    assert (
        stream_conf.get(BROADCAST_LIMIT_KEY),
        stream_conf.get("spark.sql.shuffle.partitions"),
    ) == ("123", "3")
    assert spark.conf.get("spark.sql.shuffle.partitions") != "3"
