"""Tests for reading input tables and writing job outputs."""

from dataclasses import replace
from itertools import product
from math import nan
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tabcast.plans.deliveries.csv_feeds import catalog_csv_export
from tabcast.sources import filesystem, scratch
from tabcast.sources.csv_files import read_csv_table, write_csv_table
from tabcast.sources.outputs import OUTPUT_ROOT_SETTING, JobOutputs
from tabcast.sources.schemas import BIGINT, SCHEMAS, build_schema
from tabcast.sources.stored_totals import StoredTotals
from tabcast.sources.tables import read_table
from tests.awkward import TEXTS
from tests.support import collect_sorted_rows, settings, write_data


def test_nan_is_read_as_null(spark, tmp_path):
    data_dir = write_data(tmp_path, training_log=[(1, 0, 0, nan)])
    assert collect_sorted_rows(read_table(spark, data_dir, "training_log")) == [
        (1, 0, 0, None)
    ]


def test_missing_required_column_raises(spark, table, tmp_path):
    table("shop_id bigint", [(1,)]).write.parquet(str(tmp_path / "shops.parquet"))
    with pytest.raises(ValueError, match="shops lacks the columns shop_name"):
        read_table(spark, str(tmp_path), "shops")
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "shops", ["shop_id"])
    ) == [(1,)]


def test_detects_column_dropped_between_reads(spark, table, tmp_path):
    shops = table("shop_id bigint, shop_name string", [(1, "a")])
    path = tmp_path / "shops.parquet"
    shops.write.parquet(str(path))
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "shops")) == [(1, "a")]
    shops.drop("shop_name").write.parquet(str(path), mode="overwrite")
    with pytest.raises(ValueError, match="shop_name"):
        read_table(spark, str(tmp_path), "shops")


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shops"):
        read_table(spark, str(tmp_path), "shops")


def test_csv_columns_map_to_schema_by_header(spark, tmp_path):
    # Synthetic passenger record.
    (tmp_path / "passengers_test.csv").write_text(
        "Pclass,PassengerId,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\r\n"
        '3,7,"Doe, Mr. J ""Jo""",male,,0,0,007,7.25,,Q\r\n'
    )
    passengers = read_table(spark, str(tmp_path), "passengers_test")
    assert passengers.schema == SCHEMAS["passengers_test"]
    assert collect_sorted_rows(passengers) == [
        (7, 3, 'Doe, Mr. J "Jo"', "male", None, 0, 0, "007", 7.25, None, "Q")
    ]


def test_csv_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a;b;c\n"x ""y""; z";1;1\n;2;2.5\n')
    df = read_csv_table(spark, str(tmp_path / "t.csv"), sep=";")
    assert [data_type for _, data_type in df.dtypes] == ["string", "int", "double"]
    assert collect_sorted_rows(df) == [('x "y"; z', 1, 1.0), (None, 2, 2.5)]


def test_csv_round_trip_preserves_text(spark, table, tmp_path):
    texts = [*TEXTS, *map("".join, product('a ,"\\\n\r\0\ufeff', repeat=3))]
    df = table(
        "no bigint, a string, b string",
        [(i, text, text) for i, text in enumerate(texts)],
    )
    write_csv_table(df, str(tmp_path / "t"))
    reloaded_df = read_csv_table(spark, str(tmp_path / "t"), df.schema)
    expected = [(i, text or None, text or None) for i, text in enumerate(texts)]
    assert collect_sorted_rows(reloaded_df) == expected


def test_csv_round_trip_preserves_text_in_first_column(spark, table, tmp_path):
    df = table("a string, no bigint", [(text, i) for i, text in enumerate(TEXTS)])
    reloaded_df = JobOutputs(spark, tmp_path).write_csv("t", df)
    assert collect_sorted_rows(reloaded_df, "no", "a") == [
        (i, text or None) for i, text in enumerate(TEXTS)
    ]


def test_rerun_replaces_output_without_deleting_files(spark, table, tmp_path):
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "notes.txt").write_text("someone else's")
    outputs = JobOutputs(spark, str(tmp_path))
    outputs.write_table("result", table("x int", [(1,)]))
    first_version_path = outputs.path("result")
    outputs.write_table("result", table("x int", [(2,)]))
    assert collect_sorted_rows(outputs.table("result")) == [(2,)]
    assert collect_sorted_rows(spark.read.parquet(first_version_path)) == [(1,)]
    assert (tmp_path / "result" / "notes.txt").exists()


def test_uncommitted_write_is_not_visible(spark, table, tmp_path, monkeypatch):
    outputs = JobOutputs(spark, str(tmp_path))
    outputs.write_table("old", table("x int", [(1,)]))
    with monkeypatch.context() as patch:
        patch.setattr(
            filesystem, "create_marker", MagicMock(side_effect=OSError("stopped"))
        )
        for name in ("old", "new"):
            with pytest.raises(OSError, match="stopped"):
                outputs.write_table(name, table("x int", [(2,)]))
    assert collect_sorted_rows(outputs.table("old")) == [(1,)]
    assert not outputs.has("new")
    assert collect_sorted_rows(outputs.write_table("new", table("x int", [(3,)]))) == [
        (3,)
    ]


def test_writes_to_output_root_and_warns_when_unset(
    spark, empty_data, tmp_path, caplog
):
    with settings(spark, {OUTPUT_ROOT_SETTING: str(tmp_path)}):
        catalog_csv_export(spark, empty_data)
    assert JobOutputs(spark, tmp_path / "catalog_csv_export").has("catalog")
    assert "may be removed" not in caplog.text
    catalog_csv_export(spark, empty_data)
    assert "may be removed" in caplog.text


def test_materialize_uses_configured_checkpoint_dir(spark, table, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = scratch.materialize(table("x int", [(1,)]))
            assert scratch.get_scratch_dir(spark) == scratch.get_scratch_dir(spark)
    assert any(tmp_path.glob("*/rdd-*/part-*"))
    assert collect_sorted_rows(materialized_df) == [(1,)]


def test_temporary_table_deletes_only_its_own_files(spark, table):
    materialized_df = scratch.materialize(table("x int", [(1,)]))
    with scratch.temporary_table(materialized_df) as temp_df:
        [file] = temp_df.inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
        assert collect_sorted_rows(temp_df) == [(1,)]
    assert not filesystem.exists(spark, file)
    assert collect_sorted_rows(materialized_df) == [(1,)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_dir_has_no_local_fallback_on_cluster(master):
    session = MagicMock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(session)


class TestStoredTotals:
    @pytest.fixture
    def totals(self, spark, tmp_path):
        schema = build_schema(month=BIGINT, key=BIGINT, units=BIGINT)
        return StoredTotals(spark, str(tmp_path), schema, ["month", "key"], "month")

    @pytest.fixture
    def delivery(self, table):
        return lambda *rows: table("month bigint, key bigint, units bigint", rows)

    def test_starts_empty_and_accepts_empty_delivery(self, totals, delivery):
        assert collect_sorted_rows(totals.read()) == []
        assert totals.merge("a", delivery())
        assert collect_sorted_rows(totals.read()) == []

    def test_merge_writes_only_incremental_rows(self, totals, delivery, tmp_path):
        totals.merge("a", delivery((1, 7, 10), (1, 8, 1), (2, 7, 20)))
        existing_files = set(tmp_path.rglob("*.parquet"))
        totals.merge("b", delivery((1, 7, 5), (3, 7, 30), (None, 7, 1)))
        assert collect_sorted_rows(totals.read()) == [
            (1, 7, 15),
            (1, 8, 1),
            (2, 7, 20),
            (3, 7, 30),
        ]
        assert collect_sorted_rows(totals.read([2])) == [(2, 7, 20)]
        new_files = set(tmp_path.rglob("*.parquet")) - existing_files
        assert sum(pq.read_metadata(file).num_rows for file in new_files) == 2

    def test_read_cost_stays_bounded_after_many_merges(
        self, totals, delivery, monkeypatch
    ):
        totals = replace(totals, max_parts=3)
        for i in range(40):
            totals.merge(f"d{i}", delivery((1, i % 2, 1)))
        for file in totals.superseded_files():
            Path(urlparse(file).path).unlink()
        assert not totals.merge("d3", delivery((1, 1, 1)))
        monkeypatch.setattr(
            filesystem, "_resolve", resolve_spy := MagicMock(wraps=filesystem._resolve)
        )
        totals_df = totals.read()
        assert resolve_spy.call_count <= 30 and len(totals_df.inputFiles()) <= 3
        assert collect_sorted_rows(totals_df) == [(1, 0, 20), (1, 1, 20)]

    def test_failed_compaction_leaves_state_unchanged(
        self, totals, delivery, monkeypatch
    ):
        for delivery_id in "ab":
            totals.merge(delivery_id, delivery((1, 7, 10)))
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(
                filesystem, "publish_text", MagicMock(side_effect=OSError("stopped"))
            )
            totals.compact()
        assert totals.merge("c", delivery((1, 7, 1)))
        totals.compact()
        assert not totals.merge("a", delivery((1, 7, 10)))
        assert (
            collect_sorted_rows(totals.read()),
            len(totals.read().inputFiles()),
        ) == ([(1, 7, 21)], 1)

    def test_merge_is_idempotent_per_delivery_id(self, totals, delivery):
        assert totals.merge("a", delivery((1, 7, 10)))
        assert totals.merge("b", delivery((1, 7, 10)))
        assert not totals.merge("a", delivery((1, 7, 10)))
        assert collect_sorted_rows(totals.read()) == [(1, 7, 20)]

    def test_failed_merge_can_be_retried(self, totals, delivery, monkeypatch):
        totals.merge("a", delivery((1, 7, 10)))
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(
                filesystem, "publish_text", MagicMock(side_effect=OSError("stopped"))
            )
            totals.merge("b", delivery((1, 7, 5)))
        assert collect_sorted_rows(totals.read()) == [(1, 7, 10)]
        assert totals.merge("c", delivery())
        assert totals.merge("b", delivery((1, 7, 5)))
        assert collect_sorted_rows(totals.read()) == [(1, 7, 15)]

    def test_rejects_path_traversal_in_delivery_id(self, totals, delivery):
        with pytest.raises(ValueError, match="Use only letters"):
            totals.merge("../elsewhere", delivery((1, 7, 10)))
