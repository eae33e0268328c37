"""Tests for the command-line interface."""

import pytest

from tabcast.cli import main
from tabcast.sources.outputs import JobOutputs
from tests.support import collect_sorted_rows, write_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(awkward_data, tmp_path):
    return ["--data", awkward_data, "--out", str(tmp_path / "out")]


def test_list_describes_jobs_and_their_parameters(capsys):
    main(["list"])
    assert (
        "running_batch_loss [every=10]\n    The mean batch loss"
        in capsys.readouterr().out
    )


def test_run_writes_result_and_passes_parameters(spark, folders):
    main(["run", "running_batch_loss", *folders, "--set", "every=40"])
    result_df = JobOutputs(spark, folders[-1]).table("running_batch_loss")
    assert set(collect_sorted_rows(result_df, "batch_no")) == {(0,), (40,)}


def test_run_writes_job_artifacts_to_output_dir(spark, folders):
    main(["run", "catalog_csv_export", *folders])
    assert JobOutputs(spark, folders[-1]).has("catalog")


@pytest.mark.parametrize("assignment", ["evry=40", "every=often"])
def test_run_rejects_invalid_parameter(folders, assignment):
    with pytest.raises(SystemExit, match=f"Cannot set {assignment}"):
        main(["run", "running_batch_loss", *folders, "--set", assignment])


def test_stream_processes_files_in_landing_dir(spark, folders, tmp_path):
    write_rows(
        tmp_path / "in" / "a.parquet", "daily_sales", [(None, 0, 1, 2, 3.0, 400.0)]
    )
    main(["stream", "unusual_sales", *folders, "--landing", str(tmp_path / "in")])
    assert collect_sorted_rows(
        spark.read.parquet(f"{folders[-1]}/unusual_sales"), "reason"
    ) == [("count",)]


def test_merge_reports_already_merged_batch(folders, capsys):
    for _ in range(2):
        main(["merge", "week-1", *folders])
    assert capsys.readouterr().out == "week-1 is now merged\nweek-1 was merged before\n"
