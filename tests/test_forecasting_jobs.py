"""Tests for the forecasting model-fitting jobs and the forecasting output files."""

from itertools import product
from pathlib import Path

import numpy as np
import pytest

from tabcast.models import lstm
from tabcast.models.recurrent import RecurrentSettings
from tabcast.operators.blending import normalize_weights
from tabcast.plans.forecasting import blend, sequence, sql
from tabcast.plans.forecasting.history import monthly_count_pivot
from tabcast.sources.outputs import JobOutputs
from tests.support import (
    collect_sorted_rows,
    run_duckdb_sql,
    get_sample_data_dir,
    write_data,
)


def read_submission_headers(outputs):
    files = Path(outputs.path("submission")).glob("*.csv")
    return {file.read_text().splitlines()[0] for file in files}


@pytest.fixture
def out(spark, tmp_path):
    return JobOutputs(spark, tmp_path / "out")


def test_lag_regression_minimizes_mse(spark, awkward_data):
    for data_dir in (get_sample_data_dir("sf0.001"), awkward_data):
        months = (
            run_duckdb_sql(sql.FORECAST_KEY_HISTORY, data_dir)
            .to_pandas()
            .filter(regex="^m_")
        )
        inputs = months.assign(intercept=1).drop(columns="m_33")
        labels = months["m_33"]
        min_mse = np.mean((inputs @ np.linalg.lstsq(inputs, labels)[0] - labels) ** 2)
        fit = sequence.lag_regression_fit(spark, data_dir).toPandas().set_index("term")
        assert np.mean((inputs @ fit.coefficient - labels) ** 2) == pytest.approx(
            min_mse, rel=1e-8
        )
        assert list(fit.mse) == pytest.approx([min_mse] * 34, rel=1e-8)
        assert set(fit.training_rows) == {len(months)}


def test_sequence_forecast_beats_mean_and_naive_baselines_on_holdout_month(spark):
    result = sequence.sequence_forecast_backtest(
        spark, get_sample_data_dir("sf0.01")
    ).toPandas()
    mse = np.mean((result.forecast - result.actual) ** 2)
    assert mse < result.actual.var()
    assert mse < np.mean((result.last_month - result.actual) ** 2)


def test_recurrent_forecast_beats_mean_baseline_on_holdout_month(spark):
    result = sequence.recurrent_forecast_backtest(
        spark, get_sample_data_dir("sf0.01")
    ).toPandas()
    assert np.mean((result.forecast - result.actual) ** 2) < result.actual.var()


@pytest.mark.parametrize(
    "job",
    [sequence.sequence_forecast_submission, sequence.recurrent_forecast_submission],
)
def test_submission_covers_all_forecast_keys(spark, awkward_data, out, job):
    result = collect_sorted_rows(job(spark, awkward_data, out.out_dir))
    assert [key for key, _ in result] == list(range(100, 160))
    assert all(0 <= units <= 20 for _, units in result)
    assert read_submission_headers(out) == {"ID,item_cnt_month"}
    assert out.table("training_error").first().training_rows == 60
    assert out.table("date_report").first().invalid_dates > 0


def test_sequence_forecast_matches_least_squares_on_raw_series(spark, tmp_path, out):
    series = np.random.default_rng(3).poisson(4, (80, 6)).astype(float)
    series[0, 2], series[1, 5], series[2, 3], series[3, 5] = -6, -2, 300, 45
    sales = [
        (None, month, 1, key, 1.0, units)
        for (key, month), units in np.ndenumerate(series)
    ]
    data_dir = write_data(
        tmp_path, daily_sales=sales, forecast_keys=[(n, 1, n) for n in range(80)]
    )
    result = sequence.sequence_forecast_submission(
        spark, data_dir, out.out_dir, last_month=5
    )
    weights, [sse], *_ = np.linalg.lstsq(
        np.c_[series[:, :5], np.ones(80)], series[:, 5]
    )
    expected = (np.c_[series[:, 1:], np.ones(80)] @ weights).clip(0, 20)
    assert [units for _, units in collect_sorted_rows(result)] == pytest.approx(
        expected
    )
    assert out.table("training_error").first().mse == pytest.approx(sse / 80)


def test_sequence_forecast_correlates_with_but_differs_from_last_month(spark):
    data_dir = get_sample_data_dir("sf0.01")
    keys = run_duckdb_sql(sql.FORECAST_KEY_HISTORY, data_dir).to_pandas()
    keys = keys.merge(sequence.sequence_forecast_submission(spark, data_dir).toPandas())
    assert 0.5 <= keys.item_cnt_month.corr(keys.m_33.clip(0, 20)) < 0.99
    never_sold = keys[(keys.filter(regex="^m_") == 0).all(axis=1)]
    assert len(never_sold) > 100 and never_sold.item_cnt_month.nunique() == 1


def test_pivot_supports_custom_aggregate(spark, tmp_path):
    data_dir = write_data(
        tmp_path, daily_sales=[(None, 1, 7, 8, 1.0, units) for units in (2, 5)]
    )
    assert collect_sorted_rows(monthly_count_pivot(spark, data_dir, 1, "max")) == [
        (7, 8, 0, 5)
    ]


def test_series_excludes_rows_dropped_by_corrections(spark, tmp_path):
    data_dir = write_data(
        tmp_path,
        daily_sales=[
            ("1.10.2023", 33, 1, 1, 5.0, 4.0),
            ("2.10.2023", 33, 1, 1, 5.0, 9.0),
        ],
        sales_corrections=[(1, "2.10.2023", 1, 1, "drop", None)],
        forecast_keys=[(7, 1, 1)],
    )
    assert collect_sorted_rows(
        sequence.sequence_forecast_submission(spark, data_dir)
    ) == [(7, 4.0)]


def test_recurrent_fit_returns_all_weights(spark, awkward_data, out):
    settings = RecurrentSettings(epochs=2)
    weights = sequence.recurrent_forecaster_fit(
        spark, awkward_data, out.out_dir, settings=settings
    )
    trained = weights.toPandas().weight
    initial = lstm.initial_weights(64, settings.seed)
    assert 0 < np.abs(trained - initial).max() < 0.01
    assert collect_sorted_rows(
        out.table("training_history"), "epoch_no", "training_rows"
    ) == [(0, 60), (1, 60)]


def test_blend_writes_correlations_ranking_and_submission(spark, awkward_data, out):
    blend.blend_submission(spark, awkward_data, out.out_dir)
    assert (out.table("correlations").count(), out.table("ranking").count()) == (
        100,
        10,
    )
    assert read_submission_headers(out) == {"ID,item_cnt_month"}


def test_tuned_weights_minimize_rmse_and_are_used_in_submission(spark, out):
    data_dir = get_sample_data_dir("sf0.001")
    models = [f"model_{n}" for n in range(10)]
    forecasts = run_duckdb_sql("FROM model_forecasts", data_dir).to_pandas()
    keys = forecasts.merge(
        run_duckdb_sql(sql.FORECAST_KEY_HISTORY, data_dir).to_pandas()
    )
    keys = keys.dropna(subset=models)
    predictions = keys[models].to_numpy()
    actual = keys.m_33.to_numpy()
    candidates = []
    for model_mask in list(product([False, True], repeat=10))[1:]:
        errors = predictions[:, model_mask] - actual[:, None]
        weights = np.linalg.solve(errors.T @ errors, np.ones(sum(model_mask)))
        if weights.min() >= 0:
            candidates.append(predictions[:, model_mask] @ weights / weights.sum())

    def rmse(blended):
        return np.sqrt(np.mean((blended - actual) ** 2))

    submission = blend.tuned_blend_submission(spark, data_dir, out.out_dir)
    tuning = blend.blend_weight_tuning(spark, data_dir)
    tuned = tuning.toPandas().set_index("model_name").loc[models]
    assert tuned[["inner_weight", "subgroup_weight"]].min(axis=None) >= 0
    assert list(
        tuned.groupby("subgroup").inner_weight.sum()[[*"ABCD"]]
    ) == pytest.approx([1] * 4)
    tuned_rmse = rmse(
        np.abs(predictions @ (tuned.inner_weight * tuned.subgroup_weight))
    )
    assert list(tuned.rmse) == pytest.approx([tuned_rmse] * 10)
    assert set(tuned.scored_keys) == {len(keys)}
    assert tuned_rmse <= min(
        1.0001 * rmse(np.abs(min(candidates, key=rmse))), tuned.start_rmse.min()
    )

    expected = blend.blend_submission(
        spark, data_dir, subgroups=blend.subgroups_from_weights(tuning)
    )
    assert dict(submission.collect()) == pytest.approx(
        dict(expected.collect()), abs=1e-4
    )
    assert 0 < out.table("holdout_error").first().scored_keys < len(keys) / 3
    assert read_submission_headers(out) == {"ID,item_cnt_month"}


def test_tuning_falls_back_to_default_weights_without_scored_keys(spark, empty_data):
    tuning = blend.blend_weight_tuning(spark, empty_data)
    assert set(collect_sorted_rows(tuning, "scored_keys", "start_rmse", "rmse")) == {
        (0, None, None)
    }
    assert blend.subgroups_from_weights(tuning) == normalize_weights(
        blend.DEFAULT_BLEND
    )
    assert blend.tuned_blend_submission(spark, empty_data).collect() == []
