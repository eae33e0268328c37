"""Forecast units from each key's monthly time series."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabcast.functions.dates import parse_date
from tabcast.functions.values import clip
from tabcast.models.base import FitResult
from tabcast.models.linear import fit_least_squares
from tabcast.models.recurrent import RecurrentSettings
from tabcast.models.sequence import Learner, fit_sequence_forecaster, forecast_next
from tabcast.operators.series import period_columns, sequence_windows
from tabcast.plans.forecasting.history import (
    LAST_MONTH,
    forecast_key_history,
    build_monthly_series,
    months_through,
)
from tabcast.plans.forecasting.submission import UNIT_BOUNDS, write_submission
from tabcast.plans.registry import job
from tabcast.plans.sales.corrections import remove_dropped_rows
from tabcast.plans.sales.quality import date_report
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.scratch import materialize
from tabcast.sources.tables import read_table


def build_key_windows(keys: DataFrame, sales: DataFrame, last_month: int) -> DataFrame:
    """Build each key's windows, materializing the series for reuse in training and forecasting."""
    history = materialize(build_monthly_series(keys, sales, last_month))
    return sequence_windows(history, "id", months_through(last_month))


def build_corrected_windows(
    spark: SparkSession, data_dir: str, last_month: int
) -> DataFrame:
    """Build each key's windows, excluding the sales rows dropped by ``sales_corrections``."""
    corrections = read_table(spark, data_dir, "sales_corrections")
    sales = remove_dropped_rows(read_table(spark, data_dir, "daily_sales"), corrections)
    return build_key_windows(
        read_table(spark, data_dir, "forecast_keys"), sales, last_month
    )


def fit_units_forecaster(
    windows: DataFrame, last_month: int, learner: Learner = None
) -> FitResult:
    """Fit a single model across all keys to predict ``last_month`` from all preceding months."""
    return fit_sequence_forecaster(windows, "id", last_month, learner)


def forecast_units(model: PipelineModel, windows: DataFrame) -> DataFrame:
    """Return ``id`` and the clipped ``item_cnt_month`` forecast for the month after the windows."""
    forecasts = forecast_next(model, windows, UNIT_BOUNDS, "item_cnt_month")
    return forecasts.select("id", "item_cnt_month")


@job
def sequence_forecast_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_month: int = LAST_MONTH,
    learner: Learner = None,
) -> DataFrame:
    """Forecast next month's units with the sequence model, from raw sales to the submission file.

    Writes the ``submission``, the ``training_error`` and a ``date_report`` of the raw sales.
    Rows with invalid dates are still included, since series are grouped by ``date_block_num``.
    """
    windows = build_corrected_windows(spark, data_dir, last_month)
    fit_result = fit_units_forecaster(windows, last_month, learner)
    sales = read_table(spark, data_dir, "daily_sales")
    outputs = JobOutputs(spark, out_dir)
    outputs.write_tables(
        {
            "date_report": lambda: date_report(sales, parse_date("sale_date")),
            "training_error": lambda: fit_result.history(
                spark, "step_no", "mse", first_step=1
            ),
        }
    )
    return write_submission(outputs, forecast_units(fit_result.model, windows))


@job
def recurrent_forecast_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Run the sequence forecast with the recurrent network instead of the linear model."""
    return sequence_forecast_submission(
        spark, data_dir, out_dir, last_month, RecurrentSettings()
    )


@job
def sequence_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    last_month: int = LAST_MONTH,
    learner: Learner = None,
) -> DataFrame:
    """Hold out the latest month and return its forecast, actuals and the previous month's units."""
    history = materialize(forecast_key_history(spark, data_dir, last_month))
    [holdout_col] = period_columns([last_month])
    windows = sequence_windows(
        history, "id", months_through(last_month - 1), keep=[holdout_col]
    )
    model = fit_units_forecaster(windows, last_month - 1, learner).model
    return forecast_next(model, windows, UNIT_BOUNDS, "forecast").select(
        "id",
        clip(holdout_col, *UNIT_BOUNDS).alias("actual"),
        clip("train_label", *UNIT_BOUNDS).alias("last_month"),
        "forecast",
    )


@job
def recurrent_forecast_backtest(
    spark: SparkSession, data_dir: str, last_month: int = LAST_MONTH
) -> DataFrame:
    """Run the sequence backtest with the recurrent network, to compare it with the linear model."""
    return sequence_forecast_backtest(spark, data_dir, last_month, RecurrentSettings())


@job
def lag_regression_fit(
    spark: SparkSession, data_dir: str, last_month: int = LAST_MONTH
) -> DataFrame:
    """Fit a linear regression of the latest month on earlier months and return its coefficients."""
    history = materialize(forecast_key_history(spark, data_dir, last_month))
    *lag_cols, label_col = period_columns(months_through(last_month))
    return fit_least_squares(history, lag_cols, label_col).coefficients(spark, "mse")


@job
def recurrent_forecaster_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_month: int = LAST_MONTH,
    settings: RecurrentSettings = RecurrentSettings(),
) -> DataFrame:
    """Train the recurrent network on every key's series and return its weights.

    Writes the ``model`` and its per-epoch ``training_history``.
    """
    keys = read_table(spark, data_dir, "forecast_keys")
    windows = build_key_windows(
        keys, read_table(spark, data_dir, "daily_sales"), last_month
    )
    fit_result = fit_units_forecaster(windows, last_month, settings)
    if not fit_result.training_rows:
        raise ValueError("There are no forecast keys to train on")
    outputs = JobOutputs(spark, out_dir)
    outputs.write_table(
        "training_history", fit_result.history(spark, "epoch_no", "mse", first_step=0)
    )
    return outputs.write_model("model", fit_result.model).stages[-1].weight_table(spark)
