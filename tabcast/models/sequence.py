"""A global one-step-ahead forecaster, trained on windows of lagged values from all series."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabcast.functions.values import clip
from tabcast.models.base import FitResult, feature_columns, predict
from tabcast.models.boosting import BoostingSettings, fit_boosted_regressor
from tabcast.models.linear import fit_least_squares
from tabcast.models.recurrent import RecurrentSettings, fit_recurrent

Bounds = tuple[float, float]
Learner = BoostingSettings | RecurrentSettings | None
"""Settings that select the type of model to fit. None selects linear least squares."""


def fit_sequence_forecaster(
    windows: DataFrame, key: str, num_lags: int, learner: Learner = None
) -> FitResult:
    """Fit a model on the raw ``train_input`` and ``train_label`` of ``series.sequence_windows``."""
    features = [f"lag_{lag}" for lag in range(num_lags, 0, -1)]
    labelled_df = windows.withColumnRenamed("train_label", "label")
    train_df = _with_inputs(labelled_df, "train_input", features)
    match learner:
        case None:
            return fit_least_squares(train_df, features, "label")
        case BoostingSettings():
            return fit_boosted_regressor(train_df, features, "label", learner)
        case RecurrentSettings():
            return fit_recurrent(train_df, key, features, "label", learner)
    raise TypeError(f"Not the settings of a forecaster: {learner!r}")


def forecast_next(
    model: PipelineModel, windows: DataFrame, bounds: Bounds, into: str
) -> DataFrame:
    """Add the clipped forecast for the period after each ``forecast_input``."""
    input_df = _with_inputs(windows, "forecast_input", feature_columns(model))
    return predict(model, input_df, into).select(
        *windows.columns, clip(into, *bounds).alias(into)
    )


def _with_inputs(windows: DataFrame, array_col: str, features: list[str]) -> DataFrame:
    """Expand ``array_col`` into one feature column per element, from oldest to newest."""
    return windows.withColumns(
        {name: col(array_col)[i] for i, name in enumerate(features)}
    )
