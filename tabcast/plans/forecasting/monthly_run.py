"""Run the monthly production pipeline: sequence and boosted forecasts, then their blend."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tabcast.models.boosting import BoostingSettings
from tabcast.operators.blending import Subgroup, weighted_blend
from tabcast.operators.correlation import corr_matrix
from tabcast.operators.joins import attach_predictions
from tabcast.plans.forecasting import boosted, sequence
from tabcast.plans.forecasting.history import LAST_MONTH
from tabcast.plans.forecasting.submission import write_submission
from tabcast.plans.registry import job
from tabcast.session import run_concurrently
from tabcast.sources import filesystem
from tabcast.sources.outputs import JobOutputs

_FORECASTS = ("sequence_forecast", "boosted_forecast")
_EVEN_BLEND = [Subgroup(1, dict.fromkeys(_FORECASTS, 1))]


@job
def monthly_forecast_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_month: int = LAST_MONTH,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Forecast every key with the sequence and boosted tree models, and submit their mean.

    Each stage writes one output: ``sequence_model``, ``sequence_forecast``, ``boosted_model``,
    ``boosted_forecast``, ``forecasts``, ``forecast_correlation`` and ``submission``. Rerunning
    with the same ``out_dir`` resumes the run and skips completed stages. The run fails if
    ``out_dir`` was initialized with a different ``data_dir``, ``last_month`` or ``settings``.
    """
    outputs = JobOutputs(spark, out_dir)
    source_path = filesystem.join(data_dir)
    outputs.claim(
        {
            "data_dir": source_path,
            "last_month": last_month,
            "settings": asdict(settings),
        }
    )
    run_concurrently(
        spark,
        {
            "sequence": partial(_run_sequence_stages, outputs, data_dir, last_month),
            "boosted": partial(_run_boosted_stages, outputs, data_dir, settings),
        },
    )
    if not outputs.has("forecasts"):
        outputs.write_table(
            "forecasts", _blend_forecasts(*map(outputs.table, _FORECASTS))
        )
    forecasts = outputs.table("forecasts")
    if not outputs.has("forecast_correlation"):
        outputs.write_table("forecast_correlation", corr_matrix(forecasts, _FORECASTS))
    if not outputs.has("submission"):
        write_submission(outputs, forecasts)
    return forecasts


def _run_sequence_stages(outputs: JobOutputs, data_dir: str, last_month: int) -> None:
    if outputs.has("sequence_forecast"):
        return
    windows = sequence.build_corrected_windows(outputs.spark, data_dir, last_month)
    model = outputs.model_or_fit(
        "sequence_model",
        lambda: sequence.fit_units_forecaster(windows, last_month).model,
    )
    outputs.write_table("sequence_forecast", sequence.forecast_units(model, windows))


def _run_boosted_stages(
    outputs: JobOutputs, data_dir: str, settings: BoostingSettings
) -> None:
    if outputs.has("boosted_forecast"):
        return

    def fit_model() -> PipelineModel:
        train = boosted.boosted_training_table(outputs.spark, data_dir)
        return boosted.fit_units_trees(train, settings).model

    model = outputs.model_or_fit("boosted_model", fit_model)
    _, keys = boosted.read_inputs(outputs.spark, data_dir)
    outputs.write_table("boosted_forecast", boosted.forecast_units(model, keys))


def _blend_forecasts(
    sequence_forecast: DataFrame, boosted_forecast: DataFrame
) -> DataFrame:
    """Join both forecasts and add their mean, falling back to the sequence forecast if null."""
    joined = attach_predictions(
        sequence_forecast.withColumnRenamed("item_cnt_month", "sequence_forecast"),
        boosted_forecast.withColumnRenamed("item_cnt_month", "boosted_forecast"),
        "id",
    )
    blend = coalesce(weighted_blend(_EVEN_BLEND), "sequence_forecast")
    return joined.withColumn("item_cnt_month", blend)
