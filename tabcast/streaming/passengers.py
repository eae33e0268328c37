"""Streaming inference for passenger survival."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabcast.plans.passengers.survival import fit_survival_model, score_passengers
from tabcast.sources.outputs import JobOutputs
from tabcast.streaming.jobs import StreamJob, append_to_table


def score_arriving_passengers(
    passengers: DataFrame, train: DataFrame, out_dir: str
) -> StreamJob:
    """Append each passenger's survival score and predicted class to ``scores``.

    The first run fits a model on ``train`` and saves it as ``model``. Every run uses the saved
    model, so scores do not depend on when a record arrives.
    """
    outputs = JobOutputs(train.sparkSession, out_dir)
    model = outputs.model_or_fit("model", lambda: fit_survival_model(train).model)
    scores = score_passengers(model, passengers).select(
        "passenger_id", "score", "survived_pre"
    )
    return append_to_table(scores, out_dir, "scores")
