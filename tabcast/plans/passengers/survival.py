"""Train survival classifiers and score passengers with them.

Models are fitted on the training rows that have all features and a label of 0 or 1. During
scoring, rows with a missing feature are kept and get a null score.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod

from tabcast.functions.values import score_to_class
from tabcast.models.base import FitResult, select_complete_rows, predict
from tabcast.models.linear import fit_logistic
from tabcast.models.networks import DenseLayer, fit_network, score_network
from tabcast.operators.encoding import MAX_LEVELS
from tabcast.operators.metrics import accuracy, confusion_counts
from tabcast.plans.passengers.features import (
    BASE_FEATURES,
    encode_passengers,
    with_base_features,
)
from tabcast.plans.passengers.preparation import read_imputed_passengers, read_labels
from tabcast.plans.registry import job
from tabcast.session import run_concurrently
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.scratch import materialize
from tabcast.sources.tables import create_literal_table, read_table

HIDDEN_UNITS = (122, 32)

# A rare level may contain only survivors. Light regularization keeps its coefficient finite.
_INDICATOR_PENALTY = 1e-4


def fit_survival_model(train: DataFrame) -> FitResult:
    """Fit a maximum-likelihood logistic regression on the six base features."""
    return fit_logistic(with_base_features(train), BASE_FEATURES, "survived")


def train_and_save_survival_network(
    train: DataFrame, outputs: JobOutputs
) -> PipelineModel:
    """Train the dense network and save it as ``model``, along with its ``training_history``."""
    fit = fit_network(
        with_base_features(train), BASE_FEATURES, "survived", HIDDEN_UNITS
    )
    history = fit.history(outputs.spark, "step_no", "log_loss", first_step=0)
    outputs.write_table("training_history", history)
    return outputs.write_model("model", fit.model)


def score_passengers(model: PipelineModel, passengers: DataFrame) -> DataFrame:
    """Add ``score`` and the predicted class ``survived_pre``, using a base-feature model."""
    scored = predict(model, with_base_features(passengers), "score")
    return scored.withColumn("survived_pre", score_to_class("score"))


@job
def survival_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic survival model and return its coefficients."""
    fit = fit_survival_model(read_table(spark, data_dir, "passengers_train"))
    return fit.coefficients(spark, "log_loss")


@job
def classifier_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's training loss per iteration, for checking convergence."""
    fit = fit_survival_model(read_table(spark, data_dir, "passengers_train"))
    return fit.history(spark, "step_no", "log_loss", first_step=0)


@job
def survival_network_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a dense network and score the training passengers with it.

    Writes the ``model`` and its ``training_history``.
    """
    train = read_table(spark, data_dir, "passengers_train")
    model = train_and_save_survival_network(train, JobOutputs(spark, out_dir))
    return score_passengers(model, train).select("passenger_id", "survived", "score")


@job
def survival_encoded_fit(
    spark: SparkSession, data_dir: str, max_levels: int = MAX_LEVELS
) -> DataFrame:
    """Train on the imputed, binned and one-hot encoded features, and score all passengers."""
    encoded = encode_passengers(read_imputed_passengers(spark, data_dir), max_levels)
    train = encoded.table.filter(col("split") == "train")
    model = fit_logistic(train, encoded.features, "survived", _INDICATOR_PENALTY).model
    return predict(model, encoded.table, "score").select(
        "split", "passenger_id", "score"
    )


def build_sinusoidal_layers(layer_sizes: Sequence[int]) -> list[DenseLayer]:
    """Build dense layers with fixed sinusoidal weights, so any engine can reproduce the scores."""
    layers = []
    for layer_no, (input_dim, units) in enumerate(pairwise(layer_sizes), 1):
        unit_no = np.arange(1, units + 1)
        input_no = np.arange(1, input_dim + 1)
        weights = np.sin(layer_no + np.outer(unit_no, input_no)) / np.sqrt(input_dim)
        layers.append(DenseLayer(weights, np.cos(layer_no + unit_no) / 10))
    return layers


@job
def network_batch_scoring(
    spark: SparkSession, data_dir: str, layers: Sequence[DenseLayer] | None = None
) -> DataFrame:
    """Score the test passengers with the given dense layers (sinusoidal weights by default)."""
    layers = layers or build_sinusoidal_layers(
        [len(BASE_FEATURES), *HIDDEN_UNITS, 2, 1]
    )
    return (
        with_base_features(read_table(spark, data_dir, "passengers_test"))
        .select("passenger_id", score_network(BASE_FEATURES, layers).alias("score"))
        .withColumn("survived_pre", score_to_class("score"))
    )


@job
def survival_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classifier: str = "logistic",
) -> DataFrame:
    """Train the classifier, score the test passengers and evaluate against their proxy labels.

    Writes ``scores``, ``predictions`` (as CSV), ``agreement`` (computed by reading the CSV back),
    the test set's ``scoring_coverage``, and ``training_accuracy``, whose unscored rows are those
    excluded from training. ``classifier`` is ``logistic`` or ``network``; the latter also writes
    its ``model`` and ``training_history``.
    """
    train = read_table(spark, data_dir, "passengers_train")
    outputs = JobOutputs(spark, out_dir)
    if classifier == "logistic":
        model = fit_survival_model(train).model
    elif classifier == "network":
        model = train_and_save_survival_network(train, outputs)
    else:
        raise ValueError(
            f"The classifier must be 'logistic' or 'network', not {classifier!r}"
        )
    train_metrics = accuracy(score_passengers(model, train), "survived", "score")
    write_tasks = {
        "accuracy": partial(outputs.write_table, "training_accuracy", train_metrics),
        "scores": partial(_write_predictions, model, data_dir, outputs),
    }
    return run_concurrently(spark, write_tasks)["scores"]


@job
def survival_network_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str = ""
) -> DataFrame:
    """Train and save the dense network, then score the test passengers with the saved model.

    Writes the ``model`` and its ``training_history``, plus ``scores``, ``predictions``,
    ``agreement`` and ``scoring_coverage`` as in ``survival_prediction``. If ``model_dir`` is the
    ``out_dir`` of an earlier run, that model is loaded instead and no training data is read.
    """
    outputs = JobOutputs(spark, out_dir)
    if model_dir:
        model = JobOutputs(spark, model_dir).model("model")
    else:
        model = train_and_save_survival_network(
            read_table(spark, data_dir, "passengers_train"), outputs
        )
    return _write_predictions(model, data_dir, outputs)


@job
def survival_holdout_accuracy(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation of the logistic model, assigning folds by passenger id.

    ``baseline_accuracy`` is from always predicting the training folds' majority class (0 on a tie).
    """
    train = with_base_features(read_table(spark, data_dir, "passengers_train"))
    complete_rows = select_complete_rows(
        train, ["passenger_id", *BASE_FEATURES, "survived"]
    )
    fold = pmod("passenger_id", lit(folds))
    valid_rows = materialize(complete_rows.filter(col("survived").isin(0, 1)))
    fold_counts = valid_rows.groupBy(fold).agg(count("*"), F.sum("survived")).collect()
    n_total, n_pos = (sum(row[index] for row in fold_counts) for index in (1, 2))

    def evaluate_fold(fold_no: int, n_holdout: int, n_holdout_pos: int) -> tuple:
        n_train = n_total - n_holdout
        if not n_train:
            return fold_no, 0, n_holdout, None, None, None
        model = fit_logistic(
            valid_rows.filter(fold != fold_no), BASE_FEATURES, "survived"
        ).model
        scored = predict(model, valid_rows.filter(fold == fold_no), "score")
        metrics = accuracy(scored, "survived", "score").first()
        baseline_correct = (
            n_holdout_pos
            if 2 * (n_pos - n_holdout_pos) > n_train
            else n_holdout - n_holdout_pos
        )
        return (
            fold_no,
            n_train,
            n_holdout,
            metrics.accuracy,
            metrics.mse,
            baseline_correct / n_holdout,
        )

    results = run_concurrently(
        spark, {str(row[0]): partial(evaluate_fold, *row) for row in fold_counts}
    )
    return create_literal_table(
        spark,
        results.values(),
        "fold_no bigint, training_rows bigint, holdout_rows bigint, "
        "accuracy double, mse double, baseline_accuracy double",
    )


def _write_predictions(
    model: PipelineModel, data_dir: str, outputs: JobOutputs
) -> DataFrame:
    """Score the test set, write labelled predictions and metrics, and return the saved scores."""
    test = read_table(outputs.spark, data_dir, "passengers_test")
    labels = read_labels(outputs.spark, data_dir)
    labelled = score_passengers(model, test).join(labels, "passenger_id", "left")
    scores = outputs.write_table(
        "scores", labelled.select("passenger_id", "survived", "score", "survived_pre")
    )
    predictions = outputs.write_csv("predictions", scores.drop("score"))
    unscored = count_if(col("score").isNull()).alias("unscored_rows")
    outputs.write_tables(
        {
            "agreement": lambda: confusion_counts(
                predictions, "survived", "survived_pre"
            ),
            "scoring_coverage": lambda: scores.agg(
                count("score").alias("scored_rows"), unscored
            ),
        }
    )
    return scores
