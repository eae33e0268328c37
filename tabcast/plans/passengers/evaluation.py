"""Evaluate saved predictions and training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabcast.functions.values import score_to_class
from tabcast.operators.joins import (
    attach_predictions,
    split_by_membership,
    union_by_name,
)
from tabcast.operators.metrics import accuracy, confusion_counts
from tabcast.operators.running import running_mean
from tabcast.plans.registry import job
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.tables import read_table


@job
def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and squared error of the saved survival probabilities."""
    return accuracy(
        read_table(spark, data_dir, "passenger_labels"), "survived", "earlier_score"
    )


@job
def score_accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and squared error separately for train and test to help detect leakage."""
    labels = read_table(spark, data_dir, "passenger_labels")
    splits = {
        name: read_table(spark, data_dir, f"passengers_{name}")
        for name in ("train", "test")
    }
    split_labels = split_by_membership(labels, "passenger_id", splits)
    metrics = {
        name: accuracy(df, "survived", "earlier_score")
        for name, df in split_labels.items()
    }
    return union_by_name(metrics, "split")


@job
def prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and agreement between saved test predictions and labels."""
    test = read_table(spark, data_dir, "passengers_test", ["passenger_id"])
    predictions = attach_predictions(
        test, _read_saved_predictions(spark, data_dir), "passenger_id"
    )
    return confusion_counts(predictions, "survived", "survived_pre")


@job
def passenger_predictions_attach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the saved class predictions to the test set by id and write it as ``passengers``."""
    test = read_table(spark, data_dir, "passengers_test")
    predictions = _read_saved_predictions(spark, data_dir).drop("survived")
    stored = JobOutputs(spark, out_dir).write_table(
        "passengers", attach_predictions(test, predictions, "passenger_id")
    )
    return stored.select("passenger_id", "passenger_name", "survived_pre")


@job
def running_batch_loss(
    spark: SparkSession, data_dir: str, every: int = 10
) -> DataFrame:
    """Deduplicate the training log and compute the running mean batch loss per run and epoch."""
    log = read_table(spark, data_dir, "training_log").distinct()
    means = running_mean(log, ["run_id", "epoch_no"], "batch_no", "loss", every)
    return means.withColumnsRenamed(
        {"value_count": "batches_counted", "mean_value": "mean_loss"}
    )


def _read_saved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passenger_labels").select(
        "passenger_id",
        "survived",
        score_to_class("earlier_score").alias("survived_pre"),
    )
