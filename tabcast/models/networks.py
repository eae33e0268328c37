"""Training of dense neural networks and scoring with pretrained weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabcast.functions.values import sigmoid, weighted_sum
from tabcast.models.base import (
    FitResult,
    assemble_features,
    select_complete_rows,
    empty_fit_result,
)
from tabcast.sources.scratch import materialize

# Training on a row costs far more than reading it, so file size is a poor guide to partitioning.
_MIN_ROWS_PER_TASK = 2_000


@dataclass(frozen=True)
class DenseLayer:
    """Layer parameters: ``weights[i, j]`` connects input j to unit i, whose bias is ``bias[i]``."""

    weights: np.ndarray
    bias: np.ndarray


def fit_network(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    hidden_units: Sequence[int],
    steps: int = 20,
    seed: int = 0,
) -> FitResult:
    """Train an MLP classifier on the standardized, complete rows whose label is 0 or 1.

    Each step uses the full-batch gradient.
    """
    train_df = materialize(
        select_complete_rows(df, [*features, label]).filter(col(label).isin(0, 1))
    )
    num_rows = train_df.count()
    if not num_rows:
        return empty_fit_result(features)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK
    )
    if train_df.rdd.getNumPartitions() < num_tasks:
        train_df = train_df.repartition(num_tasks)
    stages = [
        assemble_features(features, into="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        MultilayerPerceptronClassifier(
            labelCol=label,
            layers=[len(features), *hidden_units, 2],
            maxIter=steps,
            seed=seed,
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    return FitResult(model, num_rows, model.stages[-1].summary().objectiveHistory)


def score_network(features: Sequence[str], layers: Sequence[DenseLayer]) -> Column:
    """Score a dense network that has no hidden activations and a single sigmoid output unit.

    Linear layers collapse into one weighted sum, so each row costs one multiplication per feature.
    """
    weights = np.eye(len(features))
    bias = np.zeros(len(features))
    for layer in layers:
        weights = layer.weights @ weights
        bias = layer.weights @ bias + layer.bias
    if len(bias) != 1:
        raise ValueError(f"The last layer must have one unit, not {len(bias)}")
    return sigmoid(weighted_sum(dict(zip(features, weights[0]))) + float(bias[0]))
