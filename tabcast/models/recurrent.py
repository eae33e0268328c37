"""Distributed training of the LSTM forecaster.

Running a Spark job per batch would make the job count grow with the data. Instead, each epoch
reshuffles the series into a fixed number of shards. Each shard starts from the shared weights and
streams its rows through Adam, using its share of the batch size, and Spark averages the results
(iterative parameter mixing; McDonald, Hall and Mann, 2010). An epoch takes one shuffle and one job
at any data size. The model depends only on the data and the settings, not on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, pmod
from pyspark.taskcontext import TaskContext

from tabcast.models import lstm
from tabcast.models.base import FitResult, select_complete_rows, empty_fit_result
from tabcast.operators.batching import epoch_shuffle_key
from tabcast.sources.scratch import materialize
from tabcast.sources.tables import create_literal_table

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7


@dataclass(frozen=True)
class RecurrentSettings:
    """Network and training hyperparameters.

    The ``shards`` train in parallel and split each batch, so an epoch takes about
    ``rows / batch_size`` steps for any shard count. On a large cluster, increase both ``shards``
    and ``batch_size``.
    """

    units: int = 64
    dropout: float = 0.4
    epochs: int = 10
    batch_size: int = 4096
    learning_rate: float = 0.001
    seed: int = 0
    shards: int = 8

    def __post_init__(self):
        if not 2 <= self.shards <= self.batch_size:
            raise ValueError(
                f"Use between 2 and {self.batch_size} shards, not {self.shards}"
            )


class RecurrentModel(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Trained LSTM that adds a ``prediction`` column for the series in the input columns."""

    units = Param(
        Params._dummy(), "units", "number of memory units", TypeConverters.toInt
    )
    weights = Param(
        Params._dummy(), "weights", "flat weight vector", TypeConverters.toListFloat
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per weight, keyed by ``tensor``, ``row_no`` and ``column_no``."""
        weights = np.array(self.getOrDefault(self.weights))
        rows = [
            (name, *index, weight)
            for name, tensor in lstm.unflatten_weights(
                weights, self.getOrDefault(self.units)
            ).items()
            for index, weight in np.ndenumerate(tensor)
        ]
        schema = "tensor string, row_no bigint, column_no bigint, weight double"
        return create_literal_table(spark, rows, schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = np.array(self.getOrDefault(self.weights))
        predict_fn = partial(lstm.forecast, weights, self.getOrDefault(self.units))

        @arrow_udf("double")
        def forecast(series: pa.Array) -> pa.Array:
            return pa.array(predict_fn(_as_matrix(series)))

        values = [coalesce(name, lit(0.0)) for name in self.getInputCols()]
        return dataset.withColumn("prediction", forecast(array(*values)))


def fit_recurrent(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    settings: RecurrentSettings = RecurrentSettings(),
) -> FitResult:
    """Train an LSTM on the complete rows, with ``features`` ordered from oldest to newest.

    ``key`` uniquely identifies a row. The returned losses are the training MSE of each epoch.
    """
    example = array(*features, label).cast("array<float>").alias("example")
    train_df = materialize(
        select_complete_rows(df, [key, *features, label]).select(key, example)
    )
    num_rows = train_df.count()
    if not num_rows:
        return empty_fit_result(features, settings.epochs)
    shard_id = pmod("draw", lit(settings.shards)).cast("int")

    weights = lstm.initial_weights(settings.units, settings.seed)
    state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
    steps, losses = 0.0, []
    for epoch in range(settings.epochs):
        totals = (
            train_df.withColumn("draw", epoch_shuffle_key(key, epoch, settings.seed))
            .repartitionById(settings.shards, shard_id)
            .sortWithinPartitions("draw", key)
            .mapInArrow(
                partial(_train_shard, state, steps, epoch, settings),
                "position int, total double",
            )
            .groupBy("position")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        means = totals.sort_by("position")["total"].to_numpy() / num_rows
        state, (steps, loss) = (
            means[:-2].astype(np.float32).reshape(3, -1),
            means[-2:].tolist(),
        )
        losses.append(loss)
    final_weights = state[0].tolist()
    model = RecurrentModel(
        inputCols=list(features), units=settings.units, weights=final_weights
    )
    return FitResult(PipelineModel([model]), num_rows, losses)


def _train_shard(
    start: np.ndarray,
    steps: float,
    epoch: int,
    settings: RecurrentSettings,
    records: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one Adam step per batch. Yield the state, step count and loss, weighted by row count."""
    state = start.copy()
    rng = np.random.default_rng([settings.seed, epoch, TaskContext.get().partitionId()])
    num_rows, total_loss = 0, 0.0
    for batch in _iter_batches(records, settings.batch_size // settings.shards):
        keep_mask = rng.random((len(batch), settings.units)) >= settings.dropout
        scaled_mask = keep_mask / np.float32(1 - settings.dropout)
        loss, gradient = lstm.loss_and_gradient(
            state[0], settings.units, batch[:, :-1], batch[:, -1], scaled_mask
        )
        steps += 1
        _adam_step(state, gradient, steps, settings.learning_rate)
        num_rows += len(batch)
        total_loss += loss * len(batch)
    totals = np.append(np.append(state, steps) * num_rows, total_loss)
    yield pa.record_batch(
        {"position": np.arange(len(totals), dtype=np.int32), "total": totals}
    )


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, step: float, learning_rate: float
) -> None:
    """Update the weights and both moment estimates in place."""
    weights, first_moment, second_moment = state
    first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
    second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
    step_size = (
        learning_rate * math.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
    )
    weights -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)


def _iter_batches(
    records: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    """Yield the examples as matrices of ``batch_size`` rows; only the last may be smaller."""
    buffer = None
    for record_batch in records:
        chunk = _as_matrix(record_batch["example"])
        buffer = chunk if buffer is None else np.concatenate([buffer, chunk])
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer is not None and len(buffer):
        yield buffer


def _as_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
