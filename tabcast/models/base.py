"""Shared utilities for model training and prediction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabcast.functions.values import all_not_null, sigmoid, weighted_sum
from tabcast.sources.tables import create_literal_table

# MLlib returns an infinite intercept for single-class data. This logit gives the same probability.
_MAX_LOGIT = 40.0


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its training row count and per-step training loss."""

    model: PipelineModel
    training_rows: int
    losses: Sequence[float | None]

    def history(
        self, spark: SparkSession, step_col: str, loss_col: str, first_step: int
    ) -> DataFrame:
        """Return the loss history as a DataFrame, using ``step_col`` and ``loss_col`` as column names."""
        rows = [
            (*entry, self.training_rows) for entry in enumerate(self.losses, first_step)
        ]
        return create_literal_table(
            spark, rows, f"{step_col} bigint, {loss_col} double, training_rows bigint"
        )

    def coefficients(self, spark: SparkSession, loss_col: str) -> DataFrame:
        """Return a linear model's intercept and weights, one per row, with the final loss in ``loss_col``."""
        terms = ["intercept", *feature_columns(self.model)]
        values = [0.0] * len(terms)
        if self.training_rows:
            linear_model = self.model.stages[-1]
            intercept = np.nan_to_num(
                linear_model.intercept, posinf=_MAX_LOGIT, neginf=-_MAX_LOGIT
            )
            values = [intercept, *linear_model.coefficients.toArray()]
        return create_literal_table(
            spark,
            [
                (*entry, self.training_rows, self.losses[-1])
                for entry in zip(terms, values)
            ],
            f"term string, coefficient double, training_rows bigint, {loss_col} double",
        )


def assemble_features(
    columns: Sequence[str], into: str = "features"
) -> VectorAssembler:
    """Create a ``VectorAssembler`` for numeric columns that keeps rows with missing values."""
    return VectorAssembler(
        inputCols=list(columns), outputCol=into, handleInvalid="keep"
    )


def select_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and drop rows where any of them is missing.

    ``dropna`` would add a single constraint over all columns, from which the optimizer derives a
    variant for every subset of the computed columns. With thirty features, it runs out of memory.
    """
    return df.select(*columns).filter(all_not_null(columns))


def empty_fit_result(features: Sequence[str], num_steps: int = 1) -> FitResult:
    """Return the result for an empty training set: a model that always predicts null."""
    null_predictor = SQLTransformer(
        statement="SELECT *, CAST(NULL AS DOUBLE) AS prediction FROM __THIS__"
    )
    return FitResult(
        PipelineModel([assemble_features(features), null_predictor]),
        0,
        [None] * num_steps,
    )


def feature_columns(model: PipelineModel) -> list[str]:
    """Return the model's input column names."""
    return model.stages[0].getInputCols()


def predict(model: PipelineModel, df: DataFrame, into: str) -> DataFrame:
    """Add column ``into`` with a regressor's prediction or a classifier's probability of class 1.

    Rows with a missing feature are kept and get a null prediction.
    """
    features = feature_columns(model)
    predictor = model.stages[-1]
    is_classifier = predictor.hasParam("probabilityCol")
    if len(model.stages) == 2 and isinstance(
        predictor, LinearRegressionModel | LogisticRegressionModel
    ):
        # Score linear models as a column expression to use codegen and avoid building a vector per row.
        margin = (
            weighted_sum(dict(zip(features, predictor.coefficients.toArray())))
            + predictor.intercept
        )
        return df.withColumn(into, sigmoid(margin) if is_classifier else margin)
    prediction = (
        vector_to_array(col("probability"))[1] if is_classifier else col("prediction")
    )
    return model.transform(df).select(
        *df.columns, when(all_not_null(features), prediction).alias(into)
    )
