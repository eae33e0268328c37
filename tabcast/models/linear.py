"""Logistic and least-squares regression, each with an intercept."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tabcast.models.base import (
    FitResult,
    assemble_features,
    select_complete_rows,
    empty_fit_result,
)
from tabcast.sources.scratch import materialize

logger = logging.getLogger(__name__)

_MAX_ITERATIONS = 200

# With a smaller gradient, the change in loss is below rounding error and the line search fails.
_TOLERANCE = 5e-7


def fit_logistic(
    df: DataFrame, features: Sequence[str], label_col: str, penalty: float = 0.0
) -> FitResult:
    """Fit logistic regression to convergence on the complete rows whose label is 0 or 1.

    Duplicate rows are first aggregated into one weighted row. The loss is unchanged, and each
    optimizer iteration scans only the distinct rows. The loss history is the mean log loss plus
    any L2 ``penalty``, starting before the first iteration.
    """
    train_df = materialize(
        select_complete_rows(df, [*features, label_col])
        .filter(col(label_col).isin(0, 1))
        .groupBy(*features, col(label_col).cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    num_rows = train_df.agg(F.sum("weight")).first()[0]
    if not num_rows:
        return empty_fit_result(features)
    assembler = assemble_features(features)
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=penalty,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(assembler.transform(train_df))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        logger.warning(
            "The logistic fit has not converged after %d steps", _MAX_ITERATIONS
        )
    return FitResult(
        PipelineModel([assembler, model]), num_rows, model.summary.objectiveHistory
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label_col: str
) -> FitResult:
    """Fit unregularized least squares on the complete rows. The loss history holds only the final MSE.

    The normal equations are aggregated in one pass. If they are singular, as with a constant or
    duplicate feature, MLlib iterates on those aggregates, so the high iteration limit and tight
    tolerance require no extra pass over the data.
    """
    train_df = select_complete_rows(df, [*features, label_col])
    if train_df.isEmpty():
        return empty_fit_result(features)
    assembler = assemble_features(features)
    estimator = LinearRegression(
        labelCol=label_col, solver="normal", maxIter=10_000, tol=1e-15
    )
    model = estimator.fit(assembler.transform(train_df))
    summary = model.summary
    return FitResult(
        PipelineModel([assembler, model]),
        summary.numInstances,
        [summary.meanSquaredError],
    )
