"""Compare, score and blend forecasts from external models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, groupby
from string import ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, pmod, xxhash64

from tabcast.operators.blending import (
    ScoredBlend,
    Subgroup,
    model_weights,
    score_blend,
    tune_blend,
    weighted_blend,
)
from tabcast.operators.correlation import corr_matrix, mean_correlation
from tabcast.operators.joins import attach_predictions, left_join_fill
from tabcast.operators.measures import group_sum
from tabcast.operators.metrics import mean_squared_errors
from tabcast.operators.ranking import rank_into_groups
from tabcast.plans.forecasting.history import LAST_MONTH
from tabcast.plans.forecasting.submission import write_submission
from tabcast.plans.registry import job
from tabcast.plans.sales.preparation import SHOP_ITEM
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.schemas import EXTERNAL_MODELS
from tabcast.sources.scratch import materialize
from tabcast.sources.tables import create_literal_table, read_table

# Four subgroups of the first ten models, with hand-tuned weights.
DEFAULT_BLEND = (
    Subgroup(10, {"model_2": 5, "model_3": 5, "model_6": 2, "model_9": 1}),
    Subgroup(25, {"model_4": 1, "model_5": 1}),
    Subgroup(2, {"model_7": 2, "model_8": 1}),
    Subgroup(100, {"model_0": 5, "model_1": 1}),
)

# Ranked models are split into consecutive subgroups of these sizes; the rest form a final one.
SUBGROUP_SIZES = (4, 2, 2)

# Mean correlations equal to this many decimals tie, so floating-point error cannot affect ranks.
_TIE_DECIMALS = 9

_ERROR_METRICS_SCHEMA = "scored_keys bigint, start_rmse double, rmse double"


def read_member_forecasts(
    spark: SparkSession, data_dir: str, subgroups: Sequence[Subgroup]
) -> DataFrame:
    """Read ``id`` and the forecast columns of the blend's models, ordered by model number."""
    members = sorted(model_weights(subgroups), key=EXTERNAL_MODELS.index)
    return read_table(spark, data_dir, "model_forecasts", ["id", *members])


def rank_models(matrix: DataFrame) -> DataFrame:
    """Rank a correlation matrix's models by descending mean correlation and assign subgroups."""
    order_by = [
        F.round("mean_correlation", _TIE_DECIMALS).desc_nulls_last(),
        array_position(lit(list(EXTERNAL_MODELS)), col("column_name")),
    ]
    ranked = rank_into_groups(mean_correlation(matrix), order_by, SUBGROUP_SIZES)
    return ranked.withColumnsRenamed(
        {"column_name": "model_name", "rank": "model_rank"}
    )


def read_actuals(spark: SparkSession, data_dir: str, month: int) -> DataFrame:
    """Return each forecast key's ``id`` and ``actual`` net units for the given month."""
    sales = read_table(spark, data_dir, "daily_sales").filter(
        col("date_block_num") == month
    )
    units = group_sum(sales, SHOP_ITEM, {"actual": "item_cnt_day"})
    keys = read_table(spark, data_dir, "forecast_keys")
    return left_join_fill(keys, units, SHOP_ITEM).select("id", "actual")


@job
def model_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the blend's models to help identify redundant ones."""
    matrix = corr_matrix(
        read_member_forecasts(spark, data_dir, DEFAULT_BLEND).drop("id")
    )
    return matrix.withColumnsRenamed({"column_a": "model_a", "column_b": "model_b"})


@job
def model_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the blend's models by mean correlation and split them into four subgroups."""
    return rank_models(
        corr_matrix(read_member_forecasts(spark, data_dir, DEFAULT_BLEND).drop("id"))
    )


@job
def model_forecast_errors(
    spark: SparkSession, data_dir: str, last_month: int = LAST_MONTH
) -> DataFrame:
    """Compute each external model's MSE and RMSE, with the latest month as a proxy for the next."""
    forecasts = read_table(spark, data_dir, "model_forecasts")
    labeled = attach_predictions(
        read_actuals(spark, data_dir, last_month), forecasts, "id"
    )
    return mean_squared_errors(labeled, "actual", EXTERNAL_MODELS).withColumnsRenamed(
        {"scored_rows": "scored_keys", "unscored_rows": "unscored_keys"}
    )


@job
def blend_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    subgroups: Sequence[Subgroup] = DEFAULT_BLEND,
) -> DataFrame:
    """Blend the external forecasts into one submission.

    Writes the ``submission``, plus the models' ``correlations`` and ``ranking`` to guide manual
    weight tuning. The blend weights are not derived from these tables.
    """
    forecasts = read_member_forecasts(spark, data_dir, subgroups)
    outputs = JobOutputs(spark, out_dir)
    matrix = outputs.write_table("correlations", corr_matrix(forecasts.drop("id")))
    outputs.write_table("ranking", rank_models(matrix))
    blended = forecasts.withColumn("item_cnt_month", weighted_blend(subgroups))
    return write_submission(outputs, blended)


@job
def blend_weight_tuning(
    spark: SparkSession, data_dir: str, last_month: int = LAST_MONTH, attempts: int = 4
) -> DataFrame:
    """Tune the blend weights against the latest month's actuals.

    Returns one row per model, with the blend's RMSE before and after tuning. Use
    ``subgroups_from_weights`` to convert the result to a blend's ``subgroups``.
    """
    labeled = _read_actuals_with_forecasts(spark, data_dir, last_month)
    return weight_table(spark, tune_blend(labeled, "actual", DEFAULT_BLEND, attempts))


@job
def tuned_blend_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_month: int = LAST_MONTH,
    attempts: int = 4,
) -> DataFrame:
    """Tune the blend on the latest month and build a submission with the tuned weights.

    Writes the ``weights``, the resulting ``submission``, and the ``holdout_error`` of a separate
    tuning run evaluated on a 20% holdout of the keys.
    """
    labeled = materialize(_read_actuals_with_forecasts(spark, data_dir, last_month))
    is_holdout = pmod(xxhash64("id"), lit(5)) == 0

    def tune_weights(df: DataFrame) -> list[ScoredBlend]:
        return tune_blend(df, "actual", DEFAULT_BLEND, attempts)

    def evaluate_holdout() -> DataFrame:
        blends = DEFAULT_BLEND, tune_weights(labeled.filter(~is_holdout))[-1].subgroups
        baseline, tuned = (
            score_blend(labeled.filter(is_holdout), "actual", blend) for blend in blends
        )
        return create_literal_table(
            spark,
            [(baseline.scored_rows, baseline.rmse, tuned.rmse)],
            _ERROR_METRICS_SCHEMA,
        )

    outputs = JobOutputs(spark, out_dir)
    stored = outputs.write_tables(
        {
            "weights": lambda: weight_table(spark, tune_weights(labeled)),
            "holdout_error": evaluate_holdout,
        }
    )
    subgroups = subgroups_from_weights(stored["weights"])
    forecasts = read_member_forecasts(spark, data_dir, subgroups)
    blended = forecasts.withColumn("item_cnt_month", weighted_blend(subgroups))
    return write_submission(outputs, blended)


@job
def model_forecast_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each external model to the first earlier one it duplicates wherever both are non-null."""
    forecasts = read_table(spark, data_dir, "model_forecasts")
    pairs = list(combinations(EXTERNAL_MODELS, 2))
    # Count the rows where both models are non-null; null if there are none or any values differ.
    overlap_counts = [
        expr(f"if(every({a} = {b}), count({a} = {b}), NULL)") for a, b in pairs
    ]
    duplicate_of = {}
    for (original, duplicate), count in zip(
        pairs, forecasts.agg(*overlap_counts).first()
    ):
        if count:
            duplicate_of.setdefault(duplicate, (original, count))
    rows = [
        (model, *duplicate_of.get(model, (None, None))) for model in EXTERNAL_MODELS
    ]
    return create_literal_table(
        spark, rows, "model_name string, copy_of string, shared_rows bigint"
    )


def weight_table(spark: SparkSession, history: Sequence[ScoredBlend]) -> DataFrame:
    """Return a tuning run's final weights, one row per model, with its initial and final RMSE."""
    baseline, tuned = history[0], history[-1]
    rows = [
        (
            model,
            group_name,
            inner_weight,
            group.weight,
            tuned.scored_rows,
            baseline.rmse,
            tuned.rmse,
        )
        for group_name, group in zip(ascii_uppercase, tuned.subgroups)
        for model, inner_weight in group.members.items()
    ]
    weights_schema = "model_name string, subgroup string, inner_weight double, subgroup_weight double"
    return create_literal_table(
        spark, rows, f"{weights_schema}, {_ERROR_METRICS_SCHEMA}"
    )


def subgroups_from_weights(weights: DataFrame) -> list[Subgroup]:
    """Reconstruct a blend's subgroups from the output of ``weight_table``."""
    rows = weights.select(
        "subgroup", "subgroup_weight", "model_name", "inner_weight"
    ).collect()
    groups = groupby(sorted(rows), key=lambda row: row[:2])
    return [
        Subgroup(weight, dict(row[2:] for row in members))
        for (_, weight), members in groups
    ]


def _read_actuals_with_forecasts(
    spark: SparkSession, data_dir: str, month: int
) -> DataFrame:
    actuals = read_actuals(spark, data_dir, month)
    return actuals.join(read_member_forecasts(spark, data_dir, DEFAULT_BLEND), "id")
