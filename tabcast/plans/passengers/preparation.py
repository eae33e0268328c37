"""Union the training and test passengers and impute missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabcast.operators.broadcasting import broadcast_if_small, fits_broadcast
from tabcast.operators.imputation import impute_by_group, impute_cascade, impute_median
from tabcast.operators.joins import union_by_name
from tabcast.plans.registry import job
from tabcast.sources.scratch import write_scratch_table
from tabcast.sources.tables import read_table

AGE_IMPUTATION_KEYS = ("pclass", "sibsp", "parch", "embarked", "is_male")
"""Grouping columns used to impute missing ages."""

DEFAULT_PORT = "S"

# Approximate maximum number of passenger scans per job. Each scan broadcasts the labels again.
_EXPECTED_PASSES = 16


def combine_passengers(
    train: DataFrame, test: DataFrame, labels: DataFrame
) -> DataFrame:
    """Union the training passengers with the test passengers that have a proxy label row.

    ``split`` names the source table. ``is_male`` replaces ``sex`` and is 1 for exactly ``male``.
    """
    test_labels = broadcast_if_small(
        labels.select("passenger_id", "survived"), _EXPECTED_PASSES
    )
    labelled = test.join(test_labels, "passenger_id")
    return (
        union_by_name({"train": train, "test": labelled}, "split")
        .withColumn("sex", col("sex").eqNullSafe("male").cast("bigint"))
        .withColumnRenamed("sex", "is_male")
    )


def impute_ages(passengers: DataFrame) -> DataFrame:
    """Impute age with the group median, or else the overall median, and add ``age_source``."""
    return impute_cascade(passengers, "age", AGE_IMPUTATION_KEYS)


def impute_passengers(passengers: DataFrame) -> DataFrame:
    """Impute age by group, fare with its median, and port with the default.

    The port is imputed last so that the default never affects the groups used to impute age.
    """
    return impute_ages(impute_median(passengers, "fare")).fillna(
        {"embarked": DEFAULT_PORT}
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the proxy labels for the test passengers."""
    return read_table(spark, data_dir, "passenger_labels", ["passenger_id", "survived"])


@job
def passenger_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test passengers, with labels joined and sex as an indicator."""
    return combine_passengers(
        read_table(spark, data_dir, "passengers_train"),
        read_table(spark, data_dir, "passengers_test"),
        read_labels(spark, data_dir),
    )


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the combined passengers without free-text columns, ready for repeated scans."""
    passengers = passenger_union(spark, data_dir).drop(
        "passenger_name", "ticket", "cabin"
    )
    # If the labels are too large to broadcast, materialize the join to avoid a shuffle per scan.
    can_broadcast = fits_broadcast(read_labels(spark, data_dir), _EXPECTED_PASSES)
    return (
        passengers if can_broadcast else write_scratch_table(passengers, "passengers")
    )


def read_imputed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the combined passengers and impute age, fare and port."""
    return impute_passengers(read_passengers(spark, data_dir))


@job
def passenger_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's age, fare and port after imputation, with the source of the age."""
    imputed = read_imputed_passengers(spark, data_dir)
    return imputed.select(
        "split", "passenger_id", "age", "age_source", "fare", "embarked"
    )


@job
def age_group_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ages imputed with the group median and with the group mean."""
    passengers = read_passengers(spark, data_dir)
    for statistic in ("median", "mean"):
        passengers = impute_by_group(
            passengers, "age", statistic, AGE_IMPUTATION_KEYS, f"age_by_{statistic}"
        )
    return passengers.select("split", "passenger_id", "age_by_median", "age_by_mean")
