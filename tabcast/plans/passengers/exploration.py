"""Compute column profiles, distributions and survival rates for the combined passenger data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from tabcast.operators import profiling
from tabcast.operators.distributions import density_curve, histogram, pair_distribution
from tabcast.operators.frequencies import Frequencies
from tabcast.operators.measures import stack_measures
from tabcast.operators.ranking import head
from tabcast.operators.target_rates import target_rate, target_rate_by_bin
from tabcast.plans.passengers.preparation import (
    DEFAULT_PORT,
    impute_ages,
    impute_passengers,
    passenger_union,
    read_imputed_passengers,
    read_passengers,
)
from tabcast.plans.registry import job
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.tables import read_table

_IMPUTED_NUMERIC_COLUMNS = ("age", "fare")
_UNIMPUTED_NUMERIC_COLUMNS = (
    "passenger_id",
    "survived",
    "pclass",
    "is_male",
    "sibsp",
    "parch",
)
_TEXT_COLUMNS = ("passenger_name", "ticket", "embarked")
_PAIRWISE_COLUMNS = ("age", "survived", "pclass", "sibsp", "parch", "is_male")
_CATEGORICAL_COLUMNS = ("pclass", "is_male", "embarked", "sibsp", "parch")
_FACET_BINS = 20


@job
def passenger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five training rows, ordered by ``passenger_id``."""
    return head(read_table(spark, data_dir, "passengers_train"), ["passenger_id"])


@job
def passenger_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the combined passenger data's shape, types and null counts, including text columns."""
    return profiling.table_info(passenger_union(spark, data_dir))


@job
def passenger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts and summary statistics of numeric columns, before and after imputation."""
    raw = read_passengers(spark, data_dir)
    return _profile_columns(raw, impute_passengers(raw))


@job
def passenger_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, distinct count and mode of the name, ticket and port columns."""
    passengers = passenger_union(spark, data_dir).fillna({"embarked": DEFAULT_PORT})
    return profiling.describe_categorical(passengers, _TEXT_COLUMNS)


@job
def embarked_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of passengers for each non-null port of embarkation."""
    return _count_by_port(passenger_union(spark, data_dir))


@job
def age_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age histograms before and after imputation, with automatic binning."""
    age_counts = _count_ages_by_stage(impute_ages(read_passengers(spark, data_dir)))
    return _rename_passenger_metrics(histogram(age_counts))


@job
def age_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age density curves before and after imputation."""
    age_counts = _count_ages_by_stage(impute_ages(read_passengers(spark, data_dir)))
    return density_curve(age_counts).withColumnRenamed("x", "age")


@job
def age_facet_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of imputed age by survival: overall, by sex and by class."""
    age_counts = _count_ages_by_facet(impute_ages(read_passengers(spark, data_dir)))
    return _rename_passenger_metrics(histogram(age_counts, _FACET_BINS))


@job
def age_facet_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves of imputed age by survival: overall, by sex and by class."""
    age_counts = _count_ages_by_facet(impute_ages(read_passengers(spark, data_dir)))
    return density_curve(age_counts).withColumnRenamed("x", "age")


@job
def passenger_pair_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise joint distributions of six unimputed columns as 2D histograms."""
    return _rename_passenger_metrics(
        pair_distribution(read_passengers(spark, data_dir), _PAIRWISE_COLUMNS)
    )


@job
def survival_rate_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates in five equal bins of age and fare to help choose fixed bin edges."""
    imputed = read_imputed_passengers(spark, data_dir)
    return _rename_passenger_metrics(
        target_rate_by_bin(imputed, ["age", "fare"], "survived")
    )


@job
def passenger_exploration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the exploratory analysis and return ranked survival rates by class, sex, port and family.

    Writes ``column_profiles``, ``age_histograms``, ``port_shares`` and ``survival_rates``.
    """
    raw = read_passengers(spark, data_dir)
    imputed = impute_passengers(raw)
    stored = JobOutputs(spark, out_dir).write_tables(
        {
            "column_profiles": lambda: _profile_columns(raw, imputed),
            "age_histograms": lambda: _rename_passenger_metrics(
                histogram(_count_ages_by_stage(imputed))
            ),
            "port_shares": lambda: _count_by_port(raw),
            "survival_rates": lambda: _rename_passenger_metrics(
                target_rate(imputed, _CATEGORICAL_COLUMNS, "survived")
            ),
        }
    )
    return stored["survival_rates"]


def _profile_columns(raw: DataFrame, imputed: DataFrame) -> DataFrame:
    """Profile numeric columns by stage. Unimputed columns are profiled once for both stages."""
    tables = {
        "raw": raw.select(*_IMPUTED_NUMERIC_COLUMNS),
        "filled": imputed.select(*_IMPUTED_NUMERIC_COLUMNS),
        "both": raw.select(*_UNIMPUTED_NUMERIC_COLUMNS),
    }
    table_name = col("table_name")
    stages = when(table_name == "both", lit(["raw", "filled"])).otherwise(
        array(table_name)
    )
    return profiling.profile_tables(tables).select(
        explode(stages).alias("stage"),
        "column_name",
        "non_null_count",
        "null_count",
        *profiling.NUMERIC_SUMMARY,
    )


def _count_by_port(passengers: DataFrame) -> DataFrame:
    return _rename_passenger_metrics(profiling.value_counts(passengers, "embarked"))


def _count_ages_by_stage(imputed: DataFrame) -> Frequencies:
    stages = {"raw": when(col("age_source") == "given", col("age")), "filled": "age"}
    return Frequencies.count(
        stack_measures(imputed, stages, "stage", "years"), "years", ["stage"]
    )


def _count_ages_by_facet(imputed: DataFrame) -> Frequencies:
    facets = {"none": lit(0), "is_male": "is_male", "pclass": "pclass"}
    labeled = imputed.withColumn("survived", col("survived").cast("bigint"))
    unpivoted = stack_measures(
        labeled, facets, "facet_by", "facet_value", keep=["survived", "age"]
    )
    return Frequencies.count(unpivoted, "age", ["facet_by", "facet_value", "survived"])


def _rename_passenger_metrics(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"row_count": "passengers", "rate": "survival_rate"})
