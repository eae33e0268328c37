"""Feature sets for the survival models: six base features, or imputed, binned and encoded ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct, when

from tabcast.functions.bins import bin_by_edges
from tabcast.functions.values import all_not_null, map_values
from tabcast.operators.batching import shuffle_batches
from tabcast.operators.encoding import (
    MAX_LEVELS,
    Indicator,
    cut_equal_width,
    fit_indicators,
    one_hot,
)
from tabcast.operators.joins import union_by_name
from tabcast.plans.passengers.preparation import read_imputed_passengers
from tabcast.plans.registry import job
from tabcast.sources.outputs import JobOutputs
from tabcast.sources.scratch import materialize
from tabcast.sources.tables import create_literal_table, read_table

BASE_FEATURES = ("pclass", "sex", "age", "sibsp", "parch", "fare")
SEX_CODES = {"male": 1, "female": 0}
UNKNOWN_AGE = -1

# Upper edges of the age and fare bins. The last bin is unbounded.
AGE_EDGES = (16, 32, 48, 64)
FARE_EDGES = (102, 204, 307, 409)

_PASSTHROUGH_COLUMNS = ("is_male", "parch")
_CATEGORICAL_COLUMNS = ("pclass", "sibsp", "fare_code", "embarked", "age_code")


@dataclass(frozen=True)
class EncodedPassengers:
    """Passengers with ``split``, ``passenger_id``, ``survived`` and the encoded features."""

    table: DataFrame
    indicators: list[Indicator]

    @property
    def features(self) -> list[str]:
        """The names of the feature columns."""
        return [
            *_PASSTHROUGH_COLUMNS,
            *(indicator.column for indicator in self.indicators),
        ]


def with_base_features(passengers: DataFrame) -> DataFrame:
    """Convert the six base features to doubles. Only age is imputed, with a sentinel value."""
    recoded = passengers.withColumn("sex", map_values("sex", SEX_CODES))
    imputed = recoded.fillna({"age": UNKNOWN_AGE})
    return imputed.withColumns(
        {name: col(name).cast("double") for name in BASE_FEATURES}
    )


def with_bin_codes(passengers: DataFrame) -> DataFrame:
    """Add the bin indices ``age_code`` and ``fare_code``, using the fixed bin edges."""
    codes = {
        "age_code": bin_by_edges("age", AGE_EDGES),
        "fare_code": bin_by_edges("fare", FARE_EDGES),
    }
    return passengers.withColumns(codes)


def encode_passengers(
    imputed: DataFrame, max_levels: int = MAX_LEVELS
) -> EncodedPassengers:
    """Bin and one-hot encode imputed passengers, fitting the category levels on all splits."""
    columns = (
        "split",
        "passenger_id",
        "survived",
        *_PASSTHROUGH_COLUMNS,
        *_CATEGORICAL_COLUMNS,
    )
    binned = materialize(with_bin_codes(imputed).select(*columns))
    indicators = fit_indicators(binned, _CATEGORICAL_COLUMNS, max_levels=max_levels)
    return EncodedPassengers(
        one_hot(binned, indicators).drop(*_CATEGORICAL_COLUMNS), indicators
    )


@job
def passenger_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six base features, the label and an ``is_complete`` flag for each passenger."""
    splits = {
        name: read_table(spark, data_dir, f"passengers_{name}")
        for name in ("train", "test")
    }
    return with_base_features(union_by_name(splits, "split")).select(
        "split",
        "passenger_id",
        *BASE_FEATURES,
        col("survived").cast("double").alias("label"),
        all_not_null(BASE_FEATURES).alias("is_complete"),
    )


@job
def passenger_bin_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin age and fare in the training set, both by fixed edges and into five equal-width bins."""
    train = read_table(spark, data_dir, "passengers_train")
    binned = cut_equal_width(
        with_bin_codes(train), {"age": "age_bin", "fare": "fare_bin"}
    )
    return binned.select("passenger_id", "age_code", "fare_code", "age_bin", "fare_bin")


@job
def passenger_one_hot(
    spark: SparkSession, data_dir: str, max_levels: int = MAX_LEVELS
) -> DataFrame:
    """One-hot encode the test set using training levels, one row per passenger and indicator."""
    train = read_table(spark, data_dir, "passengers_train")
    indicator_structs = [
        struct(lit(ind.name).alias("indicator"), ind.is_set().alias("is_set"))
        for ind in fit_indicators(
            train, ["pclass", "sibsp", "embarked"], max_levels=max_levels
        )
    ]
    encoded = array(*indicator_structs).cast(
        "array<struct<indicator: string, is_set: bigint>>"
    )
    return read_table(spark, data_dir, "passengers_test").select(
        "passenger_id", inline(encoded)
    )


@job
def passenger_feature_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Build model-ready tables of encoded features, and list each passenger's active indicators.

    Writes ``train_features`` and ``test_features`` with the same schema, ``train_labels``, and
    ``indicators``, which maps each indicator column to its category level.
    """
    encoded = encode_passengers(read_imputed_passengers(spark, data_dir), max_levels)
    train, test = (
        encoded.table.filter(col("split") == name) for name in ("train", "test")
    )
    indicator_rows = [
        (ind.column, ind.source, str(ind.level)) for ind in encoded.indicators
    ]
    written = JobOutputs(spark, out_dir).write_tables(
        {
            "train_features": lambda: train.select("passenger_id", *encoded.features),
            "train_labels": lambda: train.select(
                "passenger_id", col("survived").cast("bigint")
            ),
            "test_features": lambda: test.select("passenger_id", *encoded.features),
            "indicators": lambda: create_literal_table(
                spark,
                indicator_rows,
                "column_name string, source_column string, level_text string",
            ),
        }
    )
    labelled = written["train_features"].join(written["train_labels"], "passenger_id")
    active_names = [when(col(ind.column) == 1, ind.name) for ind in encoded.indicators]
    return union_by_name(
        {"train": labelled, "test": written["test_features"]}, "split"
    ).select(
        "split",
        "passenger_id",
        "survived",
        *_PASSTHROUGH_COLUMNS,
        concat_ws(",", *active_names).alias("hot_indicators"),
    )


@job
def training_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = 8,
    epochs: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Assign the training passengers to batches, reshuffling deterministically for each epoch."""
    train = read_table(spark, data_dir, "passengers_train", ["passenger_id"])
    return shuffle_batches(train, "passenger_id", batch_size, epochs, seed)
