"""Outlier detection based on standard deviations from the mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp

from tabcast.functions.values import map_values
from tabcast.operators.measures import Measures, aggregate_each, named_columns, tag_rows


def sigma_bounds(df: DataFrame, measures: Measures, num_std: float = 3.0) -> DataFrame:
    """Compute mean +/- ``num_std`` sample standard deviations, min and max for each measure."""

    def summarize(value: Column) -> dict[str, Column]:
        return {
            "non_null_count": count(value),
            "mean_value": avg(value),
            "std_value": stddev_samp(value),
            "min_value": F.min(value).cast("double"),
            "max_value": F.max(value).cast("double"),
        }

    return bounds_of_profile(
        aggregate_each(df, measures, "column_name", summarize), num_std
    )


def bounds_of_profile(profile: DataFrame, num_std: float = 3.0) -> DataFrame:
    """Compute ``sigma_bounds`` from an existing numeric profile."""
    mean = col("mean_value")
    margin = num_std * col("std_value")
    return profile.select(
        col("column_name").alias("measure"),
        col("non_null_count").alias("value_count"),
        "mean_value",
        "std_value",
        (mean - margin).alias("lower_bound"),
        (mean + margin).alias("upper_bound"),
        "min_value",
        "max_value",
    )


def sigma_outliers(
    df: DataFrame, measures: Measures, num_std: float = 3.0
) -> DataFrame:
    """Emit each row once per measure that exceeds its upper bound, along with that bound."""
    # Exclude constant measures: rounding can put the mean just below the value and flag every row.
    bounds = sigma_bounds(df, measures, num_std).filter(
        col("min_value") < col("max_value")
    )
    limits = dict.fromkeys(measures) | dict(
        bounds.select("measure", "upper_bound").collect()
    )
    conditions = {
        name: value > limits[name] for name, value in named_columns(measures).items()
    }
    upper_bound = map_values("measure", limits).cast("double")
    return tag_rows(df, conditions, "measure").withColumn("upper_bound", upper_bound)
