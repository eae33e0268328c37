"""Tests for statistical operators against reference values computed with NumPy."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, nullif, sqrt

from tabcast.operators import distributions, profiling
from tabcast.operators.batching import epoch_shuffle_key, shuffle_batches
from tabcast.operators.blending import (
    Subgroup,
    model_weights,
    tune_blend,
    weighted_blend,
)
from tabcast.operators.correlation import corr_matrix
from tabcast.operators.frequencies import QUARTILES, Frequencies
from tabcast.operators.intervals import group_mean_bootstrap
from tabcast.operators.outliers import sigma_outliers
from tabcast.plans.forecasting.blend import DEFAULT_BLEND
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings


@pytest.fixture
def random():
    return np.random.default_rng(7)


@pytest.fixture
def grouped(table):
    """Return a factory that builds a (``key``, ``x``) DataFrame from a key-to-values mapping."""
    return lambda groups: table(
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )


@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffle"]
)
def test_quantiles_are_exact_when_groups_exceed_sort_limit(
    spark, grouped, random, session_settings
):
    groups = {
        "long_tail": random.lognormal(0, 8, 3001),
        "hot_value": np.append(random.normal(size=1000), np.zeros(500)),
        "few": np.array([4.0, 1.0, 3.0, 2.0]),
        "single": np.array([-5.0]),
    }
    probs = {"lowest": 0.0, **QUARTILES, "highest": 1.0}
    with settings(spark, session_settings):
        counts = Frequencies.count(grouped(groups), "x", ["key"])
        actual = {
            key: rest
            for key, *rest in counts.quantiles(probs, sort_limit=128).collect()
        }
    assert actual == {
        key: pytest.approx(np.quantile(values, list(probs.values())), rel=1e-12)
        for key, values in groups.items()
    }


def test_quantiles_raise_when_sort_limit_is_too_small(grouped):
    counts = Frequencies.count(grouped({"a": range(6)}), "x", ["key"])
    with pytest.raises(ValueError, match="sort limit"):
        counts.quantiles(QUARTILES, sort_limit=2)


def test_stddev_is_numerically_stable_for_large_values(table):
    rows = [(1e15 + offset, 0.1) for offset in (1, 2, 3, 4)] + [(None, 0.1)]
    summary = profiling.describe_numeric(table("x double, c double", rows))
    assert collect_sorted_rows(
        summary, "column_name", "null_count", "std_value", "p25"
    ) == [
        ("c", 0, 0.0, 0.1),
        ("x", 1, pytest.approx(np.std([1, 2, 3, 4], ddof=1)), 1e15 + 1.75),
    ]


@pytest.mark.parametrize("bins", [None, 5])
def test_histogram_matches_numpy(grouped, random, bins):
    groups = {
        "bell": random.normal(size=900),
        "short": np.array([0, 2, 2.1, 4.5, 7, 10]),
    }
    counts = Frequencies.count(
        grouped({**groups, "flat": [3, 3], "none": [None]}), "x", ["key"]
    )
    actual = collect_sorted_rows(distributions.histogram(counts, bins))
    for key, values in groups.items():
        expected, edges = np.histogram(values, bins or "auto")
        assert [row[4] for row in actual if row[0] == key] == expected.tolist()
        assert [row[2] for row in actual if row[0] == key] == pytest.approx(edges[:-1])
    assert [row for row in actual if row[0] not in groups] == [("flat", 0, 3, 3, 2)]


def test_density_curve_matches_gaussian_kde(grouped):
    values = np.array([1.0, 1.0, 2.0, 7.0])
    counts = Frequencies.count(grouped({"a": values, "flat": [3, 3]}), "x", ["key"])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (np.linspace(1, 7, 4)[:, None] - values) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    actual = collect_sorted_rows(distributions.density_curve(counts, points=4))
    assert [row[3] for row in actual] == pytest.approx(expected)


def test_value_at_iqr_fence_is_whisker_not_outlier(grouped):
    counts = Frequencies.count(grouped({"a": [-9, 2, 3, 4, 7]}), "x", ["key"])
    assert collect_sorted_rows(distributions.box_stats(counts)) == [
        ("a", 2, 3, 4, 2, 7, 1, 0)
    ]


def test_constant_column_has_no_outliers(grouped):
    assert (
        collect_sorted_rows(sigma_outliers(grouped({"a": [0.1] * 1000}), ["x"])) == []
    )


def test_correlation_skips_incomplete_pairs_and_constant_columns(table):
    rows = [(1, 1, 0.1), (2, 5, 0.1), (4, 3, 0.1), (None, 9, 0.2), (7, None, 0.1)]
    matrix = corr_matrix(table("a double, b double, c double", rows))
    actual = {(a, b): rest for a, b, *rest in matrix.collect()}
    assert (
        actual["a", "b"] == actual["b", "a"] == [3, pytest.approx(0.327327, abs=1e-6)]
    )
    assert actual["a", "a"] == [4, 1.0]
    assert actual["a", "c"] == [4, None]


@pytest.mark.parametrize("count", [0, 1, 300])
def test_correlation_matches_pandas_for_wide_table_with_nulls(table, random, count):
    values = random.normal(size=(count, 1)) + random.normal(size=(count, 12))
    values[:, 0], values[:, 1] = 0.1, 2**40 + 1e6 * values[:, 1]
    null_mask = random.random(values.shape) < np.linspace(0, 1, 12)
    schema = ", ".join(f"c{n:02d} double" for n in range(12))
    wide_df = table(schema, np.where(null_mask, None, values).tolist()).repartition(3)
    actual = corr_matrix(wide_df).orderBy("column_a", "column_b").toPandas()
    expected = wide_df.toPandas().astype(float).corr().to_numpy()
    np.testing.assert_allclose(
        actual.correlation.astype(float), expected.ravel(), atol=1e-9
    )
    assert list(actual.pair_rows) == list(((1 - null_mask).T @ (1 - null_mask)).ravel())


def test_correlation_is_stable_with_large_values_and_leading_nulls(table, random):
    signal = random.integers(0, 1000, 400)
    noisy = signal + random.normal(0, 200, 400)
    shifted_with_nulls = [None] * 200 + (noisy[200:] + 1e9).tolist()
    rows = zip((signal + 2**40).tolist(), noisy, shifted_with_nulls, [2**40] * 400)
    matrix = corr_matrix(table("id bigint, x double, late double, same bigint", rows))
    actual = {(a, b): pearson for a, b, _, pearson in matrix.collect()}
    assert actual["id", "x"] == pytest.approx(
        np.corrcoef(signal, noisy)[0, 1], rel=1e-12
    )
    assert actual["id", "late"] == pytest.approx(
        np.corrcoef(signal[200:], noisy[200:])[0, 1]
    )
    assert actual["same", "x"] is actual["same", "same"] is None


def test_profiles_are_exact_after_pruning_to_quartile_candidates(table, random):
    skewed = random.lognormal(0, 3, 20_002)
    columns = {
        "spread": skewed,
        "hot": np.where(skewed < 2, 0, skewed),
        "id": skewed // 1 + 2**40,
    }
    df = table(
        "spread double, hot double, id double", [*zip(*columns.values()), (None,) * 3]
    )
    for row in profiling.profile_tables({"t": df.repartition(5)}).collect():
        values = columns[row.column_name]
        expected = [
            values.mean(),
            values.std(ddof=1),
            *np.percentile(values, range(0, 101, 25)),
        ]
        assert [row[name] for name in profiling.NUMERIC_SUMMARY] == pytest.approx(
            expected, 1e-10
        )
        assert (row.non_null_count, row.null_count) == (20_002, 1)


def test_approximate_distinct_counts_are_within_tolerance_and_skip_nulls(spark):
    id_col = col("id")
    df = spark.range(300_000).select(id_col % 7, nullif(id_col % 3, lit(0)), id_col)
    combinations = {"few": ["a"], "pairs": ["a", "b"], "many": ["b", "id"]}
    actual = profiling.approximate_distinct_counts(
        df.toDF("a", "b", "id"), combinations
    )
    assert dict(actual.collect()) == {
        "few": 7,
        "pairs": 14,
        "many": pytest.approx(2e5, rel=0.03),
    }


def test_approximate_quartiles_have_bounded_rank_error(spark):
    size = 200_003
    df = spark.range(size).select(
        (col("id") * 7919 % size).alias("x"), lit(None).alias("no")
    )
    assert collect_sorted_rows(profiling.approximate_quartiles(df, ["x", "no"])) == [
        *(("no", quartile, 0, None) for quartile in (1, 2, 3)),
        *(
            ("x", q, size, pytest.approx(size * q / 4, abs=size / 1000))
            for q in (1, 2, 3)
        ),
    ]


class TestBootstrap:
    def test_matches_row_level_resampling(self, grouped, random):
        groups = {
            "long_tail": random.lognormal(3, 1.5, 400),
            "one_giant": np.append(random.uniform(0, 10, 199), 50_000),
            "narrow": 1000 + random.uniform(0, 1, 300),
            "signed": np.append(random.normal(0, 5, 200), np.zeros(100)),
        }
        actual = group_mean_bootstrap(grouped(groups), ["key"], "x").collect()
        assert len(actual) == len(groups)
        for key, row_count, mean, low, high in actual:
            values = groups[key]
            means = random.choice(values, (20_000, len(values))).mean(axis=1)
            expected_ci = np.percentile(means, [2.5, 97.5])
            assert (row_count, mean) == (len(values), pytest.approx(values.mean()))
            assert [low, high] == pytest.approx(
                expected_ci, abs=0.1 * np.ptp(expected_ci)
            )

    def test_interval_stays_within_value_range_for_small_groups(self, grouped):
        df = grouped({"one": [5.0, None], "two": [100.0, 100.5], None: [1.0]})
        [one_value_row, two_value_row] = collect_sorted_rows(
            group_mean_bootstrap(df, ["key"], "x")
        )
        assert one_value_row == ("one", 1, 5, 5, 5)
        assert 100 <= two_value_row[3] <= two_value_row[4] <= 100.5

    def test_does_not_depend_on_partitioning(self, grouped, random):
        df = grouped({"a": random.integers(0, 50, 300).astype(float)})
        one_partition_df, five_partition_df = (
            group_mean_bootstrap(df.repartition(n), ["key"], "x") for n in (1, 5)
        )
        assert one_partition_df.first()[1:] == pytest.approx(
            five_partition_df.first()[1:]
        )


class TestShuffledBatches:
    size = 1003

    def places(self, ids, **options):
        """Return the shuffled position of each ID as an array with one row per epoch."""
        rows = np.array(
            collect_sorted_rows(
                shuffle_batches(ids, "id", batch_size=8, epochs=4, **options)
            )
        )
        assert rows[:, 3].max() == 7
        return (rows[:, 2] * 8 + rows[:, 3]).reshape(4, self.size)

    def test_epochs_are_uncorrelated_permutations(self, spark):
        positions = self.places(spark.range(self.size))
        assert (np.sort(positions) == np.arange(self.size)).all()
        correlations = np.corrcoef([np.arange(self.size), *positions]) - np.eye(5)
        assert np.abs(correlations).max() < 4 / np.sqrt(self.size)

    def test_order_depends_on_seed_not_partitioning(self, spark):
        ids = spark.range(self.size)
        positions = self.places(ids)
        assert (positions == self.places(ids.repartition(7))).all()
        assert (positions != self.places(ids, seed=1)).any()

    def test_blockwise_row_numbering_matches_global_sort(self, spark):
        ids = spark.range(self.size)
        expected = [
            row.id for row in ids.orderBy(epoch_shuffle_key("id", 2, seed=0)).collect()
        ]
        assert np.argsort(self.places(ids)[2]).tolist() == expected


class TestBlending:
    def test_default_blend_matches_expected_values(self, table):
        schema = ", ".join(f"model_{i} double" for i in range(10))
        forecasts = table(schema, [[-2] * 10, range(10), [None] + [1] * 9])
        assert collect_sorted_rows(forecasts.select(weighted_blend(DEFAULT_BLEND))) == [
            (pytest.approx(1.308160, abs=1e-6),),
            (pytest.approx(2),),
            (None,),
        ]

    @pytest.mark.parametrize("members", [{"a": 0}, {"a": 2, "b": -1}])
    def test_rejects_negative_or_all_zero_weights(self, members):
        with pytest.raises(ValueError, match="non-negative"):
            model_weights([Subgroup(1, members)])

    def test_tuning_finds_optimal_weights_and_reduces_holdout_rmse(self, table, random):
        noise_std = np.array([1.0, 2.0, 1.0, 8.0])
        y_true = random.uniform(20, 40, (6000, 1))
        rows = np.hstack(
            [y_true, y_true + random.normal(0, noise_std, (6000, 4))]
        ).tolist()
        schema = "y double, a double, b double, c double, d double"
        train_df = table(schema, [*rows[:4000], [1, None, 1, 1, 1]])
        holdout_df = table(schema, rows[4000:])
        initial_blend = [Subgroup(1, {"a": 1, "b": 3}), Subgroup(5, {"c": 1, "d": 1})]

        history = tune_blend(train_df, "y", initial_blend)
        scores = [blend.rmse for blend in history]
        assert scores == sorted(set(scores), reverse=True)
        assert history[0].scored_rows == 4000
        optimal_weights = noise_std**-2 / (noise_std**-2).sum()
        assert list(model_weights(history[-1].subgroups).values()) == pytest.approx(
            optimal_weights, abs=0.03
        )

        def rmse(df, subgroups):
            return df.agg(
                sqrt(avg((weighted_blend(subgroups) - col("y")) ** 2))
            ).first()[0]

        assert scores[-1] == pytest.approx(rmse(train_df, history[-1].subgroups))
        assert (
            rmse(holdout_df, history[-1].subgroups)
            < rmse(holdout_df, initial_blend) / 4
        )

    def test_tuning_scores_absolute_value_of_blend(self, table):
        df = table("y double, a double, b double", [(3, -3, -3)])
        [blend] = tune_blend(df, "y", [Subgroup(1, {"a": 1, "b": 1})])
        assert blend.rmse == 0
