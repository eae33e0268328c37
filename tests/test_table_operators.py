"""Tests for join, cleaning, imputation, ranking, series and encoding operators on small inputs."""

from math import nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan

from tabcast.operators import cleaning, encoding, imputation, joins, ranking, series
from tabcast.operators.target_rates import target_rate, target_rate_by_bin
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffle"])
def either_join(spark, request):
    with settings(spark, request.param):
        yield


def test_star_join_requires_shared_column(table):
    with pytest.raises(ValueError, match="shares no column"):
        joins.natural_star_join(table("a int", []), [table("b int", [])])


def test_restrict_to_domain_filters_per_column_without_duplicating_rows(
    table, either_join
):
    history = table("shop int, item string", [(1, "b"), (3, "a"), (None, "a")])
    keys = table("shop int, item string", [(1, "a"), (1, "c"), (2, "b")])
    assert collect_sorted_rows(
        joins.restrict_to_domain(history, keys, ["shop", "item"])
    ) == [(1, "b")]


def test_split_by_membership_allows_overlap_and_drops_unmatched_rows(table):
    df = table("id int", [(1,), (2,), (3,)])
    ids_by_split = {
        "a": table("id int", [(1,), (1,), (2,)]),
        "b": table("id int", [(2,)]),
    }
    splits = joins.split_by_membership(df, "id", ids_by_split)
    assert (collect_sorted_rows(splits["a"]), collect_sorted_rows(splits["b"])) == (
        [(1,), (2,)],
        [(2,)],
    )


def test_attach_predictions_joins_on_key_and_replaces_existing_column(table):
    base_df = table(
        "id int, guess int, name string", [(1, 9, "a"), (2, 9, "b"), (3, 9, "c")]
    )
    predictions = table("id int, guess int", [(4, 1), (2, 0), (1, 1)])
    joined_df = joins.attach_predictions(base_df, predictions, "id")
    assert joined_df.columns == ["id", "name", "guess"]
    assert collect_sorted_rows(joined_df) == [(1, "a", 1), (2, "b", 0), (3, "c", None)]


def test_impute_negatives_uses_only_positive_values_in_group(table, either_join):
    rows = [
        ("a", 10),
        ("a", 10),
        ("a", 40),
        ("a", 0),
        ("a", -1),
        ("b", -1),
        (None, 5),
        (None, -1),
    ]
    prices = table("key string, price double", [*rows, ("a", nan)])
    imputed_df = cleaning.impute_negatives_by_group(prices, "price", ["key"]).filter(
        ~isnan("price")
    )
    assert collect_sorted_rows(imputed_df) == [
        *(("a", 0), ("a", 10), ("a", 10), ("a", 20), ("a", 40)),
        *(("b", None), (None, 5), (None, None)),
    ]


def test_trim_outliers_uses_exclusive_bound_and_drops_nulls(table):
    counts = table("n double", [(999,), (1000,), (None,)])
    assert collect_sorted_rows(cleaning.trim_outliers(counts, {"n": 1000})) == [(999,)]


def test_drop_rows_and_patch_cells_do_not_match_null_keys(table, either_join):
    df = table("key int, price double", [(1, 1.0), (1, 1.0), (2, 2.0), (None, 3.0)])
    patches = table("key int, price double", [(1, 9.0), (2, None), (None, 9.0)])
    assert collect_sorted_rows(cleaning.drop_rows(df, patches, ["key"])) == [
        (None, 3.0)
    ]
    assert collect_sorted_rows(cleaning.patch_cells(df, patches, ["key"])) == [
        *((1, 9.0), (1, 9.0), (2, 2.0), (None, 3.0))
    ]


def test_impute_cascade_falls_back_to_median_of_partially_imputed_column(
    table, either_join
):
    rows = [
        ("a", 10),
        ("a", 20),
        ("a", None),
        ("b", 100),
        ("c", None),
        (None, None),
        (None, 40),
    ]
    imputed_df = imputation.impute_cascade(
        table("key string, age double", rows), "age", ["key"]
    )
    assert collect_sorted_rows(imputed_df.filter("age_source <> 'given'")) == [
        ("a", 15, "group"),
        ("c", 20, "overall"),
        (None, 20, "overall"),
    ]


@pytest.mark.parametrize(
    ("statistic", "expected"),
    [("median", 2), ("mean", 4), (lambda value: F.max(value) + 1, 10)],
)
def test_impute_by_group_uses_specified_statistic(table, statistic, expected):
    ages = table("key int, age double", [(1, 1), (1, 2), (1, 9), (1, None)])
    imputed_df = imputation.impute_by_group(
        ages, "age", statistic, ["key"], into="filled"
    )
    assert collect_sorted_rows(imputed_df.filter("age IS NULL"), "filled") == [
        (expected,)
    ]


def test_top_group_treats_sums_within_rounding_error_as_ties(table):
    df = table(
        "key string, x double", [("a", 0.1), ("a", 0.2), ("b", 0.3), ("c", 0.29)]
    )
    assert collect_sorted_rows(ranking.top_group(df, ["key"], "x"), "key") == [
        ("a",),
        ("b",),
    ]
    assert len(collect_sorted_rows(ranking.top_group_rows(df, ["key"], "x"))) == 3


def test_head_sorts_nulls_last(table):
    df = table("x int", [(None,), (3,), (1,), (2,)])
    assert collect_sorted_rows(ranking.head(df, rows=2)) == [(1, 1), (2, 2)]


def test_missing_month_does_not_shift_lags(table, either_join):
    rows = [(1, 0, 2), (1, 0, -1), (1, 2, 5), (1, 3, 7), (1, 4, 9)]
    sales = table("shop int, month int, units double", rows)
    keys = table("id int, shop int", [(10, 1), (20, 2)])
    history = series.series_for_keys(keys, sales, ["shop"], "month", "units", range(4))
    assert collect_sorted_rows(series.sequence_windows(history, "id", range(4))) == [
        (10, [1, 0, 5], 7, [0, 5, 7]),
        (20, [0, 0, 0], 0, [0, 0, 0]),
    ]


def test_one_hot_sorts_levels_numerically_and_encodes_unseen_as_zero(table):
    indicators = encoding.fit_indicators(table("n int", [(10,), (2,), (None,)]), ["n"])
    encoded_df = encoding.one_hot(
        table("n int", [(2,), (5,), (10,), (None,)]), indicators
    )
    assert encoded_df.columns == ["n", "n_10"]
    assert collect_sorted_rows(encoded_df) == [(2, 0), (5, 0), (10, 1), (None, 0)]


def test_one_hot_levels_are_case_sensitive(table):
    ports = table("port string", [("S",), ("s",), ("S.",)])
    indicators = encoding.fit_indicators(ports, ["port"], drop_first=False)
    assert [indicator.name for indicator in indicators] == [
        "port_S",
        "port_S.",
        "port_s",
    ]
    encoded_df = encoding.one_hot(ports, indicators).select(
        [indicator.column for indicator in indicators]
    )
    assert collect_sorted_rows(encoded_df) == [(0, 0, 1), (0, 1, 0), (1, 0, 0)]


def test_exceeding_max_levels_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 levels"):
        encoding.fit_indicators(spark.range(4), ["id"], max_levels=3)


def test_target_rate_breaks_ties_by_level_and_ranks_unlabelled_last(table):
    df = table(
        "port string, y int", [("b", 1), ("a", 1), ("c", 0), ("A", None), (None, 1)]
    )
    ranks = collect_sorted_rows(
        target_rate(df, ["port"], "y"), "rate_rank", "level_text"
    )
    assert ranks == [(1, "a"), (2, "b"), (3, "c"), (4, "A")]


def test_target_rate_by_bin_keeps_empty_bins_and_uses_one_bin_for_constant_column(
    table,
):
    df = table(
        "x double, c double, y int", [(0, 3, 0), (2, 3, 1), (2.1, 3, 1), (10, 3, None)]
    )
    assert collect_sorted_rows(target_rate_by_bin(df, ["x", "c"], "y")) == [
        ("c", 0, 3, 3, 4, pytest.approx(2 / 3)),
        ("x", 0, -0.01, 2, 2, 0.5),
        ("x", 1, 2, 4, 1, 1),
        ("x", 2, 4, 6, 0, None),
        ("x", 3, 6, 8, 0, None),
        ("x", 4, 8, 10, 1, None),
    ]
