"""Tests for column expressions, covering edge cases where Spark built-ins behave differently."""

import csv
import io
from datetime import date
from math import nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, transform

from tabcast.functions import bins, csv_text, dates, values

X = "x"


@pytest.fixture(scope="module")
def evaluate(table):
    """Return a helper that evaluates an expression on inputs loaded into column ``x``."""

    def run(expression, inputs, data_type="double"):
        df = table(f"x {data_type}", [(value,) for value in inputs])
        return [row[0] for row in df.select(expression).collect()]

    return run


def test_clip_preserves_nulls(evaluate):
    assert evaluate(values.clip(X, 0, 20), [-1, 5, 25, None]) == [0, 5, 20, None]


def test_clip_negatives_preserves_nulls(evaluate):
    assert evaluate(values.clip_negatives(X), [-0.5, 0, 3, None]) == [0, 0, 3, None]


def test_score_at_threshold_maps_to_class_zero(evaluate):
    assert evaluate(values.score_to_class(X), [0.49, 0.5, 0.51, None, nan]) == [
        0,
        0,
        1,
        None,
        None,
    ]


def test_map_values_matches_exactly(evaluate):
    recoded = values.map_values(X, {"male": 1, "female": 0})
    assert evaluate(recoded, ["male", "female", "Male", None], "string") == [
        1,
        0,
        None,
        None,
    ]


def test_strict_map_values_rejects_unknown_values_but_allows_nulls(evaluate):
    recoded = values.map_values(X, {"male": 1}, strict=True)
    assert evaluate(recoded, ["male", None], "string") == [1, None]
    with pytest.raises(PySparkException, match="No code for value: Male"):
        evaluate(recoded, ["Male"], "string")


def test_parse_date_defaults_to_day_first(evaluate):
    parsed = evaluate(
        dates.parse_date(X), ["02.01.2013", "2.1.2013", "29.02.2024"], "string"
    )
    assert parsed == [date(2013, 1, 2), date(2013, 1, 2), date(2024, 2, 29)]


def test_parse_date_returns_null_for_invalid_or_malformed_dates(evaluate):
    texts = [
        "31.02.2013",
        "1.1.13",
        "001.1.2013",
        "1.1.2013 ",
        "1.1.2013\n",
        "1.1.0000",
        "",
        None,
    ]
    assert evaluate(dates.parse_date(X), texts, "string") == [None] * len(texts)


def test_parse_date_with_custom_format(evaluate):
    parsed = evaluate(
        dates.parse_date(X, "yyyy-MM-dd"), ["2013-01-02", "2013-1-2"], "string"
    )
    assert parsed == [date(2013, 1, 2), None]
    with pytest.raises(ValueError, match="MMM"):
        dates.parse_date(X, "d MMM yyyy")


def test_strict_parse_date_rejects_invalid_dates_but_allows_null_or_empty(evaluate):
    strict = dates.parse_date(X, strict=True)
    assert evaluate(strict, ["02.01.2013", "", None], "string") == [
        date(2013, 1, 2),
        None,
        None,
    ]
    with pytest.raises(PySparkException, match="31.02.2013"):
        evaluate(strict, ["31.02.2013"], "string")


def test_bin_by_edges_is_right_closed(evaluate):
    binned = bins.bin_by_edges(X, [16, 32, 48, 64])
    assert evaluate(binned, [16, 16.5, 32, 64, 64.5, None]) == [0, 1, 1, 3, 4, None]


@pytest.mark.parametrize(
    ("number", "expected"),
    [
        (bins.left_closed_bin, [0, 1, 1, 4, None]),
        (bins.right_closed_bin, [0, 0, 1, 4, None]),
    ],
)
def test_left_and_right_closed_bins_differ_only_at_edges(evaluate, number, expected):
    assert (
        evaluate(number(col(X), lit(0.0), lit(10.0), 5), [0, 2, 2.1, 10, None])
        == expected
    )
    assert evaluate(number(col(X), lit(3.0), lit(3.0), 5), [3, None]) == [0, None]


def parse_csv_fields(line_col):
    return transform(csv_text.split_fields(col(line_col)), csv_text.field_text)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=2, max_size=5), min_size=8
    )
)
def test_csv_parsing_round_trips_stdlib_writer_output(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed = evaluate(parse_csv_fields(X), buffer.getvalue().splitlines(), "string")
    assert parsed == [[field or None for field in record] for record in records]


def test_csv_parsing_returns_null_for_malformed_quoting(evaluate):
    # Synthetic, deliberately malformed lines.
    malformed = ['"open,1', 'a"b,1', '"a"b,1', '1, "a"', '"""', ""]
    assert evaluate(parse_csv_fields(X), malformed, "string") == [None] * len(malformed)


def test_csv_parsing_handles_very_long_lines(evaluate):
    quotes = '"' + 'a""' * 100_000 + '",1'
    commas = "1," * 50_000
    assert evaluate(parse_csv_fields(X), [quotes, commas], "string") == [
        ['a"' * 100_000, "1"],
        ["1"] * 50_000 + [None],
    ]


def test_numeric_parsing_is_strict(evaluate):
    texts = ["+7", "-007", "1.0", "1e2", str(2**63), " 1", "1f", "NaN", "١"]
    assert (
        evaluate(csv_text.to_integer(col(X)), texts, "string") == [7, -7] + [None] * 7
    )
    doubles = [7.0, -7.0, 1.0, 100.0, 2.0**63] + [None] * 4
    assert evaluate(csv_text.to_double(col(X)), texts, "string") == doubles
