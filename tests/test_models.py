"""Tests that validate the models against reference solutions and on holdout data."""

import cProfile
import tracemalloc
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark import SparkContext

from tabcast.models import lstm
from tabcast.models.base import predict
from tabcast.models.linear import fit_least_squares, fit_logistic
from tabcast.models.networks import DenseLayer, fit_network, score_network
from tabcast.models.recurrent import RecurrentSettings, fit_recurrent
from tests.support import collect_sorted_rows

FEATURES = ["a", "b"]
ROWS_WITH_NULLS = [(None, 1.0, 1.0), (1.0, 1.0, None)]
SMALL_NETWORK = RecurrentSettings(units=8, epochs=4, batch_size=32, learning_rate=0.03)


@pytest.fixture
def random():
    return np.random.default_rng(11)


@pytest.fixture
def examples(table):
    """Return a factory that builds a DataFrame from ``(a, b, y)`` rows, adding an ``id``."""
    schema = "id int, a double, b double, y double"
    return lambda rows: table(
        schema, [(row_id, *row) for row_id, row in enumerate(rows)]
    )


@contextmanager
def traced_memory():
    tracemalloc.start()
    try:
        yield
    finally:
        tracemalloc.stop()


def predictions(model, df):
    return [
        row[1]
        for row in collect_sorted_rows(predict(model, df, "guess"), "id", "guess")
    ]


def test_logistic_regression_maximizes_likelihood(spark, examples, random):
    inputs = np.c_[
        np.ones(600), random.integers(0, 3, 600), random.integers(0, 500, 600)
    ]
    labels = (
        random.random(600) < 1 / (1 + np.exp(-inputs @ [-1, 1.5, -0.004]))
    ).astype(float)
    weights = np.zeros(3)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * probs * (1 - probs) @ inputs
        weights += np.linalg.solve(hessian, inputs.T @ (labels - probs))
    min_loss = -np.log(np.where(labels == 1, probs, 1 - probs)).mean()

    rows = [*np.column_stack([inputs[:, 1:], labels]), *ROWS_WITH_NULLS, (1, 1, 2)]
    fit = fit_logistic(examples(rows), FEATURES, "y")
    assert [tuple(row) for row in fit.coefficients(spark, "loss").collect()] == [
        (term, pytest.approx(value, rel=1e-4), 600, pytest.approx(min_loss, rel=1e-9))
        for term, value in zip(["intercept", *FEATURES], weights)
    ]
    assert list(fit.losses) == sorted(fit.losses, reverse=True)


def test_logistic_coefficients_are_finite_with_single_class(spark, examples):
    fit = fit_logistic(examples([(1, 2, 1), (3, 5, 1)]), FEATURES, "y")
    assert np.isfinite(
        collect_sorted_rows(fit.coefficients(spark, "loss"), "coefficient", "loss")
    ).all()


@pytest.mark.parametrize("second", ["own", "constant", "multiple"])
def test_least_squares_minimizes_mse_even_if_singular(examples, random, second):
    a = random.poisson(3, 200).astype(float)
    b = {"own": random.normal(size=200), "constant": 0 * a, "multiple": 3 * a}[second]
    y = 2 + a + random.normal(size=200)
    inputs = np.column_stack([np.ones(200), a, b])
    min_mse = np.mean((inputs @ np.linalg.lstsq(inputs, y)[0] - y) ** 2)
    fit = fit_least_squares(examples(zip(a, b, y)), FEATURES, "y")
    assert fit.losses == [pytest.approx(min_mse, rel=1e-9)]


def test_network_learns_nonlinear_decision_boundary(examples, random):
    a, b = random.normal(size=(2, 1500))
    y = (a * a + b * b > 1.4).astype(float)
    df = examples(zip(a, 500 + 100 * b, y))
    fit = fit_network(df.filter("id < 1000"), FEATURES, "y", [8], steps=40)
    assert (
        np.mean((np.array(predictions(fit.model, df))[1000:] > 0.5) == y[1000:]) > 0.9
    )


def test_score_network_matches_forward_pass(examples, random):
    shapes = [(5, 2), (3, 5), (1, 3)]
    layers = [
        DenseLayer(random.normal(size=size), random.normal(size=size[0]))
        for size in shapes
    ]
    activations = np.array([0.3, -0.2])
    for layer in layers:
        activations = layer.weights @ activations + layer.bias
    scores = examples([(0.3, -0.2, 0), (None, 1, 0)]).select(
        score_network(FEATURES, layers)
    )
    assert collect_sorted_rows(scores) == [
        (pytest.approx(1 / (1 + np.exp(-activations[0]))),),
        (None,),
    ]


class TestLSTM:
    units = 3

    @pytest.fixture
    def weights(self, random):
        return random.normal(0, 0.5, len(lstm.initial_weights(self.units, 0)))

    @pytest.fixture
    def series(self, random):
        """Return low-cardinality series, so that many are duplicates or share a prefix."""
        return random.choice([0.0, 0.0, 1.0, 3.0], (40, 4))

    def test_prefix_sharing_does_not_change_forecasts(self, weights, series):
        params = lstm.unflatten_weights(weights, self.units)
        expected = []
        for row in series:
            hidden = cell = np.zeros(self.units)
            for value in row:
                gate_inputs = (
                    value * params["input_kernel"] + hidden @ params["recurrent_kernel"]
                )
                *gates, candidate = (gate_inputs + params["gate_bias"]).reshape(
                    4, self.units
                )
                input_gate, forget_gate, output_gate = 1 / (
                    1 + np.exp(-np.array(gates))
                )
                cell = forget_gate * cell + input_gate * np.tanh(candidate)
                hidden = output_gate * np.tanh(cell)
            expected.append(
                (hidden @ params["output_kernel"] + params["output_bias"]).item()
            )
        assert lstm.forecast(weights, self.units, series) == pytest.approx(expected)

    def test_gradient_matches_finite_differences(self, weights, series, random):
        labels = random.normal(size=40)
        dropout_mask = (random.random((40, self.units)) > 0.4) / 0.6

        def evaluate(params):
            return lstm.loss_and_gradient(
                params, self.units, series, labels, dropout_mask
            )

        deltas = 1e-6 * np.eye(len(weights))
        expected = [
            (evaluate(weights + dw)[0] - evaluate(weights - dw)[0]) / 2e-6
            for dw in deltas
        ]
        assert evaluate(weights)[1] == pytest.approx(expected, abs=1e-7)

    def test_function_calls_per_timestep_are_bounded(self, weights, random):
        series = random.poisson(0.2, (512, 33)).astype(float)
        mask = np.ones((512, self.units))
        with cProfile.Profile() as profile:
            lstm.loss_and_gradient(weights, self.units, series, series[:, -1], mask)
        assert sum(entry.callcount for entry in profile.getstats()) < 50 * 33

    def test_trace_buffer_count_is_independent_of_series_length(self, weights, random):
        def count_buffers(steps):
            distinct = np.unique(random.poisson(0.2, (512, steps)), axis=0).astype(
                float
            )
            trace = []
            with traced_memory():
                lstm._forward_pass(
                    lstm.unflatten_weights(weights, self.units), distinct, trace
                )
                allocations = tracemalloc.take_snapshot().traces
            assert len(trace) == steps
            return sum(
                entry.domain == np.lib.tracemalloc_domain for entry in allocations
            )

        assert count_buffers(33) == count_buffers(3)

    def test_forecast_peak_memory_is_bounded_relative_to_input_size(self, random):
        weights = lstm.initial_weights(64, 0).astype(float)
        series = random.poisson(1, (3000, 33)).astype(float)
        with traced_memory():
            forecasts = lstm.forecast(weights, 64, series)
            _, peak = tracemalloc.get_traced_memory()
        assert peak < 10 * series.nbytes
        chunk_forecasts = [
            lstm.forecast(weights, 64, chunk) for chunk in np.split(series, 60)
        ]
        assert forecasts == pytest.approx(np.concatenate(chunk_forecasts), rel=1e-12)

    @pytest.mark.parametrize("shape", [(1, 5), (30, 1), (60, 33)])
    @pytest.mark.parametrize("mean", [0, 0.2, 50], ids=["equal", "sparse", "distinct"])
    def test_batch_gradient_equals_mean_of_row_gradients(
        self, weights, random, shape, mean
    ):
        series = random.poisson(mean, shape) / 10
        labels = random.normal(size=shape[0])
        dropout_mask = (random.random((len(series), self.units)) > 0.4) / 0.6

        def compute_gradient(rows):
            batch = series[rows], labels[rows], dropout_mask[rows]
            return lstm.loss_and_gradient(weights, self.units, *batch)[1]

        row_grads = [compute_gradient([row]) for row in range(len(series))]
        assert compute_gradient(slice(None)) == pytest.approx(
            np.mean(row_grads, axis=0), rel=1e-9
        )


def test_recurrent_training_is_independent_of_partitions_and_cores(
    examples, random, monkeypatch
):
    df = examples(random.poisson(2, (300, 3)).astype(float))
    settings = RecurrentSettings(units=4, epochs=2, batch_size=16)
    weights = []
    for cores in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        fit = fit_recurrent(df.repartition(cores), "id", FEATURES, "y", settings)
        weights.append(fit.model.stages[0].getOrDefault("weights"))
    assert weights[0] == pytest.approx(weights[1], rel=1e-6)


def test_recurrent_settings_reject_single_shard():
    with pytest.raises(ValueError, match="shards"):
        RecurrentSettings(shards=1)


def test_recurrent_epoch_processes_each_row_once(examples, random):
    rows = random.poisson(2, (333, 3)).astype(float)
    frozen = RecurrentSettings(
        units=4, dropout=0, epochs=1, batch_size=16, learning_rate=0
    )
    fit = fit_recurrent(examples(rows), "id", FEATURES, "y", frozen)
    errors = np.array(predictions(fit.model, examples(rows))) - rows[:, 2]
    assert fit.losses == [pytest.approx(np.mean(errors**2), rel=1e-5)]
