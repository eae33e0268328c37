"""Tests for how often passenger labels are joined and broadcast."""

from tabcast.operators.broadcasting import BROADCAST_LIMIT_KEY, fits_broadcast
from tabcast.plans.passengers.preparation import (
    passenger_union,
    read_labels,
    read_passengers,
)
from tests.support import assert_same_rows, get_executed_plan, settings


def test_labels_too_large_for_repeated_broadcast_are_joined_once(spark, awkward_data):
    labels = read_labels(spark, awkward_data)
    expected = read_passengers(spark, awkward_data).toArrow()
    with settings(spark, {BROADCAST_LIMIT_KEY: str(50 * labels.count())}):
        assert fits_broadcast(labels)
        assert "Broadcast" not in get_executed_plan(
            passenger_union(spark, awkward_data)
        )
        passengers = read_passengers(spark, awkward_data)
        assert "Join" not in get_executed_plan(passengers)
    assert_same_rows(passengers.toArrow(), expected)
