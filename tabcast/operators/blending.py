"""Forecast blending with a two-level weighted mean."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from tabcast.functions.values import all_not_null, weighted_sum
from tabcast.operators.metrics import mean_squared_errors
from tabcast.sources.scratch import materialize

_MAX_ITERATIONS = 10_000
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Subgroup:
    """A group of weighted forecast columns, and the group's own weight in the blend.

    Weights are relative: each level is normalized by its sum.
    """

    weight: float
    members: Mapping[str, float]


@dataclass(frozen=True)
class ScoredBlend:
    """Blend weights and their evaluation result. ``rmse`` is None if no row could be scored."""

    subgroups: Sequence[Subgroup]
    scored_rows: int
    rmse: float | None


def normalize_weights(subgroups: Sequence[Subgroup]) -> list[Subgroup]:
    """Return an equivalent blend whose weights sum to 1 at each level."""
    group_weights = _to_proportions([group.weight for group in subgroups])
    return [
        Subgroup(
            weight,
            dict(zip(group.members, _to_proportions(list(group.members.values())))),
        )
        for weight, group in zip(group_weights, subgroups)
    ]


def model_weights(subgroups: Sequence[Subgroup]) -> dict[str, float]:
    """Return the effective weight of each forecast column in the blend."""
    weights: dict[str, float] = {}
    for group in normalize_weights(subgroups):
        for name, weight in group.members.items():
            weights[name] = weights.get(name, 0.0) + group.weight * weight
    return weights


def weighted_blend(subgroups: Sequence[Subgroup]) -> Column:
    """Return the absolute value of the two-level weighted mean, or null if any member is null."""
    return F.abs(weighted_sum(model_weights(subgroups)))


def tune_blend(
    df: DataFrame, label: str, subgroups: Sequence[Subgroup], max_attempts: int = 4
) -> list[ScoredBlend]:
    """Minimize squared error against ``label``, returning the initial blend and each improvement.

    Each attempt rebalances the weights within and across subgroups, keeping them non-negative, and
    costs one pass over the rows that have the label and all forecasts. The first attempt optimizes
    the plain weighted mean. Later attempts account for the absolute value, and stop as soon as one
    fails to improve the score.
    """
    initial_blend = normalize_weights(subgroups)
    model_cols = list(model_weights(initial_blend))
    valid_df = materialize(
        df.select(label, *model_cols).filter(all_not_null([label, *model_cols]))
    )
    history = [score_blend(valid_df, label, initial_blend)]
    for attempt in range(max_attempts if history[0].scored_rows else 0):
        best = history[-1]
        flip_sign = (
            weighted_sum(model_weights(best.subgroups)) < 0 if attempt else lit(False)
        )
        gram = _error_gram_matrix(valid_df, label, model_cols, flip_sign)
        candidate = score_blend(
            valid_df, label, _rebalance(best.subgroups, model_cols, gram)
        )
        if candidate.rmse < best.rmse * (1 - _TOLERANCE):
            history.append(candidate)
        elif attempt:
            break
    return history


def score_blend(
    df: DataFrame, label: str, subgroups: Sequence[Subgroup]
) -> ScoredBlend:
    """Evaluate the blend on the rows where the label and all its forecasts are non-null."""
    metrics = mean_squared_errors(
        df, label, {"blend": weighted_blend(subgroups)}
    ).first()
    return ScoredBlend(subgroups, metrics.scored_rows, metrics.rmse)


def _to_proportions(weights: Sequence[float]) -> list[float]:
    if min(weights) < 0 or sum(weights) == 0:
        raise ValueError(
            f"Weights must be non-negative and not all zero, got {weights}"
        )
    return [weight / sum(weights) for weight in weights]


def _error_gram_matrix(
    df: DataFrame, label: str, model_cols: Sequence[str], flip_sign: Column
) -> np.ndarray:
    """Return the mean error product of each model pair, negating forecasts on ``flip_sign`` rows.

    For weights ``w`` that sum to 1, ``w @ gram @ w`` is the blend's mean squared error.
    """
    signed_df = df.withColumn("sign", when(flip_sign, -1.0).otherwise(1.0))
    errors_df = signed_df.select(
        [(col("sign") * col(name) - col(label)).alias(name) for name in model_cols]
    )
    upper_idx = np.triu_indices(len(model_cols))
    means = [avg(col(model_cols[a]) * col(model_cols[b])) for a, b in zip(*upper_idx)]
    gram = np.zeros((len(model_cols), len(model_cols)))
    gram[upper_idx] = gram.T[upper_idx] = errors_df.agg(*means).first()
    return gram


def _rebalance(
    subgroups: Sequence[Subgroup], model_cols: list[str], gram: np.ndarray
) -> list[Subgroup]:
    """Minimize the blend's error by pairwise coordinate descent on the member weights.

    Each iteration updates the pairs within a subgroup first, then the pairs across subgroups.
    """
    member_keys = [
        (n, name) for n, group in enumerate(subgroups) for name in group.members
    ]
    group_ids = np.array([n for n, _ in member_keys])
    model_idx = [model_cols.index(name) for _, name in member_keys]
    gram = gram[np.ix_(model_idx, model_idx)]
    weights = np.array(
        [subgroups[n].weight * subgroups[n].members[name] for n, name in member_keys]
    )
    pairs = sorted(
        combinations(range(len(member_keys)), 2),
        key=lambda p: group_ids[p[0]] != group_ids[p[1]],
    )
    for _ in range(_MAX_ITERATIONS):
        gradient = gram @ weights
        # The error is convex, so it can decrease by at most twice this gap.
        if weights @ gradient - gradient.min() <= _TOLERANCE * (weights @ gradient):
            break
        for i, j in pairs:
            gram_diff = gram[i] - gram[j]
            if (curvature := gram_diff[i] - gram_diff[j]) > 0:
                step = min(
                    max(-(gram_diff @ weights) / curvature, -weights[i]), weights[j]
                )
                weights[i] += step
                weights[j] -= step

    def reweight(group: Subgroup, new_weights: np.ndarray) -> Subgroup:
        members = (
            dict(zip(group.members, new_weights.tolist()))
            if new_weights.any()
            else group.members
        )
        return Subgroup(float(new_weights.sum()), members)

    return normalize_weights(
        [reweight(group, weights[group_ids == n]) for n, group in enumerate(subgroups)]
    )
