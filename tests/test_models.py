"""Tests for the per-series models, using brute-force reference trees and synthetic series with known components."""

from __future__ import annotations

import numpy as np
import pytest

from orderloom.models import trees
from orderloom.models.additive import fit_additive


def predict_with_reference_tree(
    features, y, weight, test_features, depth, shrinkage=0.0
):
    """Fit a regression tree by exhaustive split search and return its predictions for `test_features`."""

    def leaf_value(mask):
        return np.sum((weight * y)[mask]) / (weight[mask].sum() + shrinkage)

    def loss(mask):
        return (
            np.sum((weight * (y - leaf_value(mask)) ** 2)[mask])
            + shrinkage * leaf_value(mask) ** 2
        )

    splits = [
        (
            round(loss(column <= threshold) + loss(column > threshold), 9),
            feature,
            threshold,
        )
        for feature, column in enumerate(features.T if depth else [])
        for threshold in (np.unique(column)[1:] + np.unique(column)[:-1]) / 2
    ]
    predictions = np.full(len(test_features), leaf_value(weight > 0))
    if splits and len(test_features) and min(splits)[0] < loss(weight > 0):
        _, feature, threshold = min(splits)
        for is_left in (True, False):
            mask, test_mask = (features[:, feature] <= threshold) == is_left, (
                test_features[:, feature] <= threshold
            ) == is_left
            predictions[test_mask] = predict_with_reference_tree(
                features[mask],
                y[mask],
                weight[mask],
                test_features[test_mask],
                depth - 1,
                shrinkage,
            )
    return predictions


@pytest.fixture
def sample():
    rng = np.random.default_rng(3)
    features = rng.integers(0, [7, 2, 12], (40, 3)).astype(float)
    return (
        features,
        features @ [3.0, -20.0, 1.0] + rng.normal(0, 5, 40),
        np.arange(40) < 32,
    )


def test_random_forest_matches_mean_of_reference_trees(sample, monkeypatch):
    monkeypatch.setattr(trees, "VALUES_AT_ONCE", 5000)
    features, y, is_train = sample
    bootstrap_counts = np.random.default_rng(trees.SEED).multinomial(
        32, np.full(32, 1 / 32), trees.TREES
    )

    tree_predictions = [
        predict_with_reference_tree(
            features[is_train][n > 0],
            y[is_train][n > 0],
            n[n > 0],
            features[~is_train],
            99,
        )
        for n in bootstrap_counts
    ]

    assert trees.predict_random_forest(features, y, is_train) == pytest.approx(
        np.mean(tree_predictions, axis=0)
    )


def test_boosting_rounds_match_reference_tree_on_residuals(sample):
    features, y, is_train = sample
    weight = is_train * (1.0 + np.arange(40) % 3)

    staged_predictions = list(trees.iter_boosting_predictions(features, y, weight))

    assert len(staged_predictions) == trees.ROUNDS + 1
    for before, after in zip(staged_predictions[:5], staged_predictions[1:]):
        residuals = (y - before)[is_train]
        step = predict_with_reference_tree(
            features[is_train],
            residuals,
            weight[is_train],
            features,
            trees.BOOSTING_DEPTH,
            trees.LEAF_SHRINKAGE,
        )
        assert after == pytest.approx(before + trees.LEARNING_RATE * step)


def test_additive_model_recovers_series_components():
    day = np.arange(1130.0)
    is_train = day < 1100
    is_holiday = (day % 365 == 100)[:, None].astype(float)
    trend = 1000 + day - 1.8 * np.maximum(day - 500, 0)
    weekly = 100 * np.sin(2 * np.pi * day / 7)
    signal = (
        trend + weekly + 150 * np.cos(2 * np.pi * day / 365.25) + 400 * is_holiday[:, 0]
    )
    y = signal + np.random.default_rng(5).normal(0, 30, len(day))

    components = fit_additive(day, np.where(is_train, y, np.nan), is_train, is_holiday)

    fitted = (
        components["trend"]
        + components["weekly"]
        + components["yearly"]
        + components["holiday_effect"]
    )
    assert np.abs(fitted - signal)[~is_train].max() < 30
    assert components["weekly"] == pytest.approx(weekly, abs=10)
    assert components["holiday_effect"].max() == pytest.approx(400, abs=60)
    assert (components["slope"][0], components["slope"][-1]) == pytest.approx(
        (1, -0.8), abs=0.15
    )
    assert np.average(day, weights=np.abs(components["slope_change"])) == pytest.approx(
        500, abs=40
    )
    assert 0.75 < np.mean(np.abs(fitted - y) < 1.2816 * components["deviation"]) < 0.85


@pytest.mark.parametrize(
    "y",
    [[5, 5], [0, 0, 0], [1, 1e12, -3], [7] * 800],
    ids=["two", "zeros", "spike", "flat"],
)
def test_additive_model_stays_finite_on_degenerate_series(y):
    day = np.arange(len(y) + 30.0)

    with np.errstate(over="raise", invalid="raise", divide="raise"):
        components = fit_additive(
            day, np.r_[y, [np.nan] * 30], day < len(y), np.zeros((len(day), 0))
        )

    assert all(np.isfinite(component).all() for component in components.values())
