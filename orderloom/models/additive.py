"""Additive model for a single series: piecewise linear trend, weekly and yearly seasonality, and holiday effects.

Based on Taylor and Letham, "Forecasting at Scale" (2018). Maximum a posteriori (MAP) coefficients are estimated by
iteratively reweighted ridge regression, and future trend uncertainty is computed in closed form. No sampling is
involved, so results are deterministic.
"""

from __future__ import annotations

import numpy as np

# Maximum number of candidate trend changepoints, evenly spaced over the first CHANGEPOINT_RANGE of the history.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Seasonality name -> (period in days, Fourier order, minimum history span in days).
SEASONALITIES = {"weekly": (7.0, 3, 14), "yearly": (365.25, 10, 730)}

# Prior scales, relative to the largest daily total. Changepoints have a Laplace prior, which shrinks most to zero.
PRIOR_SCALES = {
    "line": 5.0,
    "bends": 0.05,
    "weekly": 0.25,
    "yearly": 0.1,
    "holiday_effect": 1.0,
}
MIN_NOISE = 1e-6
# Prune changepoints that would shift the trend by less than this over the full history.
MIN_CHANGEPOINT_DELTA = 0.01
MAX_ITERATIONS = 300


def fit_additive(
    days: np.ndarray, y: np.ndarray, is_train: np.ndarray, holidays: np.ndarray
) -> dict[str, np.ndarray]:
    """Fit on the training days and return the model components and forecast standard ``deviation`` for all days.

    ``days`` holds ascending day numbers, and ``holidays`` has one indicator column per holiday. ``slope`` is the
    trend's daily growth from each day onward, and ``slope_change`` is the change in slope on that day.
    """
    train_days = days[is_train]
    span = train_days[-1] - train_days[0]
    scale = np.abs(y[is_train]).max() or 1.0
    time = (days - train_days[0]) / span
    changepoints = time[is_train][_changepoint_indices(len(train_days))]
    terms = {
        "line": np.column_stack([np.ones(len(days)), time]),
        "bends": np.maximum(time[:, None] - changepoints, 0),
        **{
            name: _fourier_features(days, period, order * (span >= min_span))
            for name, (period, order, min_span) in SEASONALITIES.items()
        },
        "holiday_effect": holidays[:, holidays[is_train].any(axis=0)],
    }
    design = np.hstack(list(terms.values()))
    term_labels = np.repeat(
        list(terms), [columns.shape[1] for columns in terms.values()]
    )
    weights, covariance, noise_var = _fit_map_estimate(
        design[is_train], y[is_train] / scale, term_labels
    )

    components = {
        name: columns @ weights[term_labels == name] * scale
        for name, columns in terms.items()
    }
    deltas = weights[term_labels == "bends"]
    # Assume future changepoints match past ones in frequency and magnitude, so trend variance grows cubically in time.
    trend_var = (
        2
        * np.abs(deltas).sum() ** 2
        / max(len(deltas), 1)
        * np.maximum(time - 1, 0) ** 3
        / 3
    )
    parameter_var = np.maximum(np.sum(design @ covariance * design, axis=1), 0)
    return {
        "trend": components.pop("line") + components.pop("bends"),
        **components,
        "deviation": np.sqrt(noise_var + parameter_var + trend_var) * scale,
        "slope": (weights[1] + (time[:, None] >= changepoints) @ deltas) * scale / span,
        "slope_change": (time[:, None] == changepoints) @ deltas * scale / span,
    }


def _changepoint_indices(num_days: int) -> np.ndarray:
    last_index = max(int(num_days * CHANGEPOINT_RANGE) - 1, 0)
    return (
        np.linspace(0, last_index, min(MAX_CHANGEPOINTS, last_index) + 1)
        .round()
        .astype(int)[1:]
    )


def _fourier_features(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angles = 2 * np.pi * np.outer(days / period, np.arange(1, order + 1))
    return np.hstack([np.sin(angles), np.cos(angles)])


def _fit_map_estimate(
    design: np.ndarray, y: np.ndarray, term_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the MAP coefficients, their covariance and the noise variance.

    Each iteration approximates the Laplace prior with a Gaussian.
    """
    gram, moments = design.T @ design, design.T @ y
    scales = np.array([PRIOR_SCALES[name] for name in term_labels.tolist()])
    is_changepoint = term_labels == "bends"
    prior_var = scales**2
    weights = np.zeros(len(scales))
    noise_var = max(y.var(), MIN_NOISE)
    for _ in range(MAX_ITERATIONS):
        inverse = np.linalg.inv(_add_ridge_penalty(gram, noise_var / prior_var))
        prev_weights, weights = weights, inverse @ moments
        residual_dof = max(len(y) - (inverse * gram).sum(), 1.0)
        noise_var = max(((y - design @ weights) ** 2).sum() / residual_dof, MIN_NOISE)
        np.multiply(scales, np.abs(weights) + 1e-6, out=prior_var, where=is_changepoint)
        if np.abs(weights - prev_weights).max() < 1e-5:
            break
    active = np.flatnonzero(
        ~is_changepoint | (np.abs(weights) >= MIN_CHANGEPOINT_DELTA)
    )
    inverse = np.zeros_like(gram)
    inverse[active[:, None], active] = np.linalg.inv(
        _add_ridge_penalty(gram, noise_var / prior_var)[active][:, active]
    )
    return inverse @ moments, inverse * noise_var, noise_var


def _add_ridge_penalty(gram: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    matrix = gram.copy()
    matrix.ravel()[:: len(gram) + 1] += penalties
    return matrix
