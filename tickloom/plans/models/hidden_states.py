"""Detect calm and turbulent volatility regimes per symbol with a hidden Markov model.

Minute returns follow a zero-mean Student's t distribution with one scale per state. Its heavy tails
keep a bad tick from distorting a state, while a real crash counts in full. A model is fitted by
expectation maximisation (Baum-Welch) for each symbol and multi-week period, which tracks slow
market drift and bounds each fit's input by the number of minutes in a period. A prior of a few
pseudo-observations at the scales pooled across all symbols regularises short series.

Arrays have states on their leading axes and minutes or series on their last. Returns and scales
are squared throughout.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.scores import is_finite
from tickloom.functions.times import DAY, period_index
from tickloom.operators.arrays import apply_on_shared_timeline, column_to_numpy
from tickloom.operators.resampling import minute_returns
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import archived_ticks

_REGIME_SCHEMA = (
    "symbol string, minute_start timestamp, log_return double, regime string,"
    " turbulent_probability double, regime_volatility double"
)
_DEGREES_OF_FREEDOM = 4.0
# Prior pseudo-counts for returns per state and for transitions; states tend to persist.
_PRIOR_RETURNS = 2.0
_PRIOR_TRANSITIONS = np.array([[9.0, 1.0], [1.0, 9.0]])[..., None]
# Fallback scale for input with no non-zero returns.
_ZERO_MOVE_EPSILON = 1e-24
_INITIAL_SCALE_FACTORS = np.array([[0.5], [8.0]])
# Minimum gain per iteration. EM terminates because its objective is non-decreasing and bounded.
_CONVERGENCE_TOLERANCE = 1e-3


class _FitResult(NamedTuple):
    """State probabilities per minute, and scales and log likelihood per series."""

    states: np.ndarray
    scales: np.ndarray
    likelihoods: np.ndarray


def label_regimes(returns: DataFrame, period: int = 28 * DAY) -> DataFrame:
    """Label each minute with its ``regime``, turbulence probability and regime volatility.

    A minute without a return is labelled from its neighbours. The probability accounts for the
    possibility that a series has only a calm state. ``returns`` is read twice.
    """
    return apply_on_shared_timeline(
        returns.withColumn("period", period_index("minute_start", period)),
        partial(_label_series, _fit_pooled_scales(returns)),
        _REGIME_SCHEMA,
        keys=["symbol", "period"],
        order=["minute_start"],
        reach=0,
    )


def _log_density(sq_returns: np.ndarray, scales: np.ndarray) -> np.ndarray:
    return (
        -(
            np.log(scales)
            + (_DEGREES_OF_FREEDOM + 1)
            * np.log1p(sq_returns / (_DEGREES_OF_FREEDOM * scales))
        )
        / 2
    )


def _scale_contribution(sq_returns: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Compute each return's contribution to the EM scale update."""
    return (
        (_DEGREES_OF_FREEDOM + 1)
        * sq_returns
        / (_DEGREES_OF_FREEDOM + sq_returns / scales)
    )


def _fit_pooled_scales(returns: DataFrame) -> np.ndarray:
    """Fit the two scales of an equal-weight mixture to the non-zero returns of all symbols.

    The fit uses a log-binned histogram, whose size is bounded by the range of a double.
    """
    nonzero_returns = returns.filter(
        is_finite("log_return") & (F.col("log_return") != 0)
    )
    bins = (
        nonzero_returns.groupBy(F.round(F.log(F.abs("log_return")), 1).alias("size"))
        .count()
        .toArrow()
    )
    if not bins.num_rows:
        return _ZERO_MOVE_EPSILON * _INITIAL_SCALE_FACTORS
    log_magnitudes, counts = (
        column.to_numpy() for column in bins.sort_by("size").columns
    )
    sq_returns = np.exp(2 * log_magnitudes)
    bin_weights = counts / counts.sum()
    scales = np.exp(2 * log_magnitudes @ bin_weights) * _INITIAL_SCALE_FACTORS
    prev_score = -np.inf
    while True:
        log_densities = _log_density(sq_returns, scales)
        log_mixture = np.logaddexp(*log_densities)
        if log_mixture @ bin_weights - prev_score < _CONVERGENCE_TOLERANCE**2:
            return scales
        weights = np.exp(log_densities - log_mixture) * bin_weights
        prev_score = log_mixture @ bin_weights
        scales = np.average(
            _scale_contribution(sq_returns, scales),
            axis=1,
            weights=weights,
            keepdims=True,
        )


def _label_series(pooled: np.ndarray, minutes: pa.Table) -> Iterator[pa.Table]:
    sq_returns = column_to_numpy(minutes, "log_return") ** 2
    series_ids = column_to_numpy(minutes, "group")
    is_observed = np.isfinite(sq_returns)
    is_nonzero = is_observed & (sq_returns > 0)
    n_observed = np.bincount(series_ids, is_observed)
    n_nonzero = np.bincount(series_ids, is_nonzero) + _PRIOR_RETURNS
    log_sums = np.bincount(series_ids, np.log(np.where(is_nonzero, sq_returns, 1)))
    base_scales = np.exp((log_sums + _PRIOR_RETURNS * np.log(pooled[0])) / n_nonzero)
    # Prices are discrete, so many returns are zero; the floor stops a state collapsing onto them.
    min_scales = base_scales * n_nonzero / (n_observed + _PRIOR_RETURNS) / 16

    two_state = _baum_welch(
        sq_returns, series_ids, base_scales * _INITIAL_SCALE_FACTORS, min_scales, pooled
    )
    one_state = _baum_welch(
        sq_returns, series_ids, np.stack([base_scales] * 2), min_scales, pooled[[0, 0]]
    )
    # Apply the Bayesian information criterion penalty for the second state's three parameters.
    log_bayes_factor = (
        two_state.likelihoods
        - one_state.likelihoods
        - 1.5 * np.log(np.maximum(n_observed, 1))
    )
    two_state_prob = np.exp(-np.logaddexp(0, -log_bayes_factor))[series_ids]
    turbulent_state = two_state.scales.argmax(axis=0)[series_ids]
    turbulent_prob = (
        two_state_prob * np.choose(turbulent_state, two_state.states)
    ).clip(0, 1)

    is_turbulent = turbulent_prob > 0.5
    calm_scale, turbulent_scale = np.sort(two_state.scales, axis=0)[:, series_ids]
    scales = np.select(
        [is_turbulent, two_state_prob > 0.5],
        [turbulent_scale, calm_scale],
        one_state.scales[0, series_ids],
    )
    yield (
        minutes.select(["symbol", "minute_start", "log_return"])
        .append_column("regime", pa.array(np.where(is_turbulent, "turbulent", "calm")))
        .append_column("turbulent_probability", pa.array(turbulent_prob))
        .append_column(
            "regime_volatility",
            pa.array(np.sqrt(scales * _DEGREES_OF_FREEDOM / (_DEGREES_OF_FREEDOM - 2))),
        )
    )


def _baum_welch(
    sq_returns: np.ndarray,
    series_ids: np.ndarray,
    initial_scales: np.ndarray,
    min_scales: np.ndarray,
    prior_scales: np.ndarray,
) -> _FitResult:
    """Fit all series at once from ``initial_scales``, updating each until it converges."""
    fit = _FitResult(
        np.empty((2, len(sq_returns))),
        np.maximum(initial_scales, min_scales),
        np.empty(len(min_scales)),
    )
    transition_counts = _PRIOR_TRANSITIONS.repeat(len(min_scales), axis=2)
    rows = np.arange(len(sq_returns))
    prev_score = np.full(len(min_scales), -np.inf)
    while len(rows):
        row_series = series_ids[rows]
        is_observed = np.isfinite(sq_returns[rows])
        values = np.where(is_observed, sq_returns[rows], 0)
        is_start = np.diff(row_series, prepend=-1) != 0
        active = row_series[is_start]
        sum_by_series = partial(np.add.reduceat, indices=is_start.nonzero()[0], axis=-1)

        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        log_density = is_observed * _log_density(values, fit.scales[:, row_series])
        joint_probs, log_likelihoods = _forward_backward(
            log_density, transitions[..., row_series], is_start
        )
        fit.states[:, rows], fit.likelihoods[active] = joint_probs.sum(
            axis=0
        ), sum_by_series(log_likelihoods)
        scale_log_prior = _PRIOR_RETURNS * _log_density(prior_scales, fit.scales).sum(
            axis=0
        )
        score = (
            fit.likelihoods
            + scale_log_prior
            + (_PRIOR_TRANSITIONS * np.log(transitions)).sum((0, 1))
        )

        weights = is_observed * fit.states[:, rows]
        weighted_sums = sum_by_series(
            weights * _scale_contribution(values, fit.scales[:, row_series])
        )
        weighted_sums += _PRIOR_RETURNS * _scale_contribution(
            prior_scales, fit.scales[:, active]
        )
        fit.scales[:, active] = (
            weighted_sums / (sum_by_series(weights) + _PRIOR_RETURNS)
        ).clip(min_scales[active])
        transition_counts[..., active] = _PRIOR_TRANSITIONS + sum_by_series(
            joint_probs * ~is_start
        )
        rows = rows[(score - prev_score > _CONVERGENCE_TOLERANCE)[row_series]]
        prev_score = score
    return fit


def _forward_backward(
    log_density: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each minute's joint (previous, current) state probabilities and log likelihood.

    The state distribution resets to uniform at the first minute of each series.
    """
    max_log_density = log_density.max(axis=0)
    density = np.exp(log_density - max_log_density)
    forward_transitions = np.where(is_start, 0.5, transitions)
    backward_transitions = np.where(
        np.roll(is_start, -1), 0.5, transitions.swapaxes(0, 1)
    )
    forward_probs = np.roll(
        _running_products(forward_transitions * density).sum(axis=0), 1, axis=1
    )
    backward_probs = _running_products((backward_transitions * density)[..., ::-1])[
        0, :, ::-1
    ]

    predicted = forward_probs[:, None] * forward_transitions
    joint = predicted * backward_probs
    return (
        joint / joint.sum(axis=(0, 1)),
        np.log((predicted * density).sum(axis=(0, 1))) + max_log_density,
    )


def _running_products(matrices: np.ndarray) -> np.ndarray:
    """Compute cumulative matrix products, each normalised to sum to 1, by pairwise prefix scan."""
    multiply = partial(np.einsum, "ijt,jkt->ikt")
    products = matrices / matrices.sum(axis=(0, 1))
    if products.shape[2] > 1:
        products[..., 1::2] = _running_products(
            multiply(products[..., :-1:2], products[..., 1::2])
        )
        products[..., 2::2] = multiply(products[..., 1:-1:2], products[..., 2::2])
    return products / products.sum(axis=(0, 1))


def hidden_volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every minute of each symbol as calm or turbulent, for adaptive alert thresholds."""
    return label_regimes(materialize(minute_returns(archived_ticks(spark, data_dir))))
