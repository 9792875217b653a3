"""Exponentially weighted means, variances and z-scores."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.arrays import column_to_numpy, nan_as_null
from tickloom.operators.scan import State, StateMachine, scan_in_order

DEFAULT_WEIGHT = 0.05
# Safe as a sentinel: valid prices are never zero, so no initialised series has this mean.
INITIAL_EWMA_STATE = (0.0, 0.0)

# A standard deviation up to this fraction of the price is rounding error on a constant price.
_FLAT_PRICE_TOLERANCE = 1e-7
# At this weight, even the square of the most extreme outlier is below floating-point precision.
_NEGLIGIBLE_WEIGHT = 1e-100


def warmup_length(weight: float) -> int:
    """Return the number of ticks after which earlier data no longer affects the mean or variance."""
    if not 0 < weight < 1:
        raise ValueError("the weight must lie between 0 and 1")
    return math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log1p(-weight))


def smooth_prices(
    prices: np.ndarray, state: State, weight: float
) -> tuple[np.ndarray, np.ndarray, State]:
    """Return each price's z-score (NaN if undefined) and updated mean, plus the final (mean, variance).

    Both the residual from the mean and the variance decay by a constant factor on each tick before
    a new term is added, so they can be computed as exponentially decaying sums.
    """
    mean, variance = (prices[0], 0.0) if state == INITIAL_EWMA_STATE else state
    residuals = _decaying_sums(np.diff(prices, prepend=mean), weight)
    means = prices - (1 - weight) * residuals
    variances = _decaying_sums(
        np.append(variance, (1 - weight) * weight * residuals**2), weight
    )
    stddevs = np.sqrt(variances[:-1])
    scores = residuals / np.where(
        stddevs > _FLAT_PRICE_TOLERANCE * prices, stddevs, np.nan
    )
    return scores, means, (float(means[-1]), float(variances[-1]))


def compute_ewma(values: np.ndarray, weight: float, mean: float) -> np.ndarray:
    """Return the EWMA after each value. If ``mean`` is NaN, seed it with the first non-NaN value."""
    nan_count = np.isnan(values).sum()
    if nan_count == len(values):
        return values
    initial_mean = values[nan_count] if math.isnan(mean) else mean
    means = _decaying_sums(np.append(initial_mean, weight * values[nan_count:]), weight)
    return np.append(values[:nan_count], means[1:])


def _decaying_sums(terms: np.ndarray, weight: float) -> np.ndarray:
    """Compute ``sums[i] = (1 - weight) * sums[i - 1] + terms[i]`` with a stride-doubling prefix scan."""
    sums, stride = terms.copy(), 1
    while stride < len(sums) and (decay := (1 - weight) ** stride):
        sums[stride:] += decay * sums[:-stride]
        stride *= 2
    return sums


def with_ewma_scores(
    ticks: DataFrame, order: Sequence[str], weight: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Add ``zscore_price`` and the updated ``ewma_price`` to each valid tick.

    If a symbol's first row has a non-null ``start_variance``, it is treated as the state to resume
    from rather than as a tick, with the mean stored in ``price``.
    """
    score_schema = "zscore_price double, ewma_price double"
    machine = StateMachine(
        partial(_smooth_range, weight),
        (INITIAL_EWMA_STATE,),
        f"{ticks.schema.toDDL()}, {score_schema}",
    )
    return scan_in_order(ticks, machine, keys=["symbol"], order=order)


def _smooth_range(
    weight: float, rows: pa.Table, state: State
) -> tuple[pa.Table, State]:
    if rows["start_variance"][0].is_valid:
        state = (rows["price"][0].as_py(), rows["start_variance"][0].as_py())
        rows = rows[1:]
    scores = means = np.zeros(0)
    if rows.num_rows:
        scores, means, state = smooth_prices(
            column_to_numpy(rows, "price"), state, weight
        )
    scored = rows.append_column("zscore_price", nan_as_null(scores))
    return scored.append_column("ewma_price", pa.array(means)), state
