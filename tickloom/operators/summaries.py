"""Merge price summaries over many overlapping windows within a single task.

The batch and streaming jobs share these functions, so both produce the same statistics.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tickloom.horizons import Horizons

MOMENTS = ("count", "avg", "std")


class Summaries(NamedTuple):
    """Arrays of counts, means and sums of squared deviations. An empty summary has NaN moments."""

    n: np.ndarray
    mean: np.ndarray
    m2: np.ndarray

    def statistic(self, name: str) -> np.ndarray:
        """Return one of ``MOMENTS``. The sample standard deviation is NaN for fewer than two values."""
        if name == "std":
            return np.sqrt(self.m2 / np.where(self.n > 1, self.n - 1, np.nan))
        return {"count": self.n, "avg": self.mean}[name]


def merge_equal_keys(
    keys: np.ndarray, partials: Summaries
) -> tuple[np.ndarray, Summaries]:
    """Return the distinct keys and the merged summary for each. ``keys`` must be sorted."""
    is_group_start = np.diff(keys, prepend=keys[:1] - 1) != 0
    starts = np.flatnonzero(is_group_start)
    group_idx = is_group_start.cumsum() - 1
    n = np.add.reduceat(partials.n, starts)
    pivots = partials.mean[starts]
    mean = (
        pivots
        + np.add.reduceat(partials.n * (partials.mean - pivots[group_idx]), starts) / n
    )
    m2 = np.add.reduceat(
        partials.m2 + partials.n * (partials.mean - mean[group_idx]) ** 2, starts
    )
    return keys[starts], Summaries(n, mean, m2)


def window_ranges(
    times: np.ndarray, ends: np.ndarray, horizons: Horizons
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index range of sorted ``times`` in ``[end - horizon, end)`` per horizon and end."""
    starts = np.stack(
        [times.searchsorted(ends - horizon.duration) for horizon in horizons]
    )
    return starts, np.broadcast_to(times.searchsorted(ends), starts.shape)


def merge_ranges(
    partials: Summaries, starts: np.ndarray, stops: np.ndarray
) -> Summaries:
    """Merge the summaries in each ``[start, stop)``, at a cost logarithmic in the range length.

    As in a disjoint sparse table, each range is split at the midpoint of its smallest enclosing
    aligned power-of-two span and summed outward, relative to the midpoint value. No sum includes
    values outside its range, so nearby outliers cost no precision and constant prices have exactly
    zero variance.
    """
    shape = starts.shape
    firsts = starts.ravel()
    lasts = stops.ravel() - 1
    cum_counts = np.append(0, partials.n.cumsum())
    n = cum_counts[lasts + 1] - cum_counts[firsts]
    mean, m2 = np.full((2, len(n)), np.nan)

    levels = np.where(lasts >= firsts, np.frexp(firsts ^ lasts)[1], -1).astype(np.int8)
    singletons = np.flatnonzero(levels == 0)
    mean[singletons], m2[singletons] = (
        partials.mean[firsts[singletons]],
        partials.m2[firsts[singletons]],
    )

    for level in range(1, int(levels.max(initial=0)) + 1):
        weights, means, m2s = (
            _split_into_half_spans(values, 1 << level) for values in partials
        )
        pivots = means[:, 1, 0]
        deltas = means - pivots[:, None, None]
        weighted_deltas = weights * deltas
        range_idx = np.flatnonzero(levels == level)
        first, last = firsts[range_idx], lasts[range_idx]
        delta_sum = _sum_from_midpoint(weighted_deltas, first, last)
        shift = delta_sum / n[range_idx]
        mean[range_idx] = pivots[first >> level] + shift
        m2[range_idx] = (
            _sum_from_midpoint(m2s + weighted_deltas * deltas, first, last)
            - delta_sum * shift
        ).clip(0)
    return Summaries(n.reshape(shape), mean.reshape(shape), m2.reshape(shape))


def _split_into_half_spans(values: np.ndarray, span: int) -> np.ndarray:
    """Zero-pad the values and reshape them into rows of length ``span``, each split into two halves."""
    return np.concatenate([values, np.zeros(-len(values) % span)]).reshape(
        -1, 2, span // 2
    )


def _sum_from_midpoint(
    terms: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    sums = np.empty_like(terms)
    np.cumsum(terms[:, 0, ::-1], axis=1, out=sums[:, 0, ::-1])
    np.cumsum(terms[:, 1], axis=1, out=sums[:, 1])
    return sums.ravel()[first] + sums.ravel()[last]


def range_maxima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the maximum of each ``[start, stop)``, using two power-of-two spans that cover it."""
    maxima = np.full(starts.shape, np.nan)
    levels = np.frexp(stops - starts)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        span, mask = 1 << level, levels == level
        maxima[mask] = np.maximum(values[starts[mask]], values[stops[mask] - span])
        values = np.maximum(values[:-span], values[span:])
    return maxima


def to_horizon_columns(
    name: str, values: np.ndarray, labels: Sequence[str]
) -> dict[str, np.ndarray]:
    """Convert a statistic with one row per horizon into ``<name>_<label>`` columns."""
    return {f"{name}_{label}": row for label, row in zip(labels, values)}


def horizon_columns_schema(names: Sequence[str], labels: Sequence[str]) -> str:
    """Return the DDL schema of the :func:`to_horizon_columns` output for each statistic, in order."""
    types = {name: "bigint" if name == "count" else "double" for name in names}
    return ", ".join(
        f"{name}_{label} {types[name]}" for name in names for label in labels
    )
