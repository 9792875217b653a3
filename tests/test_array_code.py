"""Property-based tests of executor-side array functions against plain Python implementations."""

import math
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.operators.arrays import trace_path
from tickloom.operators.lookahead import find_first_above
from tickloom.operators.summaries import (
    Summaries,
    merge_equal_keys,
    merge_ranges,
    range_maxima,
)

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
# Five-digit prices that differ by a cent, mixed with outliers of very different magnitudes.
prices = st.lists(
    st.sampled_from([25_000.01, 25_000.01, 25_000.02, 2.5e5, 1e12, 0.1]), max_size=24
)


def make_singleton_summaries(values):
    return Summaries(
        np.ones(len(values), np.int64), np.array(values), np.zeros(len(values))
    )


def all_ranges(values):
    return np.triu_indices(len(values) + 1)


def assert_summaries_match(summaries, groups):
    assert summaries.n.tolist() == list(map(len, groups))
    means = [statistics.mean(group) if group else math.nan for group in groups]
    stddevs = [
        statistics.stdev(group) if len(group) > 1 else math.nan for group in groups
    ]
    assert summaries.statistic("avg") == pytest.approx(means, rel=1e-12, nan_ok=True)
    assert summaries.statistic("std") == pytest.approx(
        stddevs, rel=1e-9, abs=0, nan_ok=True
    )


@hypothesis_settings
@given(prices)
def test_merge_ranges_is_numerically_stable_with_outliers(values):
    starts, stops = all_ranges(values)
    ranges = [values[start:stop] for start, stop in zip(starts, stops)]
    assert_summaries_match(
        merge_ranges(make_singleton_summaries(values), starts, stops), ranges
    )


@hypothesis_settings
@given(prices, st.integers(1, 5))
def test_equal_keys_are_merged(values, size):
    keys, merged = merge_equal_keys(
        np.arange(len(values)) // size, make_singleton_summaries(values)
    )
    assert_summaries_match(merged, [values[key * size :][:size] for key in keys])
    assert merged.n.sum() == len(values)


@hypothesis_settings
@given(prices)
def test_range_maxima(values):
    starts, stops = all_ranges(values)
    expected = [
        max(values[start:stop], default=math.nan) for start, stop in zip(starts, stops)
    ]
    np.testing.assert_array_equal(
        range_maxima(np.array(values), starts, stops), expected
    )


@hypothesis_settings
@given(prices, st.sampled_from([0.0, 25_000.01, 2.5e5, 1e12]))
def test_find_first_above(values, threshold):
    starts, stops = all_ranges(values)
    expected = [
        next((index for index in range(start, stop) if values[index] > threshold), -1)
        for start, stop in zip(starts, stops)
    ]
    actual = find_first_above(
        np.array(values), np.full(len(starts), threshold), starts, stops
    )
    assert actual.tolist() == expected


@hypothesis_settings
@given(st.lists(st.integers(1, 9), max_size=40))
def test_trace_path(steps):
    expected_path, index = [], 0
    while index < len(steps):
        expected_path.append(index)
        index += steps[index]
    assert (
        trace_path(np.arange(len(steps)) + np.array(steps, int)).tolist()
        == expected_path
    )
