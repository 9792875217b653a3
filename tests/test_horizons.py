"""Tests for parsing and validating window configurations."""

import pytest

from tickloom.functions.times import HOUR, MINUTE
from tickloom.horizons import STANDARD, Horizon, Horizons


def test_standard_horizons():
    assert [horizon.slots for horizon in STANDARD] == [3, 6, 30, 90, 180, 360]


def test_parse_sorts_horizons_and_accepts_custom_labels():
    horizons = Horizons.parse(["2h", "fast=300s"], "1m")
    assert horizons.members == (
        Horizon("fast", 5 * MINUTE, 5),
        Horizon("2h", 2 * HOUR, 120),
    )


@pytest.mark.parametrize(
    ("lengths", "slide"),
    [
        ([], "10s"),
        (["25s"], "10s"),
        (["0s"], "10s"),
        (["1m"], "0s"),
        (["1 minute"], "10s"),
        (["1m", "1M=2m"], "10s"),
        (["a b=1m"], "10s"),
    ],
)
def test_parse_rejects_invalid_configurations(lengths, slide):
    with pytest.raises(ValueError):
        Horizons.parse(lengths, slide)
