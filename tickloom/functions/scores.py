"""Column expressions for price validation, z-scores and returns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BASIS_POINTS = 10_000

# Round scores to this many decimals before comparing them with a threshold, so that floating-point
# summation order cannot change the outcome for a boundary score such as exactly 2.
SCORE_DECIMALS = 6


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is not infinite or NaN (ordered above infinity); null for null input."""
    return F.abs(value) < math.inf


def is_valid_price(price: Column | str) -> Column:
    """Check that a price is finite and positive. Supports Parquet predicate pushdown."""
    price = _to_column(price)
    return (price > 0) & (price < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), _to_column(value))


def zscore(value: Column | str, mean: Column | str, stddev: Column | str) -> Column:
    """Compute the z-score of a value; null unless the standard deviation is positive."""
    stddev = _to_column(stddev)
    return F.when(stddev > 0, (_to_column(value) - _to_column(mean)) / stddev)


def clamp(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    value = _to_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_score(score: Column | str) -> Column:
    """Round a score to ``SCORE_DECIMALS``, avoiding the decimal conversion cost of ``round``."""
    scale = 10.0**SCORE_DECIMALS
    return F.rint(_to_column(score) * scale) / scale


def score_band(score: Column | str, min_band: int = -4, max_band: int = 3) -> Column:
    """Floor a score to an integer band, clamped to ``[min_band, max_band]``."""
    return F.floor(clamp(round_score(score), min_band, max_band)).cast("int")


def change_bp(start_price: Column | str, end_price: Column | str) -> Column:
    """Compute the relative price change in basis points."""
    return BASIS_POINTS * (_to_column(end_price) / _to_column(start_price) - 1)
