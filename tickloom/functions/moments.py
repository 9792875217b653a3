"""Mergeable price statistics: count ``n``, ``mean`` and sum of squared deviations ``m2``.

Moments are centred on the mean (Chan, Golub and LeVeque, 1979), because raw sums of squares lose
cent-level precision on five-digit prices. Constant prices give an ``m2`` of exactly zero, so a
positive standard deviation reliably indicates a price change.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment_aggregates(column: str) -> list[Column]:
    """Return the aggregate expressions ``n``, ``mean`` and ``m2`` for a column."""
    is_constant = f"min({column}) = max({column})"
    return [
        F.expr(f"count({column}) AS n"),
        F.expr(f"IF({is_constant}, min({column}), avg({column})) AS mean"),
        F.expr(f"IF({is_constant}, 0D, var_pop({column}) * count({column})) AS m2"),
    ]


def sample_stddev(n: Column, m2: Column) -> Column:
    """Compute the sample standard deviation from moments; null for fewer than two values."""
    return F.when(n > 1, F.sqrt(m2 / (n - 1)))
