"""Means and covariance of a small set of columns, computed in one distributed aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns are treated as collinear if their correlation matrix has an eigenvalue at or below this.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Covariance:
    """Column means and the sample covariance matrix."""

    means: np.ndarray
    matrix: np.ndarray

    @classmethod
    def from_summary(cls, summary: dict) -> "Covariance | None":
        """Build from a :func:`covariance_summary` row; return None for fewer than two samples."""
        if summary["rows"] < 2:
            return None
        num_columns = len(summary["means"])
        upper = np.zeros((num_columns, num_columns))
        upper[np.triu_indices(num_columns)] = summary["products"]
        non_constant_mask = np.outer(summary["varies"], summary["varies"])
        return cls(
            np.array(summary["means"]),
            (upper + np.triu(upper, 1).T) * non_constant_mask,
        )


def covariance_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate the statistics needed by :class:`Covariance` into a single row."""
    pairs = [(a, b) for index, a in enumerate(columns) for b in columns[index:]]
    return df.agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*(F.expr(f"min({name}) < max({name})") for name in columns)).alias(
            "varies"
        ),
        F.array(*(F.expr(f"covar_samp({a}, {b})") for a, b in pairs)).alias("products"),
    )


def fit_covariance(df: DataFrame, columns: Sequence[str]) -> Covariance | None:
    """Compute the covariance of non-null columns; return None for fewer than two rows."""
    return Covariance.from_summary(covariance_summary(df, columns).first().asDict())


def is_invertible(matrix: np.ndarray) -> bool:
    """Check whether a covariance matrix has full rank, independent of column scale."""
    stddevs = np.sqrt(matrix.diagonal())
    if not np.isfinite(matrix).all() or not stddevs.all():
        return False
    return (
        np.linalg.eigvalsh(matrix / np.outer(stddevs, stddevs))[0]
        > _COLLINEARITY_TOLERANCE
    )


def centred_weighted_sum(
    columns: Sequence[str], means: np.ndarray, weights: np.ndarray
) -> Column:
    """Return the weighted sum of the mean-centred columns."""
    terms = zip(columns, means.tolist(), weights.tolist())
    return F.expr(
        " + ".join(
            f"({name} - {mean!r}D) * {weight!r}D" for name, mean, weight in terms
        )
    )
