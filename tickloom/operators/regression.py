"""Ridge-penalised linear and logistic regression on a few numeric columns.

Each pass is one aggregation of products that stays in generated code, and a fitted model is a plain
column expression. With a dozen features that is much faster than turning every row into a
vector for MLlib. The penalty keeps a fit defined even for collinear features or without any rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RIDGE = 1.0
_MOST_PASSES = 100
# A logistic fit ends with the first pass that changes no coefficient by more than this.
_SETTLED = 1e-2


def fit_linear(
    rows: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> list[Column]:
    """The least-squares prediction of each target, all fitted in one pass."""
    products, pulls = _normal_equations(
        rows, features, F.lit(1.0), list(map(F.col, targets))
    )
    return [
        _linear_predictor(features, np.linalg.solve(products, pull)) for pull in pulls
    ]


def fit_logistic(rows: DataFrame, features: Sequence[str], label: str) -> Column:
    """The probability that a boolean column is true, by a few passes of Newton's method."""

    def probability(coefficients: np.ndarray) -> Column:
        return 1 / (1 + F.exp(-_linear_predictor(features, coefficients)))

    fitted = np.zeros(len(features) + 1)
    chance = F.col("chance")
    for _ in range(_MOST_PASSES):
        products, (pull,) = _normal_equations(
            rows.withColumn("chance", probability(fitted)),
            features,
            weight=chance * (1 - chance),
            residuals=[F.col(label).cast("double") - chance],
        )
        step = np.linalg.solve(products, pull - _RIDGE * fitted)
        fitted += step
        if np.abs(step).max() <= _SETTLED:
            return probability(fitted)
    raise ArithmeticError(
        f"the fit of {label} has not settled after {_MOST_PASSES} passes"
    )


def _normal_equations(
    rows: DataFrame,
    features: Sequence[str],
    weight: Column,
    residuals: Sequence[Column],
) -> tuple[np.ndarray, np.ndarray]:
    """The penalised ``X'WX`` and each residual's ``X'r``, where ``X`` begins with a constant."""
    terms = ["1D", *(f"double({name})" for name in features)]
    named = {f"residual_{index}": residual for index, residual in enumerate(residuals)}
    upper = np.triu_indices(len(terms))
    sums = [f"sum(weight * {terms[i]} * {terms[j]})" for i, j in zip(*upper)]
    sums += [f"sum({name} * {term})" for name in named for term in terms]
    found = rows.withColumns({"weight": weight, **named}).selectExpr(*sums).first()

    pairs, pulls = np.split(
        np.array([total or 0.0 for total in found]), [len(upper[0])]
    )
    products = np.zeros((len(terms), len(terms)))
    products[upper] = products.T[upper] = pairs
    return products + _RIDGE * np.eye(len(terms)), pulls.reshape(len(named), len(terms))


def _linear_predictor(features: Sequence[str], coefficients: np.ndarray) -> Column:
    terms = zip(coefficients.tolist(), ["1D", *features])
    return F.expr(
        " + ".join(f"{coefficient!r}D * {name}" for coefficient, name in terms)
    )
