"""Predict the direction and timing of the next price move as of each tick.

Features use only a tick's own price and strictly earlier ticks. Training labels use only ticks
before the train/test split, so no test data leaks into a model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.scores import clamp
from tickloom.functions.times import SECOND, timestamp_literal, shift_time
from tickloom.horizons import STANDARD, STANDARD_SLIDE, Horizons
from tickloom.operators.lookahead import (
    DIRECTIONS,
    LOOK_AHEAD,
    first_moves_lookup,
    window_seconds,
)
from tickloom.operators.lookups import apply_lookups
from tickloom.operators.regression import fit_linear, fit_logistic
from tickloom.operators.trailing import previous_tick_lookup, trailing_windows_lookup
from tickloom.plans.models.split import TRAIN_BEFORE
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import archived_ticks

# Time to the next move depends on both the current and the baseline tick rate.
PACE_HORIZONS = Horizons.parse(["30s", "5m"], STANDARD_SLIDE)

# Clamp z-scores to this magnitude so that bad ticks do not dominate a fit.
_SCORE_LIMIT = 4.0
# Minimum predicted probability of either outcome.
_PROBABILITY_EPSILON = 1e-3


def _direction_features(horizons: Horizons) -> dict[str, str]:
    """Return SQL for features that flip sign with price direction: z-scores and the last change."""
    features = {"last_change": "nvl(sign(price - previous_price), 0)"}
    for score_col in (f"z_{label}" for label in horizons.labels):
        features[score_col] = (
            f"greatest(least(nvl({score_col}, 0), {_SCORE_LIMIT}), -{_SCORE_LIMIT})"
        )
    return features


def _pace_features(horizons: Horizons, reach: int) -> dict[str, str]:
    """Return SQL for features that measure tick rate and price change frequency."""
    shortest_label = horizons.shortest.label
    features = {
        "pause": f"least(unix_micros(event_time) - unix_micros(previous_time), {reach}) / {reach}",
        "unchanged": "nvl(int(price = previous_price), 0)",
        "frozen": f"int(count_{shortest_label} > 1 AND z_{shortest_label} IS NULL)",
    }
    for horizon in horizons:
        spacing = (
            f"least({horizon.duration} / {reach} / (count_{horizon.label} + 1), 1)"
        )
        features[f"spacing_{horizon.label}"] = spacing
        features[f"root_spacing_{horizon.label}"] = f"sqrt({spacing})"
    return features


def _build_train_test_sets(
    ticks: DataFrame,
    features: dict[str, str],
    labels: dict[str, Column],
    train_before: str,
    horizons: Horizons,
    reach: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the training set (labels known by the split) and test set (ticks at or after it)."""
    enriched_ticks = apply_lookups(
        ticks,
        trailing_windows_lookup(horizons, ["count", "z"]),
        previous_tick_lookup(horizons.longest.duration),
        first_moves_lookup(reach),
    )
    columns = [
        *labels,
        *(f"float({expr}) AS {name}" for name, expr in features.items()),
    ]
    examples = materialize(
        enriched_ticks.withColumns(labels).selectExpr(
            "tick_id", "symbol", "event_time", *columns
        )
    )
    event_time = F.col("event_time")
    split_time = timestamp_literal(train_before)
    return examples.filter(
        event_time < shift_time(split_time, -reach)
    ), examples.filter(event_time >= split_time)


def classify_next_moves(
    ticks: DataFrame,
    train_before: str = TRAIN_BEFORE,
    horizons: Horizons = STANDARD,
    reach: int = LOOK_AHEAD,
) -> DataFrame:
    """Predict the upward-move probability for each test tick whose price moves within ``reach``."""
    went_higher = F.expr(
        "CASE WHEN higher_tick_id IS NULL THEN nvl2(lower_tick_id, false, NULL)"
        " WHEN lower_tick_id IS NULL THEN true"
        " ELSE array(higher_wait_us, higher_tick_id) < array(lower_wait_us, lower_tick_id) END"
    )
    features = _direction_features(horizons)
    labels = {"went_higher": went_higher}
    train_df, test_df = (
        examples.filter("went_higher IS NOT NULL")
        for examples in _build_train_test_sets(
            ticks, features, labels, train_before, horizons, reach
        )
    )
    probability = clamp(
        fit_logistic(train_df, list(features), "went_higher"),
        _PROBABILITY_EPSILON,
        1 - _PROBABILITY_EPSILON,
    )
    return test_df.select(
        "tick_id", "symbol", "went_higher", probability.alias("probability")
    )


def next_move_classifier(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Train a next-move direction classifier on z-scores and score the held-out ticks."""
    return classify_next_moves(archived_ticks(spark, data_dir), train_before)


def predict_waits(
    ticks: DataFrame,
    train_before: str = TRAIN_BEFORE,
    horizons: Horizons = PACE_HORIZONS,
    reach: int = LOOK_AHEAD,
) -> DataFrame:
    """Return actual and ridge-predicted wait times to a higher and a lower price per test tick."""
    features = _direction_features(horizons) | _pace_features(horizons, reach)
    labels = {
        f"{direction}_window": window_seconds(direction, reach)
        for direction in DIRECTIONS
    }
    train_df, test_df = _build_train_test_sets(
        ticks, features, labels, train_before, horizons, reach
    )
    estimates = fit_linear(train_df, list(features), list(labels))
    predictions = [
        clamp(estimate, 0.0, reach / SECOND).alias(f"predicted_{direction}")
        for direction, estimate in zip(DIRECTIONS, estimates)
    ]
    return test_df.select("tick_id", "symbol", *labels, *predictions)


def wait_time_model(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Train a model of the wait times to a higher and a lower price, and score held-out ticks."""
    return predict_waits(archived_ticks(spark, data_dir), train_before)
