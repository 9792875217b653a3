"""Forecast volatility from several trailing horizons, based on the HAR model (Corsi, 2009)."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal, shift_time
from tickloom.horizons import Horizon, Horizons
from tickloom.operators.covariance import (
    centred_weighted_sum,
    fit_covariance,
    is_invertible,
)
from tickloom.operators.sliding import moving_statistics
from tickloom.plans.models.split import TRAIN_BEFORE
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import archived_ticks

FORECAST_HORIZONS = Horizons.parse(["1m", "5m", "1h"], slide="1m")


def _build_examples(ticks: DataFrame, horizons: Horizons, target: Horizon) -> DataFrame:
    """Pair ``log_vol_<label>`` features with the future ``actual_log_vol`` by symbol and window."""
    log_vols = [
        f"ln(nullif(std_{h}, 0) / avg_{h}) AS log_vol_{h}" for h in horizons.labels
    ]
    windows = moving_statistics(ticks, horizons, ["avg", "std"], linger=target.duration)
    features_df = materialize(windows.selectExpr("symbol", "window_end", *log_vols))
    targets_df = features_df.select(
        "symbol",
        shift_time("window_end", -target.duration).alias("window_end"),
        F.col(f"log_vol_{target.label}").alias("actual_log_vol"),
    )
    return features_df.dropna().join(targets_df.dropna(), ["symbol", "window_end"])


def forecast_volatility(
    ticks: DataFrame,
    train_before: str = TRAIN_BEFORE,
    horizons: Horizons = FORECAST_HORIZONS,
    target_label: str = "5m",
) -> DataFrame:
    """Fit one OLS model before the split; return actual and predicted log volatility after it."""
    target = horizons.members[horizons.labels.index(target_label)]
    features = [f"log_vol_{label}" for label in horizons.labels]
    examples = _build_examples(ticks, horizons, target)
    split_time = timestamp_literal(train_before)
    train_df = examples.filter(shift_time("window_end", target.duration) <= split_time)

    moments = fit_covariance(train_df, [*features, "actual_log_vol"])
    if moments is None or not is_invertible(moments.matrix[:-1, :-1]):
        prediction = F.lit(None).cast("double")
    else:
        slopes = np.linalg.solve(moments.matrix[:-1, :-1], moments.matrix[:-1, -1])
        prediction = centred_weighted_sum(features, moments.means, slopes) + float(
            moments.means[-1]
        )
    return examples.filter(F.col("window_end") >= split_time).select(
        "symbol", "window_end", "actual_log_vol", prediction.alias("predicted_log_vol")
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Forecast the next five minutes' volatility from the last minute, five minutes and hour."""
    return forecast_volatility(archived_ticks(spark, data_dir), train_before)
