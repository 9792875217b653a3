"""Time-series analysis of stored scores: CUSUM drift detection and mean-reversion half-life."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.scores import SCORE_DECIMALS
from tickloom.functions.times import DAY, SECOND
from tickloom.horizons import STANDARD
from tickloom.operators.arrays import column_to_numpy, trace_path
from tickloom.operators.groups import explode_to_time_blocks
from tickloom.operators.lookahead import next_above
from tickloom.operators.scan import State, StateMachine, scan_in_order
from tickloom.sources.documents import get_latest_scores
from tickloom.sources.tables import drop_null_keys, read_table

_SEGMENT_SCHEMA = (
    "symbol string, event_time timestamp, direction string, cusum double, score_count bigint,"
    " at_edge boolean"
)


def detect_level_shifts(
    documents: DataFrame, label: str = "5m", allowance: float = 0.5, limit: float = 5.0
) -> DataFrame:
    """Return two-sided CUSUM (Page, 1954) alarms over each symbol's scores for one label.

    Each sum accumulates the excess over ``allowance`` in its direction. An alarm resets both.
    """
    collection = drop_null_keys(documents).filter(F.col("window_label") == label)
    segments = scan_in_order(
        get_latest_scores(collection).drop("window_label"),
        StateMachine(
            partial(_scan_cusum_segments, allowance, limit),
            ((0.0, 0.0),),
            _SEGMENT_SCHEMA,
        ),
        keys=["symbol"],
        order=["event_time"],
        sized_like=collection,
    )
    return _carry_over_counts(segments).filter("direction IS NOT NULL").drop("at_edge")


def _scan_cusum_segments(
    allowance: float, limit: float, rows: pa.Table, state: State
) -> tuple[pa.Table, State]:
    """Split a range partition into segments ending in an alarm; any remainder has null direction.

    Each CUSUM equals a random walk minus its running minimum since the last alarm. So from any
    start, the next alarm is the first point exceeding an intervening one by more than ``limit``.
    """
    scores = column_to_numpy(rows, "zscore_price")
    steps = np.stack([scores, -scores]) - allowance
    # Clip to preserve floating-point precision; all steps beyond the limit have the same effect.
    walks = np.pad(steps.clip(-limit - 1, limit + 1).cumsum(axis=1), ((0, 0), (1, 0)))
    baselines = np.column_stack([np.negative(state), walks[:, 1:-1]])
    alarm_threshold = limit + 0.5 * 10.0**-SCORE_DECIMALS
    crossings = np.minimum(*map(next_above, walks[:, 1:], baselines + alarm_threshold))
    alarms = np.minimum.accumulate(crossings[::-1])[::-1]

    starts = trace_path(alarms + 1)
    ends = np.minimum(alarms[starts], len(scores) - 1)
    is_remainder = alarms[starts] == len(scores)
    cusums = (
        walks[:, ends] - np.minimum.reduceat(baselines, starts, axis=1) + steps[:, ends]
    ).clip(0)
    directions = np.where(cusums[0] > cusums[1], "up", "down")
    segments = (
        rows.select(["symbol", "event_time"])
        .take(ends)
        .append_column("direction", pa.array(directions, mask=is_remainder))
        .append_column("cusum", pa.array(cusums.max(axis=0)))
        .append_column("score_count", pa.array(ends - starts + 1))
        .append_column("at_edge", pa.array((starts == 0) | is_remainder))
    )
    return segments, tuple(cusums[:, -1].tolist()) if is_remainder[-1] else (0.0, 0.0)


def _carry_over_counts(segments: DataFrame) -> DataFrame:
    """Add the score counts of preceding remainders to the first alarm of each range partition.

    A count in the scan state would keep it from converging, so a symbol without alarms would need
    one pass per range. Interior alarms get their own window partitions, so a symbol's shared
    window partition holds at most two rows per range.
    """
    interior_alarm_time = F.when(~F.col("at_edge"), F.col("event_time"))
    segment_window = Window.partitionBy(interior_alarm_time, "symbol").orderBy(
        "event_time"
    )
    with_totals = segments.withColumn(
        "total", F.sum("score_count").over(segment_window)
    )
    total_at_alarm = F.when(F.isnotnull("direction"), F.col("total"))
    previous_total = F.max(total_at_alarm).over(
        segment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    count = F.col("total") - F.coalesce(previous_total, F.lit(0))
    return with_totals.withColumn("score_count", count).drop("total")


def cusum_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained drifts in the 5-minute scores that no single score reveals."""
    return detect_level_shifts(read_table(spark, data_dir, "zscore_documents"))


def estimate_half_lives(
    scores: DataFrame, step: int = STANDARD.slide, min_pairs: int = 10
) -> DataFrame:
    """Estimate the half-life per symbol and label from a least-squares AR(1) fit at lag ``step``."""
    series_keys = ["symbol", "window_label"]
    lag_window = (
        Window.partitionBy(*series_keys, "block")
        .orderBy(F.unix_micros("event_time"))
        .rangeBetween(-step, -step)
    )
    slope = F.col("slope")
    half_life = F.when(
        (slope > 0) & (slope < 1), step / SECOND * math.log(0.5) / F.log(slope)
    )
    return (
        explode_to_time_blocks(scores, "event_time", block=DAY, before=step)
        .withColumn("earlier", F.max("zscore_price").over(lag_window))
        .filter("at_home AND earlier IS NOT NULL")
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("pair_count"),
            F.regr_slope("zscore_price", "earlier").alias("slope"),
            F.regr_intercept("zscore_price", "earlier").alias("intercept"),
            F.expr("min(earlier) < max(earlier) AS varies"),
        )
        .filter(F.col("varies") & (F.col("pair_count") >= min_pairs))
        .select(
            *series_keys,
            "pair_count",
            "slope",
            "intercept",
            half_life.alias("half_life_s")
        )
    )


def mean_reversion_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model per symbol and horizon to estimate how fast scores revert to the mean."""
    return estimate_half_lives(
        get_latest_scores(read_table(spark, data_dir, "zscore_documents"))
    )
