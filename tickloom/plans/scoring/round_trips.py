"""Backtest a z-score mean-reversion strategy on the tick archive."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.scores import change_bp, round_score
from tickloom.horizons import STANDARD_SLIDE, Horizons
from tickloom.operators.arrays import column_to_numpy, trace_path, take_or_null
from tickloom.operators.scan import State, StateMachine, scan_in_order
from tickloom.operators.sliding import score_against_history
from tickloom.sources.tables import archived_ticks

_FLAT, _LONG, _SHORT = 0.0, 1.0, -1.0
_TRIP_SCHEMA = (
    "symbol string, position double, entry_tick_id bigint, entry_time timestamp,"
    " entry_price double, exit_tick_id bigint, exit_time timestamp, exit_price double"
)


def _simulate_trades(
    rows: pa.Table, state: State, threshold: float
) -> tuple[pa.Table, State]:
    """Return the round trips and final position for one range partition of ticks.

    The entry or exit columns are null where that leg falls outside the partition.
    """
    # Carry over an open position by prepending a synthetic score that would have opened it.
    scores = np.append(-state[0] * threshold, column_to_numpy(rows, "score"))
    signals = np.flatnonzero(np.abs(scores) >= threshold)

    def find_next_exits(exit_mask: np.ndarray) -> np.ndarray:
        exit_indices = np.append(np.flatnonzero(exit_mask), len(scores))
        return exit_indices[exit_indices.searchsorted(signals, "right")]

    is_long = scores[signals] < 0
    exits = np.where(
        is_long, find_next_exits(scores >= 0), find_next_exits(scores <= 0)
    )
    executed = trace_path(signals.searchsorted(exits, "right"))
    positions = np.where(is_long[executed], _LONG, _SHORT)
    is_open = exits[executed] == len(scores)

    trips = {
        "symbol": pa.repeat(rows["symbol"][0], len(executed)),
        "position": positions,
    }
    for leg, indices in (
        ("entry", signals[executed]),
        ("exit", np.where(is_open, 0, exits[executed])),
    ):
        trips[f"{leg}_tick_id"] = take_or_null(rows, "tick_id", indices - 1)
        trips[f"{leg}_time"] = take_or_null(rows, "event_time", indices - 1)
        trips[f"{leg}_price"] = take_or_null(rows, "price", indices - 1)
    return pa.table(trips), (float(positions[-1]) if is_open.any() else _FLAT,)


def round_trips(
    ticks: DataFrame, horizon: str = "5m", threshold: float = 2.0
) -> DataFrame:
    """Return one row per round trip, going long at ``z <= -threshold``, short at ``z >= threshold``.

    A position closes when the score next reaches or crosses zero. The exit tick cannot open another.
    """
    horizons = Horizons.parse([horizon], STANDARD_SLIDE)
    scored = (
        score_against_history(ticks, ticks, horizons)
        .filter(f"std_{horizon} > 0")
        .select(
            "symbol",
            "tick_id",
            "event_time",
            "price",
            round_score(f"z_{horizon}").alias("score"),
        )
    )
    state_machine = StateMachine(
        lambda rows, state: _simulate_trades(rows, state, threshold),
        ((_FLAT,), (_LONG,), (_SHORT,)),
        _TRIP_SCHEMA,
    )
    trip_segments = scan_in_order(
        scored,
        state_machine,
        keys=["symbol"],
        order=["event_time", "tick_id"],
        sized_like=ticks,
    )
    return _merge_partial_trips(trip_segments).select(
        "entry_tick_id",
        "symbol",
        F.when(F.col("position") == _LONG, "long").otherwise("short").alias("side"),
        "entry_time",
        "entry_price",
        "exit_tick_id",
        "exit_time",
        "exit_price",
        (F.col("position") * change_bp("entry_price", "exit_price")).alias("return_bp"),
    )


def _merge_partial_trips(trip_segments: DataFrame) -> DataFrame:
    """Merge trips across partitions by pairing each unmatched entry with the next unmatched exit.

    Each complete trip gets its own window partition, so a symbol's shared window partition holds
    at most two rows per range.
    """
    complete_trip_id = F.expr("IF(exit_tick_id IS NOT NULL, entry_tick_id, NULL)")
    trip_window = Window.partitionBy(complete_trip_id, "symbol").orderBy(
        F.coalesce("entry_time", "exit_time"),
        F.coalesce("entry_tick_id", "exit_tick_id"),
    )
    exit_columns = {
        name: F.coalesce(name, F.lead(name).over(trip_window))
        for name in ("exit_tick_id", "exit_time", "exit_price")
    }
    with_entry_or_exit = trip_segments.filter(
        "entry_tick_id IS NOT NULL OR exit_tick_id IS NOT NULL"
    )
    return with_entry_or_exit.withColumns(exit_columns).filter(
        "entry_tick_id IS NOT NULL"
    )


def zscore_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each z-score entry signal with the tick at which the price reverts to its mean."""
    return round_trips(archived_ticks(spark, data_dir))
