"""Technical indicators on one-minute bars: MACD, RSI and average true range (ATR)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, floor_time
from tickloom.operators.arrays import column_to_numpy, nan_as_null
from tickloom.operators.resampling import last_price
from tickloom.operators.scan import State, StateMachine, scan_in_order
from tickloom.operators.smoothing import compute_ewma
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import archived_ticks

# Standard smoothing factors: 12, 26 and 9 periods for MACD, and Wilder's 14 for RSI and ATR.
_FAST = 2 / 13
_SLOW = 2 / 27
_SIGNAL = 2 / 10
_WILDER = 1 / 14

_INDICATOR_SCHEMA = (
    "symbol string, minute_start timestamp, close_price double, macd double, macd_signal double,"
    " rsi double, atr double"
)
_INITIAL_STATE = (np.nan,) * 7


def compute_indicators(ticks: DataFrame) -> DataFrame:
    """Compute indicators for each symbol and minute with ticks. Gaps do not reset the state.

    Ticks are aggregated into bars before the shuffle, so the row count per symbol is bounded by
    the time range, regardless of tick volume.
    """
    bars = ticks.groupBy(
        "symbol", floor_time("event_time", MINUTE).alias("minute_start")
    ).agg(
        last_price().alias("close_price"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    )
    state_machine = StateMachine(_step_indicators, (_INITIAL_STATE,), _INDICATOR_SCHEMA)
    return scan_in_order(
        materialize(bars), state_machine, keys=["symbol"], order=["minute_start"]
    )


def _step_indicators(bars: pa.Table, state: State) -> tuple[pa.Table, State]:
    """Return the indicators for a batch of bars and the updated state.

    The state holds the last close and six moving averages, each NaN until its first input.
    """
    last_close, fast_ema, slow_ema, signal, avg_gain, avg_loss, atr = state
    closes = column_to_numpy(bars, "close_price")
    fast_ema = compute_ewma(closes, _FAST, fast_ema)
    slow_ema = compute_ewma(closes, _SLOW, slow_ema)
    signal = compute_ewma(fast_ema - slow_ema, _SIGNAL, signal)

    prev_closes = np.append(last_close, closes[:-1])
    true_ranges = np.maximum(column_to_numpy(bars, "high"), prev_closes) - np.minimum(
        column_to_numpy(bars, "low"), prev_closes
    )
    avg_gain = compute_ewma((closes - prev_closes).clip(0), _WILDER, avg_gain)
    avg_loss = compute_ewma((prev_closes - closes).clip(0), _WILDER, avg_loss)
    atr = compute_ewma(true_ranges, _WILDER, atr)
    rsi = (
        100 * avg_gain / np.where(avg_gain + avg_loss > 0, avg_gain + avg_loss, np.nan)
    )
    indicators = (
        bars.select(["symbol", "minute_start", "close_price"])
        .append_column("macd", pa.array(fast_ema - slow_ema))
        .append_column("macd_signal", pa.array(signal))
        .append_column("rsi", nan_as_null(rsi))
        .append_column("atr", nan_as_null(atr))
    )
    state_series = closes, fast_ema, slow_ema, signal, avg_gain, avg_loss, atr
    return indicators, tuple(float(values[-1]) for values in state_series)


def momentum_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, MACD and ATR per symbol and minute from the archived ticks."""
    return compute_indicators(archived_ticks(spark, data_dir))
