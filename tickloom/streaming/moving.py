"""Moving-statistics stage: aggregate ticks into one statistics message per symbol and window end.

One windowed aggregation per horizon would keep 669 open windows per symbol and update each on every
tick. This stage instead keeps one summary per slot in a single stateful operator, and computes all
horizons when the watermark reaches a window end. A late tick is still merged into its slot, so it
misses only windows that have already closed. Any tick that misses a window is reported as late.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import floor_time
from tickloom.horizons import STANDARD, TICK_LATENESS, Horizons
from tickloom.operators.groups import explode_to_time_blocks
from tickloom.operators.summaries import (
    MOMENTS,
    Summaries,
    to_horizon_columns,
    horizon_columns_schema,
    merge_equal_keys,
    merge_ranges,
    window_ranges,
)
from tickloom.sources.messages import (
    decode_moving,
    decode_ticks,
    encode_moving_message,
    explode_windows,
)
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.tables import filter_valid_ticks
from tickloom.sources.topics import FolderTopic, Topic, get_captured_topic
from tickloom.streaming.runtime import Run
from tickloom.streaming.state import SeriesResult, SeriesBatch, buffer_until_due

# Time block length, as a multiple of the longest horizon. State is keyed by symbol and block so
# that a long backlog is spread across tasks.
_HORIZONS_PER_BLOCK = 24


def aggregate_closed_windows(
    ticks_df: DataFrame,
    run: Run,
    horizons: Horizons = STANDARD,
    lateness: int = TICK_LATENESS,
) -> DataFrame:
    """Aggregate a tick stream into one row per ``symbol`` and closed ``window_end``.

    Each horizon adds ``count_<label>``, ``avg_<label>`` and ``std_<label>`` columns. A window
    closes once any tick is ``lateness`` past its end. A row is emitted only if the shortest window
    contains a tick.
    """
    lookback = horizons.longest.duration
    block = lookback * _HORIZONS_PER_BLOCK
    slot_start = floor_time("event_time", horizons.slide).alias("slot_start")
    valid_df = filter_valid_ticks(ticks_df).select(
        "symbol", "event_time", slot_start, "price"
    )
    watermarked_df = run.watermarked(valid_df, "event_time", lateness)
    windows_df = buffer_until_due(
        explode_to_time_blocks(
            watermarked_df, "slot_start", block=block, before=lookback - 1
        ).drop("at_home"),
        series=["symbol"],
        lanes=run.lanes(ticks_df.sparkSession),
        split_by=["block"],
        combine=_aggregate_slots,
        fields={"slot_start": np.int64, "n": np.int64, "mean": float, "m2": float},
        release=partial(_close_windows, horizons, block),
        output=f"window_end bigint, {horizon_columns_schema(MOMENTS, horizons.labels)}",
    )
    return windows_df.withColumn("window_end", F.timestamp_micros("window_end"))


def _aggregate_slots(ticks: pa.Table) -> pa.Table:
    keys = ["symbol", "block", "slot_start"]
    price_aggs = [
        ("price", name) for name in ("count", "mean", "variance", "min", "max")
    ]
    slots = ticks.group_by(keys, use_threads=False).aggregate(
        [*price_aggs, ("event_time", "max")]
    )
    is_constant = pc.equal(slots["price_min"], slots["price_max"])
    sum_squared_deviations = pc.multiply(slots["price_variance"], slots["price_count"])
    return pa.table(
        {
            **{key: slots[key] for key in keys},
            "n": slots["price_count"],
            "mean": pc.if_else(is_constant, slots["price_min"], slots["price_mean"]),
            "m2": pc.if_else(is_constant, 0.0, sum_squared_deviations),
            "event_time": slots["event_time_max"],
        }
    )


def _close_windows(horizons: Horizons, block: int, turn: SeriesBatch) -> SeriesResult:
    """Emit a block's newly closed windows and retain the slots that its open windows still need.

    ``turn.memory`` holds the time up to which windows were closed by the previous invocation.
    """
    _, block_index = turn.key
    block_start = block_index * block
    block_end = (block_index + 1) * block
    lookback = horizons.longest.duration
    closed_until = max(turn.watermark, block_start)
    (prev_closed_until,) = turn.memory or [closed_until]

    def get_nonempty_window_ends(
        slots: np.ndarray, after: int, until: int
    ) -> np.ndarray:
        offsets = np.arange(1, horizons.shortest.slots + 1) * horizons.slide
        window_ends = np.unique(slots["slot_start"][:, None] + offsets)
        return window_ends[
            (window_ends > after) & (window_ends <= min(until, block_end))
        ]

    # The watermark comes from earlier micro-batches, so windows it closes exclude the new rows.
    closed_ends = get_nonempty_window_ends(turn.held, prev_closed_until, closed_until)
    output = _statistics(turn.held, closed_ends, horizons) if len(closed_ends) else {}

    # Late ticks replicated from the previous block are counted in that block only.
    first_ends = turn.arrived["slot_start"] + horizons.slide
    late_count = int(
        turn.arrived["n"][
            (first_ends > block_start) & (first_ends <= closed_until)
        ].sum()
    )

    slots = _merge_slot_summaries(np.concatenate([turn.held, turn.arrived]))
    expiry_times = np.minimum(slots["slot_start"] + lookback, block_end)
    retained_slots = slots[expiry_times > closed_until]
    if not len(retained_slots):
        return SeriesResult(output, retained_slots, wake_at=None, late=late_count)
    next_end = get_nonempty_window_ends(retained_slots, closed_until, block_end).min(
        initial=expiry_times[-1]
    )
    return SeriesResult(
        output,
        retained_slots,
        int(next_end),
        memory=[int(closed_until)],
        late=late_count,
    )


def _to_summaries(slots: np.ndarray) -> Summaries:
    return Summaries(*(slots[name] for name in Summaries._fields))


def _merge_slot_summaries(slots: np.ndarray) -> np.ndarray:
    slots = slots[slots["slot_start"].argsort(kind="stable")]
    slot_starts, summaries = merge_equal_keys(slots["slot_start"], _to_summaries(slots))
    merged = np.empty(len(slot_starts), slots.dtype)
    merged["slot_start"], merged["n"], merged["mean"], merged["m2"] = (
        slot_starts,
        *summaries,
    )
    return merged


def _statistics(
    slots: np.ndarray, window_ends: np.ndarray, horizons: Horizons
) -> dict[str, np.ndarray]:
    windows = merge_ranges(
        _to_summaries(slots), *window_ranges(slots["slot_start"], window_ends, horizons)
    )
    columns = {"window_end": window_ends}
    for name in MOMENTS:
        columns |= to_horizon_columns(name, windows.statistic(name), horizons.labels)
    return columns


def start_moving_stats(
    spark: SparkSession,
    ticks: Topic,
    statistics: Topic,
    run: Run,
    horizons: Horizons = STANDARD,
    lateness: int = TICK_LATENESS,
) -> StreamingQuery:
    """Publish each symbol's mean and standard deviation for all horizons at every window end."""
    windows_df = aggregate_closed_windows(
        decode_ticks(run.read(spark, ticks)), run, horizons, lateness
    )
    return run.publish(
        windows_df.select(*encode_moving_message(horizons.labels)), statistics
    )


def moving_stats_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the captured ticks into statistics messages and return one row per window."""
    folder = resolve_output_folder(spark, output)
    statistics = FolderTopic(f"{folder}/moving")
    ticks = get_captured_topic(data_dir, "tick_messages")
    start_moving_stats(spark, ticks, statistics, Run.backlog(folder))
    return explode_windows(decode_moving(statistics.read(spark)))
