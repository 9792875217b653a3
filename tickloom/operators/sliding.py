"""Sliding-window statistics for several horizons at once.

Grouping by ``window(...)`` duplicates every tick into each window that contains it (669 copies for
the standard horizons), and a range frame re-aggregates its rows for every window end. This module
pre-aggregates ticks per slot before any shuffle and computes all windows from those summaries.

The work is partitioned by symbol and time block, and each block receives a copy of the earlier
slots in its lookback range. No group exceeds a few thousand rows, regardless of symbol skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.moments import moment_aggregates
from tickloom.functions.scores import zscore
from tickloom.functions.times import floor_time
from tickloom.horizons import STANDARD, Horizons
from tickloom.operators.arrays import (
    BUNDLE_ROWS,
    apply_on_shared_timeline,
    column_to_numpy,
    nan_as_null,
)
from tickloom.operators.groups import explode_to_time_blocks
from tickloom.operators.summaries import (
    MOMENTS,
    Summaries,
    to_horizon_columns,
    horizon_columns_schema,
    merge_ranges,
    range_maxima,
    window_ranges,
)

# Block length as a multiple of the longest horizon. About one slot in ten is shuffled twice.
_HORIZONS_PER_BLOCK = 10
# Minima are computed as min(x) = -max(-x).
_EXTREMUM_SIGNS = {"min": -1.0, "max": 1.0}


def moving_statistics(
    ticks: DataFrame,
    horizons: Horizons = STANDARD,
    statistics: Sequence[str] = MOMENTS,
    *,
    linger: int | None = None,
) -> DataFrame:
    """Aggregate valid ticks into ``<statistic>_<label>`` columns per ``symbol`` and ``window_end``.

    Supports ``count``, ``avg``, ``std``, ``min`` and ``max``. A row is emitted for each window end
    with a tick in the preceding ``linger`` interval. This defaults to the shortest horizon, which
    aligns the horizons: a row exists if and only if all its windows are non-empty.
    """
    slot_start = floor_time("event_time", horizons.slide).alias("slot_start")
    extrema = [
        F.expr(f"{name}(price) AS {name}")
        for name in statistics
        if name in _EXTREMUM_SIGNS
    ]
    slots = ticks.groupBy("symbol", slot_start).agg(
        *moment_aggregates("price"), *extrema
    )
    return slide_windows(slots, horizons, statistics, linger=linger)


def slide_windows(
    slots: DataFrame,
    horizons: Horizons,
    statistics: Sequence[str],
    *,
    linger: int | None = None,
) -> DataFrame:
    """Compute :func:`moving_statistics` from summaries per ``symbol`` and ``slot_start``."""
    linger = linger or horizons.shortest.duration
    lookback = max(horizons.longest.duration, linger)
    block_size = lookback * _HORIZONS_PER_BLOCK

    def compute_windows(groups: pa.Table) -> Iterator[pa.Table]:
        clock, times, blocks = (
            column_to_numpy(groups, name) for name in ("clock", "slot_start", "block")
        )
        for slot_idx, offsets in _iter_window_ends(clock, horizons.slide, linger):
            in_own_block = (times[slot_idx] + offsets - 1) // block_size == blocks[
                slot_idx
            ]
            slot_idx = slot_idx[in_own_block]
            offsets = offsets[in_own_block]
            columns = _statistics(
                groups, clock[slot_idx] + offsets, horizons, statistics
            )
            window_end = pa.array(times[slot_idx] + offsets, pa.timestamp("us", "UTC"))
            yield pa.table(
                {
                    "symbol": groups["symbol"].take(slot_idx),
                    "end": window_end,
                    **columns,
                }
            )

    exploded_slots = explode_to_time_blocks(
        slots, "slot_start", block=block_size, before=lookback - 1
    )
    return apply_on_shared_timeline(
        exploded_slots.drop("at_home"),
        compute_windows,
        f"symbol string, window_end timestamp, {horizon_columns_schema(statistics, horizons.labels)}",
        keys=["symbol", "block"],
        order=["slot_start"],
        reach=lookback,
    )


def _iter_window_ends(
    clock: np.ndarray, slide: int, linger: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of window ends within ``linger`` of a slot, as (latest slot index, time offset)."""
    counts = np.diff(clock, append=clock[-1] + linger).clip(max=linger) // slide
    cum_counts = np.append(0, counts.cumsum())
    for batch_start in range(0, cum_counts[-1], BUNDLE_ROWS):
        window_idx = np.arange(
            batch_start, min(batch_start + BUNDLE_ROWS, cum_counts[-1])
        )
        slot_idx = cum_counts.searchsorted(window_idx, "right") - 1
        yield slot_idx, (window_idx - cum_counts[slot_idx] + 1) * slide


def _statistics(
    slots: pa.Table, ends: np.ndarray, horizons: Horizons, statistics: Sequence[str]
) -> dict[str, pa.Array]:
    ranges = window_ranges(column_to_numpy(slots, "clock"), ends, horizons)
    moments = merge_ranges(
        Summaries(*(column_to_numpy(slots, name) for name in Summaries._fields)),
        *ranges,
    )
    columns = {}
    for name in statistics:
        if sign := _EXTREMUM_SIGNS.get(name):
            values = sign * range_maxima(sign * column_to_numpy(slots, name), *ranges)
        else:
            values = moments.statistic(name)
        columns |= to_horizon_columns(name, values, horizons.labels)
    return {name: nan_as_null(values) for name, values in columns.items()}


def unpivot_horizons(horizons: Horizons, **columns: str) -> Column:
    """Return a generator column with one row per horizon: ``window_label`` and the named columns.

    Each keyword maps an output column to an input column prefix, so ``avg_price="avg"`` unpivots
    ``avg_30s``, ``avg_1m`` and so on into ``avg_price``.
    """
    structs = []
    for label in horizons.labels:
        fields = "".join(
            f", {prefix}_{label} AS {name}" for name, prefix in columns.items()
        )
        structs.append(f"struct('{label}' AS window_label{fields})")
    return F.expr(f"inline(array({', '.join(structs)}))")


def horizon_scores(labels: Sequence[str]) -> list[Column]:
    """Build the ``z_<label>`` columns from ``price``, ``avg_<label>`` and ``std_<label>``."""
    return [
        zscore("price", f"avg_{label}", f"std_{label}").alias(f"z_{label}")
        for label in labels
    ]


def score_against_history(
    ticks: DataFrame, history: DataFrame, horizons: Horizons
) -> DataFrame:
    """Add ``avg_``, ``std_`` and ``z_<label>`` to each tick from the most recently closed windows.

    Windows are computed over the valid ticks in ``history``. Ticks whose shortest window is empty
    are dropped. This is a plain equi-join, so adaptive query execution can split skewed slots.
    """
    statistics = moving_statistics(history, horizons, ["avg", "std"])
    keyed_ticks = ticks.withColumn(
        "window_end", floor_time("event_time", horizons.slide)
    )
    joined = keyed_ticks.join(statistics, ["window_end", "symbol"])
    return joined.select("*", *horizon_scores(horizons.labels))
