"""Per-tick lookups for trailing-window statistics and the previous price."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.moments import moment_aggregates
from tickloom.functions.times import floor_time
from tickloom.horizons import Horizons
from tickloom.operators.arrays import column_to_numpy, nan_as_null, take_or_null
from tickloom.operators.lookups import LookupResult, Lookup
from tickloom.operators.resampling import last_per_instant, last_per_stretch
from tickloom.operators.summaries import (
    Summaries,
    to_horizon_columns,
    horizon_columns_schema,
    merge_equal_keys,
    merge_ranges,
    window_ranges,
)


def trailing_windows_lookup(
    horizons: Horizons, statistics: Sequence[str] = ("z",), *, on_grid: bool = False
) -> Lookup:
    """Build a lookup for ``<statistic>_<label>`` over ``[end - horizon, end)``.

    Supports ``count``, ``avg``, ``std`` and ``z``. The window ends at the tick's event time, floored
    to the slide interval if ``on_grid`` is set. ``z`` is the tick's z-score, and is null unless the
    window contains at least two distinct prices.
    """
    step = horizons.slide if on_grid else 1

    def aggregate_by_step(ticks: DataFrame) -> DataFrame:
        start = floor_time("event_time", step).alias("event_time")
        summaries = ticks.groupBy("symbol", start).agg(*moment_aggregates("price"))
        return summaries.withColumnRenamed("mean", "price").withColumn(
            "tick_id", F.lit(0)
        )

    def floor_to_step(ticks: pa.Table) -> np.ndarray:
        return (
            column_to_numpy(ticks, "clock")
            - column_to_numpy(ticks, "event_time") % step
        )

    def compute_statistics(queries: pa.Table, history: pa.Table) -> LookupResult:
        starts, step_summaries = merge_equal_keys(
            floor_to_step(history), _as_summaries(history)
        )
        ends, window_idx = np.unique(floor_to_step(queries), return_inverse=True)
        windows = merge_ranges(step_summaries, *window_ranges(starts, ends, horizons))

        def get_moment(name: str) -> np.ndarray:
            return windows.statistic(name).take(window_idx, axis=1)

        # Avoid recursion: the reference cycle would keep these arrays alive until garbage collection.
        def get_statistic(name: str) -> np.ndarray:
            if name != "z":
                return get_moment(name)
            residual = column_to_numpy(queries, "price") - get_moment("avg")
            stddev = get_moment("std")
            return residual / np.where(stddev > 0, stddev, np.nan)

        return {
            name: nan_as_null(values)
            for statistic in statistics
            for name, values in to_horizon_columns(
                statistic, get_statistic(statistic), horizons.labels
            ).items()
        }

    return Lookup(
        compute_statistics,
        horizon_columns_schema(statistics, horizons.labels),
        aggregate_by_step,
        before=horizons.longest.duration + step - 1,
        outline=_summarise_segments,
        period=(
            step if on_grid else math.gcd(*(horizon.duration for horizon in horizons))
        ),
    )


def _summarise_segments(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    start = F.min("event_time").alias("event_time")
    summaries = ticks.groupBy(*keys).agg(start, *moment_aggregates("price"))
    return summaries.withColumnRenamed("mean", "price").withColumn("tick_id", F.lit(0))


def _as_summaries(rows: pa.Table) -> Summaries:
    """Convert rows to summaries. Raw ticks count as one price; pre-aggregated rows keep their moments."""
    price = column_to_numpy(rows, "price")
    if "m2" not in rows.column_names:
        return Summaries(np.ones(len(price), np.int64), price, np.zeros(len(price)))
    return Summaries(
        rows["n"].fill_null(1).to_numpy(), price, rows["m2"].fill_null(0).to_numpy()
    )


def previous_tick_lookup(reach: int) -> Lookup:
    """Build an as-of lookup for the last tick in ``[t - reach, t)``.

    It adds ``previous_price`` and ``previous_time``, which are null if there is no such tick.
    """

    def find_previous_ticks(queries: pa.Table, history: pa.Table) -> LookupResult:
        history_times = column_to_numpy(history, "clock")
        query_times = column_to_numpy(queries, "clock")
        previous_idx = history_times.searchsorted(query_times) - 1
        previous_idx[history_times[previous_idx] < query_times - reach] = -1
        return {
            "previous_price": take_or_null(history, "price", previous_idx),
            "previous_time": take_or_null(history, "event_time", previous_idx),
        }

    schema = "previous_price double, previous_time timestamp"
    return Lookup(
        find_previous_ticks,
        schema,
        last_per_instant,
        before=reach,
        outline=last_per_stretch,
    )
