"""Approximate moving price quantiles with bounded rank error."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MINUTE, floor_time
from tickloom.operators.arrays import apply_sorted, column_to_numpy
from tickloom.operators.groups import explode_to_time_blocks
from tickloom.sources.tables import archived_ticks

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_BANDS_SCHEMA = "symbol string, window_end timestamp, tick_count bigint, p05 double, p50 double, p95 double"
_HORIZONS_PER_BLOCK = 48


def price_bands(
    ticks: DataFrame,
    horizon: int = HOUR,
    slide: int = 5 * MINUTE,
    sketch_size: int = 64,
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per symbol and window end.

    Each slot is sketched once as ``sketch_size`` evenly spaced quantiles, and each window merges
    its slots' sketches weighted by tick count. The cost per window is therefore independent of its
    tick count, and the rank error is at most ``1 / (2 * sketch_size) + 1 / accuracy``.
    """
    block_duration = _HORIZONS_PER_BLOCK * horizon

    def compute_bands(slots: pa.Table) -> pa.Table:
        times = column_to_numpy(slots, "slot_start")
        counts = column_to_numpy(slots, "ticks")
        sketches = pc.list_flatten(slots["sketch"]).to_numpy().reshape(-1, sketch_size)
        window_ends = np.unique(times[:, None] + np.arange(slide, horizon + 1, slide))
        window_ends = window_ends[
            (window_ends - 1) // block_duration == slots["block"][0].as_py()
        ]
        windows = list(
            map(
                slice,
                times.searchsorted(window_ends - horizon),
                times.searchsorted(window_ends),
            )
        )
        estimates = [
            _weighted_quantiles(sketches[window], counts[window]) for window in windows
        ]
        return pa.table(
            {
                "symbol": pa.repeat(slots["symbol"][0], len(window_ends)),
                "window_end": pa.array(window_ends, pa.timestamp("us", "UTC")),
                "tick_count": [counts[window].sum() for window in windows],
                **dict(zip(_QUANTILES, np.transpose(estimates))),
            }
        )

    levels = [(i + 0.5) / sketch_size for i in range(sketch_size)]
    slots = ticks.groupBy(
        floor_time("event_time", slide).alias("slot_start"), "symbol"
    ).agg(
        F.count("*").alias("ticks"),
        F.percentile_approx("price", levels, accuracy).alias("sketch"),
    )
    exploded_slots = explode_to_time_blocks(
        slots, "slot_start", block=block_duration, before=horizon - 1
    )
    return apply_sorted(
        exploded_slots,
        ["symbol", "block"],
        ["slot_start"],
        compute_bands,
        _BANDS_SCHEMA,
    )


def _weighted_quantiles(sketches: np.ndarray, counts: np.ndarray) -> np.ndarray:
    order = sketches.argsort(axis=None, kind="stable")
    ranks = counts[order // sketches.shape[1]].cumsum()
    target_ranks = [quantile * ranks[-1] for quantile in _QUANTILES.values()]
    return sketches.ravel()[order[ranks.searchsorted(target_ranks)]]


def approx_moving_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-hour price bands every five minutes, a robust alternative to mean and stddev."""
    return price_bands(archived_ticks(spark, data_dir))
