"""Forward lookups for each tick: the next higher price, next lower price or a later price."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND, micros_between, order_key, period_index
from tickloom.operators.arrays import column_to_numpy, take_or_null
from tickloom.operators.groups import task_count
from tickloom.operators.lookups import LookupResult, Lookup
from tickloom.operators.resampling import last_per_instant, last_per_stretch

LOOK_AHEAD = 20 * SECOND
# Negating prices turns the search for a lower price into a search for a higher one.
DIRECTIONS = {"higher": 1.0, "lower": -1.0}


def find_first_above(
    values: np.ndarray, limits: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """For each limit, return the first index in ``[start, stop)`` with a greater value, or -1.

    Uses vectorized binary lifting over a sparse table of range maxima (spans of 1, 2, 4, ...).
    """
    num_levels = int((stops - starts).max(initial=0)).bit_length()
    maxima = [np.append(values, np.inf)]
    for level in range(1, num_levels):
        half_span = 1 << (level - 1)
        level_maxima = maxima[-1].copy()
        np.maximum(
            maxima[-1][:-half_span],
            maxima[-1][half_span:],
            out=level_maxima[:-half_span],
        )
        maxima.append(level_maxima)
    indices = starts.copy()
    for level in reversed(range(num_levels)):
        indices += (maxima[level][indices] <= limits) * (1 << level)
    return np.where(indices < stops, indices, -1)


def next_above(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each i, return the first j >= i with ``values[j] > limits[i]``, or ``len(values)``."""
    size = len(values)
    indices = find_first_above(values, limits, np.arange(size), np.full(size, size))
    return np.where(indices < 0, size, indices)


def lookahead_ranges(
    asking: pa.Table, answering: pa.Table, reach: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index range of ``answering`` rows in ``(t, t + reach]`` for each ``asking`` tick.

    If ``reach`` is None, the range extends to the end of the tick's group.
    """
    candidate_times = column_to_numpy(answering, "clock")
    query_times = column_to_numpy(asking, "clock")
    if reach is None:
        stops = column_to_numpy(answering, "group").searchsorted(
            column_to_numpy(asking, "group"), "right"
        )
    else:
        stops = candidate_times.searchsorted(query_times + reach, "right")
    return candidate_times.searchsorted(query_times, "right"), stops


def find_moves(
    asking: pa.Table, answering: pa.Table, reach: int | None
) -> LookupResult:
    """Compute the output columns of :func:`first_moves_lookup`."""
    ranges = lookahead_ranges(asking, answering, reach)
    prices = column_to_numpy(answering, "price")
    limits = column_to_numpy(asking, "price")
    times = np.append(column_to_numpy(answering, "event_time"), 0)
    moves = {}
    for direction, sign in DIRECTIONS.items():
        match_indices = find_first_above(sign * prices, sign * limits, *ranges)
        wait_us = times[match_indices] - column_to_numpy(asking, "event_time")
        moves[f"{direction}_tick_id"] = take_or_null(
            answering, "tick_id", match_indices
        )
        moves[f"{direction}_wait_us"] = pa.array(wait_us, mask=match_indices < 0)
    return moves


def possible_matches(ticks: DataFrame) -> DataFrame:
    """Keep the ticks that set a new high or low within their timestamp, in ``tick_id`` order.

    No other tick can be a first match. Prices are deduplicated before the shuffle, and the filter
    runs on salted partitions first, so a skewed timestamp is pruned before it reaches one task.
    """
    prices = ticks.groupBy("event_time", "symbol", "price").agg(
        F.min("tick_id").alias("tick_id")
    )
    return _filter_running_extrema(prices, ["event_time", "symbol"])


def _distinct_prices_per_segment(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first tick and the ``last_time`` of each distinct price in each group."""
    return ticks.groupBy(*keys, "price").agg(
        F.min("event_time").alias("event_time"),
        F.min_by("tick_id", order_key("event_time", "tick_id")).alias("tick_id"),
        F.max("event_time").alias("last_time"),
    )


def _find_cross_segment_matches(
    prices: DataFrame, series: Sequence[str], stretch: Sequence[str], reach: int
) -> DataFrame:
    """For each price in a segment, find the first higher and first lower tick after that segment.

    Each price is routed only to the first segment that crosses it. A segment therefore receives at
    most two ticks per distinct price, however many new highs and lows occur within ``reach``.
    """
    levels = prices.select(
        *series,
        F.struct(*stretch).alias("stretch"),
        F.struct("event_time", "tick_id", "price").alias("tick"),
        "last_time",
        F.explode(F.lit(list(DIRECTIONS.values()))).alias("sign"),
    )
    levels = levels.withColumn("level", F.expr("sign * tick.price"))
    keys = [*series, "sign"]
    queries = (
        levels.join(_find_exceeding_segments(levels, keys, reach), [*keys, "stretch"])
        .filter("level < top AND (passed IS NULL OR level >= passed)")
        .selectExpr(*keys, "later AS stretch", "level", "stretch AS asker")
    )
    # Query rows have a null tick, so they sort before equal prices and match only higher ones.
    level_window = Window.partitionBy(*keys, "stretch").orderBy(F.desc("level"), "tick")
    match = F.min("tick").over(
        level_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        queries.unionByName(levels.drop("last_time"), allowMissingColumns=True)
        .withColumn("match", match)
        .filter("asker IS NOT NULL")
        .select(*series, "asker.*", "match.*")
        .distinct()
    )


def _find_exceeding_segments(
    levels: DataFrame, keys: Sequence[str], reach: int
) -> DataFrame:
    """Pair each segment with the ``later`` segments within ``reach`` that set a new maximum.

    ``top`` is the later segment's maximum level; ``passed`` is that of the segments in between.
    """
    segments = levels.groupBy(*keys, "stretch").agg(
        F.min("tick.event_time").alias("start"),
        F.max("last_time").alias("end"),
        F.max("level").alias("top"),
    )
    time_bucket = F.explode(
        F.array(period_index("end", reach), period_index("end", reach) + 1)
    )
    earlier = segments.select(*keys, "stretch", "end", time_bucket.alias("near"))
    later = segments.withColumnRenamed("stretch", "later").drop("end")
    window = Window.partitionBy(*keys, "stretch").orderBy("start")
    return (
        earlier.join(
            later.withColumn("near", period_index("start", reach)), [*keys, "near"]
        )
        .filter(micros_between("end", "start").between(1, reach))
        .withColumn(
            "passed",
            F.max("top").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter("passed IS NULL OR top > passed")
        .select(*keys, "stretch", "later", "passed", "top")
    )


def _filter_running_extrema(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    def keep_extrema(df: DataFrame, *salt_cols: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *salt_cols).orderBy("event_time", "tick_id")
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        in_range = F.col("price").between(
            F.min("price").over(preceding), F.max("price").over(preceding)
        )
        return (
            df.withColumn("covered", in_range)
            .filter("covered IS NOT TRUE")
            .drop("covered")
        )

    salt = F.pmod(F.xxhash64("tick_id"), F.lit(task_count(prices.sparkSession)))
    return keep_extrema(keep_extrema(prices, salt))


def first_moves_lookup(reach: int | None = LOOK_AHEAD) -> Lookup:
    """Build a lookup for the first higher and first lower tick in ``(t, t + reach]``.

    If ``reach`` is None, it searches the rest of the block. The output columns are
    ``higher_tick_id``, ``higher_wait_us`` and their ``lower`` equivalents; they are null if there
    is no match. Ties on timestamp are broken by the lowest ``tick_id``.
    """
    schema = ", ".join(
        f"{name}_tick_id bigint, {name}_wait_us bigint" for name in DIRECTIONS
    )
    return Lookup(
        partial(find_moves, reach=reach),
        schema,
        possible_matches,
        after=reach or 0,
        whole_block=reach is None,
        outline=_distinct_prices_per_segment if reach else None,
        excerpt=partial(_find_cross_segment_matches, reach=reach),
    )


def window_seconds(direction: str, reach: int = LOOK_AHEAD) -> Column:
    """Return the wait in seconds for output, defaulting to the full ``reach`` if unmatched."""
    return F.coalesce(f"{direction}_wait_us", F.lit(reach)) / SECOND


def forward_prices_lookup(leads: Sequence[int]) -> Lookup:
    """Build a lookup for ``later_<lead>``: a symbol's last price in ``(t, t + lead]``, or null."""

    def find_forward_prices(asking: pa.Table, answering: pa.Table) -> LookupResult:
        prices = {}
        for lead in leads:
            starts, stops = lookahead_ranges(asking, answering, lead)
            prices[f"later_{lead}"] = take_or_null(
                answering, "price", np.where(stops > starts, stops - 1, -1)
            )
        return prices

    return Lookup(
        find_forward_prices,
        ", ".join(f"later_{lead} double" for lead in leads),
        last_per_instant,
        after=max(leads),
        outline=last_per_stretch,
        period=math.gcd(*leads),
    )
