"""Rally peak detection by following each tick's chain of first higher matches."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.arrays import column_to_numpy
from tickloom.operators.lookahead import (
    LOOK_AHEAD,
    find_first_above,
    lookahead_ranges,
    possible_matches,
)
from tickloom.operators.lookups import LookupResult, Lookup, block_length, apply_lookups
from tickloom.sources.scratch import materialize

_PEAK_SCHEMA = (
    "peak_tick_id bigint, peak_price double, peak_us bigint, hops bigint, open boolean"
)
_PEAK_FIELDS = ("peak_tick_id", "peak_price", "peak_us", "open")


def find_rally_peaks(ticks: DataFrame, reach: int = LOOK_AHEAD) -> DataFrame:
    """Add ``peak_tick_id``, ``peak_price``, ``peak_us`` and ``hops`` to each valid tick.

    Chains are first resolved within each time block. A chain that leaves its block stops at its
    first tick outside it and stays ``open``. Only those few boundary ticks take part in the pointer
    doubling that follows, which needs a logarithmic number of joins for a rally of any length.
    """
    block = block_length(reach)
    resolver = partial(_resolve_chains_in_block, reach, block)
    peak_lookup = Lookup(
        resolver, _PEAK_SCHEMA, possible_matches, after=reach, whole_block=True
    )
    local_chains = materialize(apply_lookups(ticks, peak_lookup, block=block))
    boundary_ids = (
        local_chains.filter("open")
        .select(F.col("peak_tick_id").alias("tick_id"))
        .distinct()
    )
    near_block_start = local_chains.filter(
        F.pmod(F.unix_micros("event_time"), F.lit(block)) < reach
    )
    boundary_chains = near_block_start.select("tick_id", "hops", *_PEAK_FIELDS).join(
        boundary_ids, "tick_id", "semi"
    )
    boundary_chains = materialize(boundary_chains)
    while not boundary_chains.filter("open").isEmpty():
        boundary_chains = materialize(
            _extend_open_chains(boundary_chains, boundary_chains)
        )
    return _extend_open_chains(local_chains, boundary_chains).drop("open")


def _resolve_chains_in_block(
    reach: int, block: int, asking: pa.Table, answering: pa.Table
) -> LookupResult:
    """Find where the chain of each tick in ``asking`` ends or leaves the block."""

    def find_first_higher(ticks: pa.Table) -> np.ndarray:
        ranges = lookahead_ranges(ticks, answering, reach)
        return find_first_above(
            column_to_numpy(answering, "price"),
            column_to_numpy(ticks, "price"),
            *ranges,
        )

    outside_block = column_to_numpy(
        answering, "event_time"
    ) // block != column_to_numpy(answering, "block")
    successor = np.where(outside_block, -1, find_first_higher(answering))
    hops = (successor >= 0).astype(np.int64)
    chain_end = np.where(successor >= 0, successor, np.arange(len(successor)))
    while hops[chain_end].any():
        hops = hops + hops[chain_end]
        chain_end = chain_end[chain_end]

    first_match = find_first_higher(asking)
    has_match = first_match >= 0
    peak_index = chain_end[first_match]

    def get_peak_values(name: str) -> pa.Array:
        return pa.array(
            np.where(
                has_match,
                column_to_numpy(answering, name)[peak_index],
                column_to_numpy(asking, name),
            )
        )

    return {
        "peak_tick_id": get_peak_values("tick_id"),
        "peak_price": get_peak_values("price"),
        "peak_us": get_peak_values("event_time"),
        "hops": pa.array(np.where(has_match, hops[first_match] + 1, 0)),
        "open": pa.array(has_match & outside_block[peak_index]),
    }


def _extend_open_chains(chains: DataFrame, boundary_chains: DataFrame) -> DataFrame:
    """Extend each open chain with the chain of the boundary tick at which it stopped."""
    continuations = boundary_chains.select(
        F.col("tick_id").alias("peak_tick_id"),
        F.struct("hops", *_PEAK_FIELDS).alias("onward"),
    )
    updates = {name: F.col(f"onward.{name}") for name in _PEAK_FIELDS}
    updates["hops"] = F.col("hops") + F.col("onward.hops")
    extended = (
        chains.filter("open").join(continuations, "peak_tick_id").withColumns(updates)
    )
    return chains.filter("NOT open").unionByName(extended.drop("onward"))
