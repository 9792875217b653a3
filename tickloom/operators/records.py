"""Find the next higher and next lower tick for each tick, with unbounded lookahead.

Most ticks match both within their own time block. For a tick in an earlier block, the first match
must set a new running high or low within its block. Unmatched ticks therefore look up the first
later block whose high or low crosses their price, then search that block's running extrema.
"""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, period_index, period_start
from tickloom.operators.arrays import column_to_numpy
from tickloom.operators.lookahead import DIRECTIONS, find_moves, first_moves_lookup
from tickloom.operators.lookups import (
    LookupResult,
    apply_lookups,
    apply_preaggregated_lookup,
)
from tickloom.sources.scratch import materialize

_TICK_COLUMNS = ["tick_id", "symbol", "event_time", "price"]
_MOVE_COLUMNS = [
    f"{direction}_{field}"
    for direction in DIRECTIONS
    for field in ("tick_id", "wait_us")
]


def find_unbounded_first_moves(ticks: DataFrame, block_size: int = HOUR) -> DataFrame:
    """Return ``tick_id``, ``symbol`` and the ``first_moves_lookup`` columns, with no time limit."""
    block_lookup = first_moves_lookup(reach=None)
    extrema_lookup = replace(
        block_lookup,
        answer=_find_moves_and_extrema,
        columns=f"{block_lookup.columns}, is_record boolean",
    )
    local_moves = materialize(apply_lookups(ticks, extrema_lookup, block=block_size))

    is_unmatched = F.expr("higher_tick_id IS NULL OR lower_tick_id IS NULL")
    unmatched_df = local_moves.where(is_unmatched)
    extrema_df = local_moves.where("is_record").select(*_TICK_COLUMNS)
    extrema_df = extrema_df.withColumn("block", period_index("event_time", block_size))
    cross_block_moves = apply_preaggregated_lookup(
        materialize(_route_unmatched_ticks(unmatched_df, extrema_df, block_size)),
        extrema_df,
        block_lookup,
    )

    # Probing a block for one direction also returns matches for the other, so keep the earliest.
    earliest = [
        F.min_by(name, f"{name.split('_')[0]}_wait_us").alias(name)
        for name in _MOVE_COLUMNS
    ]
    candidates = unmatched_df.unionByName(cross_block_moves, allowMissingColumns=True)
    resolved_df = candidates.groupBy("tick_id", "symbol").agg(*earliest)
    return (
        local_moves.where(~is_unmatched)
        .select(*resolved_df.columns)
        .unionByName(resolved_df)
    )


def _find_moves_and_extrema(asking: pa.Table, answering: pa.Table) -> LookupResult:
    groups = column_to_numpy(answering, "group")
    prices = pd.Series(column_to_numpy(answering, "price")).groupby(groups, sort=False)
    running_state = (groups, prices.cummin().to_numpy(), prices.cummax().to_numpy())
    is_new_extremum = np.append(
        True, np.any([np.diff(values) != 0 for values in running_state], axis=0)
    )
    is_record = np.isin(
        column_to_numpy(asking, "tick_id"),
        column_to_numpy(answering, "tick_id")[is_new_extremum],
    )
    return {
        **find_moves(asking, answering, reach=None),
        "is_record": pa.array(is_record),
    }


def _route_unmatched_ticks(
    unmatched_df: DataFrame, extrema_df: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each tick to the first later ``block`` with a match, per unmatched direction."""
    # Represent each block as a low row and a high row at its start, with the block index as id.
    block_extrema = (
        extrema_df.groupBy("symbol", F.col("block").alias("tick_id"))
        .agg(F.explode(F.array(F.min("price"), F.max("price"))).alias("price"))
        .withColumn("event_time", period_start(F.col("tick_id"), block_size))
    )
    unmatched_flags = [
        f"{direction}_tick_id IS NULL AS lacks_{direction}" for direction in DIRECTIONS
    ]
    probe_df, build_df = (
        df.withColumn("block", F.lit(0))
        for df in (
            unmatched_df.selectExpr(*_TICK_COLUMNS, *unmatched_flags),
            block_extrema,
        )
    )
    target_blocks = [
        F.when(F.col(f"lacks_{direction}"), F.col(f"{direction}_tick_id"))
        for direction in DIRECTIONS
    ]
    return (
        apply_preaggregated_lookup(probe_df, build_df, first_moves_lookup(reach=None))
        .select(*_TICK_COLUMNS, F.explode(F.array(*target_blocks)).alias("block"))
        .where("block IS NOT NULL")
    )
