"""Deadband compression of the archive, keeping every price recoverable within a tolerance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import HOUR, period_index
from tickloom.operators.arrays import column_to_numpy, trace_path
from tickloom.operators.lookahead import next_above
from tickloom.operators.scan import State, StateMachine, scan_in_order
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.store import write_new_table
from tickloom.sources.tables import archived_ticks

_COMPRESSED_SCHEMA = "tick_id bigint, symbol string, event_time timestamp, price double"
# Narrow the deadband slightly so that rounding error never puts a price outside the tolerance.
_TOLERANCE_SAFETY_FACTOR = 1 - 1e-9


def compress_prices(ticks: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Keep only ticks whose relative change from the last retained price exceeds ``tolerance``.

    Each symbol's first tick of each UTC hour is retained, so hours can be read independently.
    """

    def compress_batch(rows: pa.Table, state: State) -> tuple[pa.Table, State]:
        """Compress one batch. The state is the last retained price, prepended as the baseline."""
        prices = np.append(state, column_to_numpy(rows, "price"))
        deadband = tolerance * _TOLERANCE_SAFETY_FACTOR * prices
        next_breach = np.minimum(
            next_above(prices, prices + deadband),
            next_above(-prices, deadband - prices),
        )
        retained_idx = trace_path(next_breach)
        projected = rows.select(["tick_id", "symbol", "event_time", "price"])
        return projected.take(retained_idx[1:] - 1), (float(prices[retained_idx[-1]]),)

    return scan_in_order(
        ticks.withColumn("hour", period_index("event_time", HOUR)),
        StateMachine(compress_batch, ((0.0,),), _COMPRESSED_SCHEMA),
        keys=["symbol", "hour"],
        order=["event_time", "tick_id"],
    )


def price_path_compression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the subset of ticks from which every archived price can be recovered to within 0.2%."""
    compressed = compress_prices(archived_ticks(spark, data_dir))
    return write_new_table(
        compressed, f"{resolve_output_folder(spark, output)}/kept_ticks"
    )
