"""Exact pairwise correlations between series, without generating a row per pair and minute.

Uses block matrix multiplication. Symbols are hashed into tiles and time is bucketed by week. Each
task multiplies two tiles for one week to get the partial sums for Pearson correlation. A second
stage aggregates across weeks and emits rows only for pairs that meet the thresholds.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, MINUTE, period_index
from tickloom.operators.arrays import column_to_numpy
from tickloom.session import ship_code_with_tasks
from tickloom.sources.scratch import materialize

# A series whose variance is at most this fraction of its mean square is constant up to rounding.
_ZERO_VARIANCE_TOLERANCE = 1e-12
_SUM_COLUMNS = ("n", "x", "y", "xx", "yy", "xy")


def find_correlated_pairs(
    returns: DataFrame, *, min_shared: int, min_strength: float, tile_size: int = 256
) -> DataFrame:
    """Find symbol pairs whose absolute ``log_return`` correlation is at least ``min_strength``.

    Each pair is measured over exactly the minutes in which both symbols have a return. The result
    has ``symbol_a`` < ``symbol_b``, ``shared_minutes`` and ``correlation``.
    """
    point = F.struct(period_index("minute_start", MINUTE).alias("minute"), "log_return")
    series = materialize(
        returns.filter(F.col("log_return").isNotNull())
        .groupBy("symbol", period_index("minute_start", 7 * DAY).alias("week"))
        .agg(F.collect_list(point).alias("points"))
    )
    num_symbols = series.agg(F.approx_count_distinct("symbol")).first()[0]
    num_tiles = max(1, math.ceil(num_symbols / tile_size))
    replicated_df = (
        series.withColumn("tile", F.pmod(F.xxhash64("symbol"), F.lit(num_tiles)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))))
        .selectExpr(
            "*", "least(tile, partner) AS tile_x", "greatest(tile, partner) AS tile_y"
        )
    )

    def correlate_tile_pair(
        weekly_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _strong_pairs(weekly_batches, min_shared, min_strength)

    ship_code_with_tasks()
    return (
        replicated_df.groupBy("tile_x", "tile_y", "week")
        .applyInArrow(
            _weekly_sums,
            "tile_x bigint, tile_y bigint, names_x array<string>, names_y array<string>,"
            " sums binary",
        )
        .groupBy("tile_x", "tile_y")
        .applyInArrow(
            correlate_tile_pair,
            "symbol_a string, symbol_b string, shared_minutes bigint, correlation double",
        )
    )


def _weekly_sums(series: pa.Table) -> pa.Table:
    """Compute partial sums over shared minutes for every symbol pair across two tiles."""
    points = series["points"].combine_chunks()
    rows = pc.list_parent_indices(points).to_numpy()
    minute, log_return = (field.to_numpy() for field in points.flatten().flatten())
    unique_minutes, columns = np.unique(minute, return_inverse=True)
    values, present = np.zeros((2, series.num_rows, len(unique_minutes)))
    values[rows, columns], present[rows, columns] = log_return, 1

    in_x, in_y = (
        column_to_numpy(series, "tile") == column_to_numpy(series, side)
        for side in ("tile_x", "tile_y")
    )
    x = values[in_x]
    has_x = present[in_x]
    y = values[in_y].T
    has_y = present[in_y].T
    sums = np.stack(
        [has_x @ has_y, x @ has_y, has_x @ y, x**2 @ has_y, has_x @ y**2, x @ y]
    )
    symbols = column_to_numpy(series, "symbol")
    return pa.table(
        {
            "tile_x": series["tile_x"][:1],
            "tile_y": series["tile_y"][:1],
            "names_x": pa.array([symbols[in_x].tolist()], pa.list_(pa.string())),
            "names_y": pa.array([symbols[in_y].tolist()], pa.list_(pa.string())),
            "sums": [sums.tobytes()],
        }
    )


def _strong_pairs(
    weekly_batches: Iterator[pa.RecordBatch], min_shared: int, min_strength: float
) -> pa.RecordBatch:
    index_x: dict[str, int] = {}
    index_y: dict[str, int] = {}
    totals = np.zeros((len(_SUM_COLUMNS), 0, 0))
    for batch in weekly_batches:
        for week in batch.to_pylist():
            rows = [
                index_x.setdefault(symbol, len(index_x)) for symbol in week["names_x"]
            ]
            columns = [
                index_y.setdefault(symbol, len(index_y)) for symbol in week["names_y"]
            ]
            padding = np.subtract(
                (len(_SUM_COLUMNS), len(index_x), len(index_y)), totals.shape
            )
            totals = np.pad(totals, [(0, width) for width in padding])
            sums = np.frombuffer(week["sums"]).reshape(
                len(_SUM_COLUMNS), len(rows), len(columns)
            )
            totals[np.ix_(range(len(_SUM_COLUMNS)), rows, columns)] += sums

    n, x, y, xx, yy, xy = totals
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    is_valid = (
        (n >= min_shared)
        & (scaled_var_x > _ZERO_VARIANCE_TOLERANCE * n * xx)
        & (scaled_var_y > _ZERO_VARIANCE_TOLERANCE * n * yy)
    )
    correlation = (n * xy - x * y) / np.sqrt(
        np.where(is_valid, scaled_var_x * scaled_var_y, np.nan)
    )
    is_strong = np.abs(correlation) >= min_strength
    i, j = np.nonzero(np.triu(is_strong, 1) if index_x == index_y else is_strong)

    symbols_x = pa.array(list(index_x), pa.string()).take(i)
    symbols_y = pa.array(list(index_y), pa.string()).take(j)
    return pa.record_batch(
        {
            "symbol_a": pc.min_element_wise(symbols_x, symbols_y),
            "symbol_b": pc.max_element_wise(symbols_x, symbols_y),
            "shared_minutes": n[i, j].astype(np.int64),
            "correlation": correlation[i, j].clip(-1, 1),
        }
    )
