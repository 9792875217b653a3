"""Check that a hot symbol's high-resolution ticks are split across tasks with identical results."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import with_settings
from tests.test_lookup_memory import LOOKUPS
from tickloom.functions.times import SECOND
from tickloom.operators.arrays import BUNDLE_ROWS, column_to_numpy
from tickloom.operators.groups import MAX_GROUP_ROWS_SETTING
from tickloom.operators.lookahead import first_moves_lookup
from tickloom.operators.lookups import apply_lookups

JOBS = [
    "next_move_classifier",
    "zscore_forward_returns",
    "wait_time_model",
    "zscore_trailing_per_tick",
]


@pytest.mark.parametrize("job", JOBS)
def test_group_size_is_bounded_for_many_distinct_timestamps(spark, job):
    def with_group_size(lookup, size_col):
        def answer(queries, candidates):
            size = np.bincount(column_to_numpy(candidates, "group")).max(initial=0)
            return lookup.answer(queries, candidates) | {
                size_col: pa.repeat(size, queries.num_rows)
            }

        return replace(
            lookup, answer=answer, columns=f"{lookup.columns}, {size_col} bigint"
        )

    lookups, count = LOOKUPS[job][0], 10 * BUNDLE_ROWS
    max_range = max(max(lookup.before, lookup.after) for lookup in lookups)
    event_time = F.timestamp_micros(F.col("id") * (max_range // count))
    ticks_df = spark.range(count).select(
        F.col("id"), F.lit("A"), event_time, F.col("id") % 7 + 1.0
    )
    ticks_df = ticks_df.toDF("tick_id", "symbol", "event_time", "price")
    size_cols = [f"size_{index}" for index in range(len(lookups))]
    result_df = apply_lookups(ticks_df, *map(with_group_size, lookups, size_cols))
    row_count, *max_sizes = result_df.agg(F.count("*"), *map(F.max, size_cols)).first()
    assert row_count == count
    assert max(max_sizes) <= 3 * BUNDLE_ROWS


@pytest.mark.parametrize("job", JOBS)
def test_splitting_blocks_by_phase_preserves_results(spark, job):
    (lookups, span), rng = LOOKUPS[job], np.random.default_rng(7)
    # The epoch is a block boundary. Ticks are within a microsecond of each other's window bounds.
    dense, sparse = (
        rng.integers(-width // SECOND, width // SECOND, count) * SECOND
        for width, count in [(span // 5, 12_000), (2 * span, 500)]
    )
    times = np.append(dense, sparse) + rng.integers(-1, 2, len(dense) + len(sparse))
    times = np.sort(np.append(times, np.repeat([-SECOND, 3 * SECOND], 1_500)))
    moves = rng.integers(-1, 2, len(times)) * (
        (times < span // 20) | (times > span // 10)
    )
    ticks = pa.table(
        {
            "tick_id": rng.permutation(len(times)),
            "symbol": rng.choice(["A", "B"], len(times), p=[0.95, 0.05]),
            "event_time": pa.array(times, pa.timestamp("us", "UTC")),
            "price": 60_000 + moves.cumsum() / 100,
        }
    )
    split_result, unsplit_result = (
        apply_lookups(session.createDataFrame(ticks), *lookups).toArrow()
        for session in (with_settings(spark, {MAX_GROUP_ROWS_SETTING: "10000"}), spark)
    )
    assert unsplit_result.num_rows == ticks.num_rows
    assert_same_rows(split_result, unsplit_result)


def max_lookup_group_rows(spark, lookups, count, micros, price):
    """Return the maximum number of rows from one group that any lookup reads at once.

    Generates ``count`` ticks from ``micros`` and ``price``, both column expressions over ``id``.
    """

    def with_group_size(lookup, size_col):
        def answer(queries, candidates):
            size = np.bincount(column_to_numpy(candidates, "group")).max(initial=0)
            return lookup.answer(queries, candidates) | {
                size_col: pa.repeat(size, queries.num_rows)
            }

        return replace(
            lookup, answer=answer, columns=f"{lookup.columns}, {size_col} bigint"
        )

    ticks_df = spark.range(count).select(
        F.col("id"), F.lit("A"), F.timestamp_micros(micros), price
    )
    ticks_df = ticks_df.toDF("tick_id", "symbol", "event_time", "price")
    size_cols = [f"size_{index}" for index in range(len(lookups))]
    result_df = apply_lookups(ticks_df, *map(with_group_size, lookups, size_cols))
    row_count, *max_sizes = result_df.agg(F.count("*"), *map(F.max, size_cols)).first()
    assert row_count == count
    return max(max_sizes)


@pytest.mark.parametrize("beats", [1, 10])
@pytest.mark.parametrize("job", ["wait_time_model", "zscore_trailing_per_tick"])
def test_group_size_is_bounded_for_periodic_bursts(spark, job, beats):
    tick_id, count = F.col("id"), 6 * BUNDLE_ROWS
    micros = tick_id % beats * 30 * SECOND + tick_id
    assert (
        max_lookup_group_rows(spark, LOOKUPS[job][0], count, micros, tick_id % 7 + 1.0)
        <= 3 * BUNDLE_ROWS
    )


@pytest.mark.parametrize("step", [1.0, -1.0], ids=["rising", "falling"])
def test_group_size_is_bounded_for_monotonic_prices(spark, step):
    lookups = LOOKUPS["wait_time_model"][0]
    count = 6 * BUNDLE_ROWS
    micros = F.col("id") * (20 * SECOND // count)
    price = F.col("id") * step + count
    assert (
        max_lookup_group_rows(spark, lookups, count, micros, price) <= 3 * BUNDLE_ROWS
    )


@pytest.mark.parametrize("reach", [20 * SECOND, 70 * SECOND])
def test_splitting_by_phase_preserves_first_moves_in_trends(spark, reach):
    rng, count = np.random.default_rng(11), 6_000
    # Falling, rising and flat segments of varying slope, with tied timestamps and a few outliers.
    trends = np.repeat(rng.choice([-9, -1, 0, 1, 9], 30), count // 30)
    times = np.sort(rng.integers(-1_000, 1_000, count)) * (SECOND // 10)
    ticks = pa.table(
        {
            "tick_id": rng.permutation(count) - count // 2,
            "symbol": rng.choice(["A", "B"], count, p=[0.8, 0.2]),
            "event_time": pa.array(times, pa.timestamp("us", "UTC")),
            "price": (60_000.0 + trends.cumsum())
            * rng.choice([1, 10], count, p=[0.999, 0.001]),
        }
    )
    lookups = [*LOOKUPS["wait_time_model"][0][:-1], first_moves_lookup(reach)]
    split_result, unsplit_result = (
        apply_lookups(session.createDataFrame(ticks), *lookups).toArrow()
        for session in (with_settings(spark, {MAX_GROUP_ROWS_SETTING: "2000"}), spark)
    )
    assert unsplit_result.num_rows == count
    assert_same_rows(split_result, unsplit_result)
