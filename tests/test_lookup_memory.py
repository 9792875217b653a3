"""Check that lookup task memory does not grow with block size or the number of ticks processed."""

import gc
import weakref
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.conftest import SMALL_TASK_SETTINGS, with_settings
from tickloom.catalog import discover_jobs
from tickloom.definitions import load_job_sql
from tickloom.functions.times import HOUR, MINUTE, SECOND
from tickloom.horizons import STANDARD, Horizons
from tickloom.operators.arrays import BUNDLE_ROWS, with_shared_timeline
from tickloom.operators.lookahead import first_moves_lookup, forward_prices_lookup
from tickloom.operators.lookups import apply_lookups
from tickloom.operators.trailing import previous_tick_lookup, trailing_windows_lookup
from tickloom.plans.models.next_move import PACE_HORIZONS

# Each job's lookups and a time span that fits within one of its blocks.
LOOKUPS = {
    "zscore_vs_next_move": (
        [trailing_windows_lookup(STANDARD, on_grid=True), first_moves_lookup()],
        6 * HOUR,
    ),
    "next_move_classifier": (
        [
            trailing_windows_lookup(STANDARD, ["count", "z"]),
            previous_tick_lookup(HOUR),
            first_moves_lookup(),
        ],
        6 * HOUR,
    ),
    "zscore_forward_returns": (
        [
            trailing_windows_lookup(Horizons.parse(["5m"], "10s"), on_grid=True),
            forward_prices_lookup([10 * SECOND, MINUTE, 5 * MINUTE]),
        ],
        HOUR,
    ),
    "wait_time_model": (
        [
            trailing_windows_lookup(PACE_HORIZONS, ["count", "z"]),
            previous_tick_lookup(5 * MINUTE),
            first_moves_lookup(),
        ],
        30 * MINUTE,
    ),
    "zscore_trailing_per_tick": ([trailing_windows_lookup(STANDARD)], 6 * HOUR),
}
EXACT_JOBS = [
    "higher_lower_backfill",
    "higher_lower_unbounded",
    "rising_chains",
    "spread_zscore_to_busiest",
    "zscore_forward_returns",
    "zscore_trailing_per_tick",
    "zscore_vs_next_move",
]


@pytest.fixture
def no_garbage_collection():
    gc.disable()
    yield
    gc.enable()


@pytest.mark.parametrize("job", LOOKUPS)
def test_processed_ticks_are_freed_without_garbage_collection(
    job, no_garbage_collection
):
    ids = np.arange(100)
    table = pa.table({"tick_id": ids, "event_time": ids * SECOND, "price": ids + 1.0})
    for lookup in LOOKUPS[job][0]:
        ticks = with_shared_timeline(table, [], ["event_time"], HOUR)
        ticks_ref = weakref.ref(ticks)
        lookup.answer(ticks, ticks)
        del ticks
        assert ticks_ref() is None


@pytest.mark.parametrize("one_instant", [False, True])
@pytest.mark.parametrize("job", LOOKUPS)
def test_large_block_is_processed_in_bounded_batches(spark, job, one_instant):
    def with_batch_size(lookup, size_col):
        def answer(queries, candidates):
            size = max(queries.num_rows, candidates.num_rows)
            return lookup.answer(queries, candidates) | {
                size_col: pa.repeat(size, queries.num_rows)
            }

        return replace(
            lookup, answer=answer, columns=f"{lookup.columns}, {size_col} bigint"
        )

    (lookups, span), count = LOOKUPS[job], 8 * BUNDLE_ROWS
    event_time = F.timestamp_micros(F.col("id") * (0 if one_instant else span // count))
    ticks_df = spark.range(count).select(
        F.col("id"), F.lit("A"), event_time, F.col("id") % 7 + 1.0
    )
    ticks_df = ticks_df.toDF("tick_id", "symbol", "event_time", "price")
    size_cols = [f"size_{index}" for index in range(len(lookups))]
    result_df = apply_lookups(ticks_df, *map(with_batch_size, lookups, size_cols))
    row_count, *max_sizes = result_df.agg(F.count("*"), *map(F.max, size_cols)).first()
    assert row_count == count
    assert max(max_sizes) <= 3 * BUNDLE_ROWS


@pytest.mark.parametrize(
    "settings", [{}, SMALL_TASK_SETTINGS], ids=["roomy tasks", "tiny tasks"]
)
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_splitting_blocks_into_batches_preserves_results(
    spark, awkward_feed, monkeypatch, job, settings
):
    monkeypatch.setattr("tickloom.operators.lookups.BUNDLE_ROWS", 13)
    session = with_settings(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}
    )
    result = discover_jobs()[job](session, awkward_feed).toArrow()
    assert_same_rows(result, run_sql(awkward_feed, load_job_sql(job)))
