"""Score streaming ticks against an exponentially weighted mean and variance.

Each symbol's state holds its mean, its variance and the ticks buffered until the watermark passes,
so the common case needs only one shuffle and one stateful operator.

A burst too large for a single task is moved to overflow shards by the input partitions that read
it. Only its last few thousand ticks reach the symbol's state. These are enough to determine the new
mean and variance, because the weight of earlier ticks decays away. The burst itself is scored by
the batch operator, which distributes it across many tasks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MILLISECOND
from tickloom.horizons import TICK_LATENESS
from tickloom.operators.arrays import column_to_numpy, compute_group_ids
from tickloom.operators.smoothing import (
    DEFAULT_WEIGHT,
    INITIAL_EWMA_STATE,
    warmup_length,
    with_ewma_scores,
    smooth_prices,
)
from tickloom.sources.messages import decode_ticks
from tickloom.sources.scratch import resolve_output_folder, persisted
from tickloom.sources.tables import filter_valid_ticks
from tickloom.sources.topics import FolderTopic, Topic, get_captured_topic
from tickloom.streaming.runtime import MicroBatchId, Run
from tickloom.streaming.state import (
    SeriesResult,
    SeriesBatch,
    get_burst_row_limit,
    buffer_until_due,
    move_to_overflow_shard,
)

_SORT_COLUMNS = ["event_time", "msg_offset"]
_SCORED_SCHEMA = "msg_offset bigint, symbol string, event_time timestamp, ewma_price double, zscore_price double"
# A tick is emitted with its EWMA and z-score or, if it is part of a burst, with its raw price.
_OUTPUT_VALUE_COLUMNS = ["ewma_price", "zscore_price", "price", "start_variance"]


def start_ewma_scores(
    spark: SparkSession,
    ticks: Topic,
    scores: Topic,
    run: Run,
    weight: float = DEFAULT_WEIGHT,
    lateness: int = TICK_LATENESS,
) -> StreamingQuery:
    """Publish each tick's z-score against its symbol's exponentially weighted price history."""

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        output_columns = [
            "msg_offset",
            "symbol",
            "event_time",
            "ewma_price",
            "zscore_price",
        ]
        with persisted(batch) as cached_df:
            scored_df = cached_df.filter("price IS NULL").select(output_columns)
            bursts_df = cached_df.filter("price IS NOT NULL").drop(
                "ewma_price", "zscore_price"
            )
            if bursts_df.count():
                scored_df = scored_df.union(
                    with_ewma_scores(bursts_df, _SORT_COLUMNS, weight).select(
                        output_columns
                    )
                )
            scores.publish(scored_df, str(batch_id))

    valid_df = filter_valid_ticks(decode_ticks(run.read(spark, ticks))).select(
        "symbol", *_SORT_COLUMNS, "price"
    )
    value_schema = ", ".join(f"{name} double" for name in _OUTPUT_VALUE_COLUMNS)
    emitted_df = buffer_until_due(
        run.watermarked(valid_df, "event_time", lateness).withColumn("shard", F.lit(0)),
        series=["symbol"],
        lanes=run.lanes(spark),
        split_by=["shard"],
        combine=partial(
            _shard_bursts, get_burst_row_limit(spark), warmup_length(weight), lateness
        ),
        fields={
            "event_time": np.int64,
            "msg_offset": np.int64,
            "price": float,
            "in_burst": bool,
        },
        release=partial(_score_due_ticks, weight),
        output=f"event_time bigint, msg_offset bigint, {value_schema}",
    )
    output_df = emitted_df.withColumn("event_time", F.timestamp_micros("event_time"))
    return run.for_each_batch(output_df, write_batch)


def _shard_bursts(limit: int, tail: int, lateness: int, ticks: pa.Table) -> pa.Table:
    """Flag bursts and move all but the last ``tail`` ticks of each to an overflow shard.

    A burst is more than ``limit + tail`` ticks of one symbol that become due together, either
    because the next watermark is guaranteed to pass them or because they share an event time.
    """
    event_times = column_to_numpy(ticks, "event_time")
    ticks = ticks.append_column(
        "due", pa.array(event_times.clip(event_times.max() - lateness - MILLISECOND))
    )
    group_ids = compute_group_ids(ticks, ["symbol", "due"])
    in_burst = (np.bincount(group_ids) > limit + tail)[group_ids]

    indices = np.flatnonzero(in_burst)
    indices = indices[
        np.lexsort(
            [
                column_to_numpy(ticks, "msg_offset")[indices],
                event_times[indices],
                group_ids[indices],
            ]
        )
    ]
    is_overflow = np.zeros(len(event_times), bool)
    is_overflow[indices[:-tail]] = (
        group_ids[indices[:-tail]] == group_ids[indices[tail:]]
    )
    return move_to_overflow_shard(
        ticks.append_column("in_burst", pa.array(in_burst)), is_overflow
    )


def _score_due_ticks(weight: float, turn: SeriesBatch) -> SeriesResult:
    """Score the ticks up to the watermark and buffer the rest. Bursts are emitted unscored.

    ``turn.memory`` stores the mean and the variance, each bit-cast to int64.
    """
    ticks = turn.timely_rows()
    ticks = ticks[np.lexsort([ticks[name] for name in reversed(_SORT_COLUMNS)])]
    due_ticks, pending_ticks = np.split(
        ticks, [ticks["event_time"].searchsorted(turn.watermark, "right")]
    )
    buffer_kwargs = {
        "held": pending_ticks,
        "wake_at": int(pending_ticks["event_time"][0]) if len(pending_ticks) else None,
    }
    _, shard = turn.key
    if shard or not len(due_ticks):
        return SeriesResult(
            _build_output_columns(due_ticks, price=due_ticks["price"]),
            memory=turn.memory,
            **buffer_kwargs,
        )

    state = (
        tuple(np.array(turn.memory, np.int64).view(float))
        if turn.memory
        else INITIAL_EWMA_STATE
    )
    scores, means, new_state = smooth_prices(due_ticks["price"], state, weight)
    if not due_ticks["in_burst"].any():
        output = _build_output_columns(due_ticks, ewma_price=means, zscore_price=scores)
    else:
        # Prepend the state as a seed row at the epoch. It sorts first, as earlier ticks are always late.
        seeded_ticks = np.insert(due_ticks, 0, (0, 0, state[0], True))
        variances = np.append(state[1], np.full(len(due_ticks), np.nan))
        output = _build_output_columns(
            seeded_ticks, price=seeded_ticks["price"], start_variance=variances
        )
    return SeriesResult(
        output, memory=np.array(new_state).view(np.int64).tolist(), **buffer_kwargs
    )


def _build_output_columns(
    ticks: np.ndarray, **values: np.ndarray
) -> dict[str, np.ndarray]:
    null_columns = dict.fromkeys(_OUTPUT_VALUE_COLUMNS, np.full(len(ticks), np.nan))
    return {name: ticks[name] for name in _SORT_COLUMNS} | null_columns | values


def ewma_zscore_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute EWMA z-scores for the captured ticks, and return the published rows."""
    folder = resolve_output_folder(spark, output)
    scores = FolderTopic(f"{folder}/scored_ticks", _SCORED_SCHEMA)
    ticks = get_captured_topic(data_dir, "tick_messages")
    start_ewma_scores(spark, ticks, scores, Run.backlog(folder, drain=True))
    return scores.read(spark)
