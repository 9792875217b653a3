"""Compute each streaming tick's wait time until the next higher and the next lower price.

Ticks are buffered and resolved in state keyed by symbol and time block. An input partition that
reads a burst for one key moves it to a separate overflow shard, and sends only the min and max
price per timestamp to the block. When the burst is due, the block emits its ticks as match
candidates, and the batch operator resolves the burst against them in as many tasks as it needs.
Hot symbols are therefore split dynamically, without being listed or counted in advance.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MINUTE, SECOND
from tickloom.horizons import TICK_LATENESS
from tickloom.operators.arrays import column_to_numpy, compute_group_ids
from tickloom.operators.groups import explode_to_time_blocks
from tickloom.operators.lookahead import (
    DIRECTIONS,
    LOOK_AHEAD,
    find_first_above,
    first_moves_lookup,
    window_seconds,
)
from tickloom.operators.lookups import apply_preaggregated_lookup
from tickloom.sources.messages import decode_ticks, encode_wait_message
from tickloom.sources.scratch import materialize, resolve_output_folder, persisted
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

WAITS_SCHEMA = (
    "msg_offset bigint, symbol string, event_time timestamp,"
    " higher_window double, lower_window double"
)

_BLOCK_DURATION = 15 * MINUTE
_TICK_COLUMNS = ["msg_offset", "symbol", "event_time"]
_WINDOW_COLUMNS = [f"{direction}_window" for direction in DIRECTIONS]
# Output row roles: a tick with its wait times, an unresolved tick, or a candidate for the lookup.
_ANSWERED, _OPEN, _MATERIAL = range(3)


def start_higher_lower(
    spark: SparkSession,
    ticks: Topic,
    higher: Topic,
    lower: Topic,
    run: Run,
    look_ahead: int = LOOK_AHEAD,
    lateness: int = TICK_LATENESS,
    table: str | None = None,
) -> StreamingQuery:
    """Publish each tick's wait time for a higher and a lower price, defaulting to the look-ahead.

    A tick is published and evicted from state once the watermark passes its look-ahead window.
    If ``table`` is set, it also receives one row per tick with its offset and both wait times.
    """

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        with _compute_batch_waits(batch, look_ahead) as waits_df:
            for direction, topic in zip(DIRECTIONS, (higher, lower)):
                topic.publish(
                    waits_df.select(*encode_wait_message(direction)), str(batch_id)
                )
            if table is not None:
                FolderTopic(table, WAITS_SCHEMA).publish(waits_df, str(batch_id))

    valid_df = filter_valid_ticks(decode_ticks(run.read(spark, ticks))).select(
        *_TICK_COLUMNS, "price"
    )
    watermarked_df = run.watermarked(valid_df, "event_time", lateness).withColumn(
        "shard", F.lit(0)
    )
    block_duration = max(_BLOCK_DURATION, 4 * look_ahead)
    int_fields = dict.fromkeys(["msg_offset", "event_time"], np.int64)
    emitted_df = buffer_until_due(
        explode_to_time_blocks(
            watermarked_df, "event_time", block=block_duration, after=look_ahead
        ),
        series=["symbol"],
        lanes=run.lanes(spark),
        split_by=["block", "shard"],
        combine=partial(_compact_bursts, get_burst_row_limit(spark)),
        fields={**int_fields, "price": float, "asks": bool, "stands_in": bool},
        release=partial(_emit_due_ticks, look_ahead),
        output="role int, block bigint, msg_offset bigint, event_time bigint, price double,"
        " higher_window double, lower_window double",
    )
    output_df = emitted_df.withColumn("event_time", F.timestamp_micros("event_time"))
    return run.for_each_batch(output_df, write_batch)


def _compact_bursts(limit: int, ticks: pa.Table) -> pa.Table:
    """Move bursts to an overflow shard and pre-aggregate the match candidates.

    Matching other ticks only requires the min and max price at each timestamp.
    """
    group_ids = compute_group_ids(ticks, ["symbol", "block"])
    in_own_block = column_to_numpy(ticks, "at_home")
    timestamp_ids = compute_group_ids(ticks, ["symbol", "block", "event_time"])
    # Each tick's share of the rows the block would save by reducing its timestamp to two rows.
    rows_saved = in_own_block * (1 - 2 / np.bincount(timestamp_ids)[timestamp_ids])
    in_burst = in_own_block & (np.bincount(group_ids, rows_saved) > limit)[group_ids]
    probes = (
        move_to_overflow_shard(ticks, in_burst)
        .filter(in_own_block)
        .rename_columns({"at_home": "asks"})
    )
    output_tables = [
        probes.append_column("stands_in", pa.repeat(False, probes.num_rows))
    ]

    group_keys = ["symbol", "block", "shard", "event_time"]
    candidate_groups = ticks.filter(~in_own_block | in_burst).group_by(
        [*group_keys, "at_home"], use_threads=False
    )
    for aggregation in ("min", "max"):
        prices = candidate_groups.aggregate(
            [("msg_offset", "min"), ("price", aggregation)]
        )
        prices = prices.rename_columns(
            [*group_keys, "stands_in", "msg_offset", "price"]
        )
        output_tables.append(
            prices.append_column("asks", pa.repeat(False, prices.num_rows))
        )
    return pa.concat_tables(output_tables, promote_options="default")


def _emit_due_ticks(look_ahead: int, turn: SeriesBatch) -> SeriesResult:
    _, block, shard = turn.key
    ticks = turn.timely_rows()
    ticks = ticks[ticks["event_time"].argsort(kind="stable")]
    split_index = ticks["event_time"].searchsorted(turn.watermark - look_ahead)
    expired_ticks = ticks[:split_index]
    pending_ticks = ticks[split_index:]
    next_due_time = (
        int(pending_ticks["event_time"][0]) + look_ahead + 1
        if len(pending_ticks)
        else None
    )
    if not len(expired_ticks):
        return SeriesResult({}, pending_ticks, next_due_time)

    due_ticks = expired_ticks[expired_ticks["asks"]]
    rows = (
        np.concatenate([due_ticks, ticks])
        if expired_ticks["stands_in"].any()
        else due_ticks
    )
    roles = np.repeat(
        [_OPEN if shard else _ANSWERED, _MATERIAL],
        [len(due_ticks), len(rows) - len(due_ticks)],
    )
    waits = np.full((len(DIRECTIONS), len(rows)), np.nan)
    if not shard:
        waits[:, : len(due_ticks)] = _compute_waits(due_ticks, ticks, look_ahead)
    output = {"role": roles, "block": np.full(len(rows), block)}
    output |= {name: rows[name] for name in ("msg_offset", "event_time", "price")}
    return SeriesResult(
        output | dict(zip(_WINDOW_COLUMNS, waits)), pending_ticks, next_due_time
    )


def _compute_waits(
    due_ticks: np.ndarray, ticks: np.ndarray, look_ahead: int
) -> list[np.ndarray]:
    """Return the seconds from each due tick to its first match in sorted ``ticks``, per direction."""
    event_times, waits = ticks["event_time"], []
    starts, stops = (
        event_times.searchsorted(due_ticks["event_time"] + offset, "right")
        for offset in (0, look_ahead)
    )
    for sign in DIRECTIONS.values():
        match_indices = find_first_above(
            sign * ticks["price"], sign * due_ticks["price"], starts, stops
        )
        waits.append(
            np.where(
                match_indices < 0,
                look_ahead,
                event_times[match_indices] - due_ticks["event_time"],
            )
            / SECOND
        )
    return waits


@contextmanager
def _compute_batch_waits(batch: DataFrame, look_ahead: int) -> Iterator[DataFrame]:
    """Yield the wait times for a micro-batch's ticks, including bursts, persisted for reuse."""
    with persisted(batch) as cached_df:
        waits_df = cached_df.filter(F.col("role") == _ANSWERED).select(
            *_TICK_COLUMNS, *_WINDOW_COLUMNS
        )
        keyed_df = cached_df.drop(*_WINDOW_COLUMNS).withColumn(
            "tick_id", F.col("msg_offset")
        )
        unresolved_df, candidates_df = (
            keyed_df.filter(F.col("role") == role) for role in (_OPEN, _MATERIAL)
        )
        if unresolved_df.count():
            moves_df = apply_preaggregated_lookup(
                unresolved_df, candidates_df, first_moves_lookup(look_ahead)
            )
            wait_columns = (
                window_seconds(direction, look_ahead) for direction in DIRECTIONS
            )
            waits_df = waits_df.union(
                materialize(
                    moves_df.select(*_TICK_COLUMNS, *wait_columns).toDF(
                        *waits_df.columns
                    )
                )
            )
        yield waits_df


def higher_lower_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the captured ticks into the higher and lower topics, and return both wait times."""
    folder = resolve_output_folder(spark, output)
    higher, lower = (FolderTopic(f"{folder}/{direction}") for direction in DIRECTIONS)
    ticks = get_captured_topic(data_dir, "tick_messages")
    waits = FolderTopic(f"{folder}/waits", WAITS_SCHEMA)
    start_higher_lower(
        spark, ticks, higher, lower, Run.backlog(folder), table=waits.path
    )
    return waits.read(spark)
