"""Stateful streaming utilities: map-side pre-aggregation and watermark-based buffering."""

import uuid
import warnings
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tickloom.functions.times import DAY, MILLISECOND
from tickloom.operators.arrays import column_to_numpy, combine_locally
from tickloom.operators.groups import max_group_rows, task_count

# Observed metric with a micro-batch's ``late_rows`` and ``held_change`` (change in buffered rows).
# Summed over a run, the changes equal the rows buffered in all buckets that the run has processed.
TALLY = "tally"

_BUCKET_STATE_SCHEMA = (
    "series array<struct<name array<string>, held binary, wake_at bigint, memory array<bigint>>>,"
    " tallied_in string"
)
# Packed rows get a far-future event time so Spark does not drop late data before it is counted.
_UNBOUNDED_LATENESS = 100_000 * DAY
# A backlog has several input partitions per concurrent task.
_PARTITIONS_PER_TASK = 4


def get_burst_row_limit(spark: SparkSession) -> int:
    """Return how many rows an input partition may send to a series beyond those it requires."""
    return max_group_rows(spark) // (_PARTITIONS_PER_TASK * task_count(spark))


def move_to_overflow_shard(table: pa.Table, mask: np.ndarray) -> pa.Table:
    """Move rows selected by ``mask`` from ``shard`` 0 to a shard unique to this input partition."""
    shards = pa.array(
        np.where(mask, TaskContext.get().partitionId() + 1, 0), pa.int32()
    )
    return table.set_column(table.schema.get_field_index("shard"), "shard", shards)


class SeriesBatch(NamedTuple):
    """The state and new input of one series in one micro-batch.

    Rows are stored in NumPy structured arrays, and times are epoch microseconds.
    """

    key: tuple
    held: np.ndarray
    arrived: np.ndarray
    memory: list[int] | None
    watermark: int

    def timely_rows(self) -> np.ndarray:
        """Return the buffered rows plus new rows whose ``event_time`` is after the watermark."""
        on_time_rows = self.arrived[self.arrived["event_time"] > self.watermark]
        return np.concatenate([self.held, on_time_rows])


class SeriesResult(NamedTuple):
    """The output columns, retained state and next event-time timeout of one series.

    ``late`` is the number of new rows that the stage reports as late.
    """

    output: Mapping[str, np.ndarray]
    held: np.ndarray
    wake_at: int | None
    memory: list[int] | None = None
    late: int = 0


def buffer_until_due(
    df: DataFrame,
    *,
    series: Sequence[str],
    lanes: int,
    split_by: Sequence[str] = (),
    combine: Callable[[pa.Table], pa.Table] = lambda table: table,
    fields: Mapping[str, type],
    release: Callable[[SeriesBatch], SeriesResult],
    output: str,
) -> DataFrame:
    """Buffer numeric ``fields`` of a watermarked stream per series and emit output via ``release``.

    The string columns in ``series`` identify a series and precede the ``output`` columns.
    ``split_by`` partitions a series into independent groups; ``SeriesBatch.key`` includes both sets
    of columns. A series is evicted from state once it has no buffered rows and no ``memory``.

    Serializing a row or state key to Python costs far more than processing it. Each input partition
    therefore pre-aggregates with ``combine`` and packs the result into one row per series before
    the shuffle. Series are hashed into ``lanes`` buckets, and those in a bucket share a state key.
    """
    keys = [*series, *split_by]
    record_dtype = np.dtype(list(fields.items()))
    empty_rows = np.empty(0, record_dtype)
    run_id = uuid.uuid4().hex
    output_cols = StructType.fromDDL(output).names

    def process_bucket(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Spark's own serializer triggers this warning for every batch, which would flood the logs.
        warnings.filterwarnings(
            "ignore", "The behavior of DataFrame concatenation", FutureWarning
        )
        watermark = state.getCurrentWatermarkMs() * MILLISECOND
        series_states, last_run_id = _restore_state(state, record_dtype)
        prev_row_count = (
            _count_buffered_rows(series_states) if last_run_id == run_id else 0
        )
        pending = {
            series_key: empty_rows
            for series_key, prev in series_states.items()
            if _is_due(prev, watermark)
        }
        pending |= (
            {} if state.hasTimedOut else _unpack_records(pdfs, series, record_dtype)
        )

        outputs, late_count = {}, 0
        for series_key, new_rows in pending.items():
            prev = series_states.pop(series_key, SeriesResult({}, empty_rows, None))
            result = release(
                SeriesBatch(
                    (*series_key, *key[1:]), prev.held, new_rows, prev.memory, watermark
                )
            )
            if len(result.held) or result.memory is not None:
                series_states[series_key] = result
            if result.output:
                outputs[series_key] = result.output
            late_count += result.late
        _save_state(state, series_states, run_id)
        # Emit the bucket's metrics in an extra row with a null series key.
        outputs[(None,) * len(series)] = dict.fromkeys(
            output_cols, np.zeros(1, np.int8)
        )
        metrics = {
            "late_rows": late_count,
            "held_change": _count_buffered_rows(series_states) - prev_row_count,
        }
        yield _to_pandas(series, outputs, metrics)

    # Reuse the input schema to preserve the metadata that identifies the watermark column.
    packed_schema = StructType(list(df.select(*keys, "event_time").schema)).add(
        "records", "binary"
    )
    packed_df = combine_locally(
        df,
        lambda table: _pack_records(combine(table), keys, record_dtype),
        packed_schema,
    )
    bucketed_df = packed_df.withColumn(
        "lane", F.pmod(F.xxhash64(*series), F.lit(lanes))
    )
    series_ddl = ", ".join(f"{name} string" for name in series)
    result_df = bucketed_df.groupBy("lane", *split_by).applyInPandasWithState(
        process_bucket,
        f"{series_ddl}, {output}, late_rows bigint, held_change bigint",
        _BUCKET_STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    totals = (F.sum(name).alias(name) for name in ("late_rows", "held_change"))
    return (
        result_df.observe(TALLY, *totals)
        .dropna(subset=series[0])
        .select(*series, *output_cols)
    )


def _pack_records(
    table: pa.Table, keys: Sequence[str], record_dtype: np.dtype
) -> pa.Table:
    records = np.empty(table.num_rows, record_dtype)
    for name in record_dtype.names:
        records[name] = column_to_numpy(table, name)
    indexed = table.append_column("row", pa.array(np.arange(table.num_rows)))
    groups = indexed.group_by(keys, use_threads=False).aggregate(
        [("event_time", "max"), ("row", "list")]
    )
    serialized = [
        records[row_indices].tobytes() for row_indices in groups["row_list"].to_numpy()
    ]
    event_times = pa.array(
        column_to_numpy(groups, "event_time_max").clip(_UNBOUNDED_LATENESS),
        pa.timestamp("us", "UTC"),
    )
    payloads = pa.array(serialized, pa.binary())
    return (
        groups.select(keys)
        .append_column("event_time", event_times)
        .append_column("records", payloads)
    )


def _unpack_records(
    pdfs: Iterator[pd.DataFrame], series: Sequence[str], record_dtype: np.dtype
) -> dict[tuple, np.ndarray]:
    payloads = defaultdict(list)
    for pdf in pdfs:
        for series_key, payload in zip(
            zip(*(pdf[name] for name in series)), pdf["records"]
        ):
            payloads[series_key].append(payload)
    return {
        series_key: np.frombuffer(b"".join(chunks), record_dtype)
        for series_key, chunks in payloads.items()
    }


def _is_due(series_state: SeriesResult, watermark: int) -> bool:
    return series_state.wake_at is not None and series_state.wake_at <= watermark


def _count_buffered_rows(series_states: Mapping[tuple, SeriesResult]) -> int:
    return sum(len(entry.held) for entry in series_states.values())


def _restore_state(
    state: GroupState, record_dtype: np.dtype
) -> tuple[dict[tuple, SeriesResult], str | None]:
    entries, last_run_id = state.get if state.exists else ([], None)
    series_states = {
        tuple(series_key): SeriesResult(
            {}, np.frombuffer(payload, record_dtype), due_time, user_state
        )
        for series_key, payload, due_time, user_state in entries
    }
    return series_states, last_run_id


def _save_state(
    state: GroupState, series_states: Mapping[tuple, SeriesResult], run_id: str
) -> None:
    if not series_states:
        state.remove()
        return
    state.update(
        (
            [
                (key, entry.held.tobytes(), entry.wake_at, entry.memory)
                for key, entry in series_states.items()
            ],
            run_id,
        )
    )
    if due_times := [
        entry.wake_at for entry in series_states.values() if entry.wake_at is not None
    ]:
        # A timeout fires only once the watermark is strictly greater than its timestamp.
        timeout_ms = (min(due_times) - 1) // MILLISECOND
        state.setTimeoutTimestamp(max(timeout_ms, state.getCurrentWatermarkMs(), 1))


def _to_pandas(
    series: Sequence[str],
    outputs: Mapping[tuple, Mapping],
    last_row_metrics: Mapping[str, int],
) -> pd.DataFrame:
    columns = list(next(iter(outputs.values())))
    row_counts = [len(output[columns[0]]) for output in outputs.values()]
    series_keys = np.array(list(outputs), dtype=object).repeat(row_counts, axis=0)
    values = {
        name: np.concatenate([output[name] for output in outputs.values()])
        for name in columns
    }
    zeros = np.zeros(len(series_keys) - 1, np.int64)
    values |= {
        name: np.append(zeros, value) for name, value in last_row_metrics.items()
    }
    return pd.DataFrame({**dict(zip(series, series_keys.T)), **values}, copy=False)
