"""Record progress metrics for running streaming stages and detect stalled stages."""

import time
from collections import defaultdict, deque
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from tickloom.functions.times import MINUTE, SECOND
from tickloom.sources.documents import DocumentStore, ParquetDocumentStore
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.tables import read_table
from tickloom.sources.topics import FolderTopic, Topic
from tickloom.streaming.drills import TopicReplayer, compute_split_times
from tickloom.streaming.load import start_load
from tickloom.streaming.moving import start_moving_stats
from tickloom.streaming.progress import BatchListener
from tickloom.streaming.runtime import (
    LATEST_EVENT_METRIC,
    Run,
    await_all,
    await_caught_up,
    stop_all,
)
from tickloom.streaming.state import TALLY
from tickloom.streaming.zscore import start_zscore

STALL_TIMEOUT = 2 * MINUTE

_INPUT_PREFIX = "input_"
_OBSERVATION_SCHEMA = (
    "stage string, observed_at timestamp, is_active boolean, batches bigint, input_messages bigint,"
    " backlog_messages bigint, messages_per_second double, latest_event_time timestamp,"
    " event_delay_s double, state_rows bigint, state_bytes bigint, late_drops bigint,"
    " stalled boolean"
)


@dataclass
class MeteredTopic:
    """A topic wrapper whose stream reports its message count and latest arrival time."""

    topic: Topic
    metric: str
    read_until: int | None = None

    def read_stream(self, spark: SparkSession, **options: bool) -> DataFrame:
        latest_arrival = F.max(F.unix_micros("logged_at")).alias("newest")
        stream_df = self.topic.read_stream(spark, **options)
        return stream_df.observe(
            self.metric, latest_arrival, F.count("*").alias("messages")
        )


@dataclass
class _StageMetrics:
    name: str
    query: StreamingQuery
    inputs: Sequence[MeteredTopic]
    latest_event: int | None = None
    waiting_since: int | None = None
    state_rows: int = 0
    state_bytes: int = 0


class ProgressMonitor:
    """Appends one row per stage to a table whenever :meth:`record` is called.

    A stage is ``stalled`` if it has stopped, or has had a backlog for ``stall_after`` without
    finishing a micro-batch. The backlog is measured directly from the topics, so a stage that hangs
    without reporting progress is also detected.

    For the moving-statistics stage, ``late_drops`` counts ticks that missed a closed window and
    ``state_rows`` counts slots. The z-score stage merges identical rows, so duplicates count once.

    Start stages inside the monitor's ``with`` block. They are stopped when the block exits.
    """

    def __init__(
        self, spark: SparkSession, table: str, stall_after: int = STALL_TIMEOUT
    ):
        self._spark = spark
        self._table = table
        self._stall_after = stall_after
        self._stages: list[_StageMetrics] = []
        self._unrecorded: dict[str, deque[StreamingQueryProgress]] = defaultdict(deque)
        self._listener = BatchListener(spark, self._hear)

    def __enter__(self) -> "ProgressMonitor":
        self._listener.__enter__()
        return self

    def __exit__(self, *exc_info) -> None:
        stop_all(self.queries)
        self._listener.__exit__(*exc_info)

    @staticmethod
    def meter(topics: Sequence[Topic]) -> list[MeteredTopic]:
        """Wrap a stage's input topics with metrics. The stage must be started with the wrappers."""
        return [
            MeteredTopic(topic, f"{_INPUT_PREFIX}{index}")
            for index, topic in enumerate(topics)
        ]

    def watch(
        self, name: str, query: StreamingQuery, inputs: Sequence[MeteredTopic]
    ) -> None:
        """Register a started stage for monitoring."""
        self._stages.append(_StageMetrics(name, query, inputs))

    @property
    def queries(self) -> list[StreamingQuery]:
        return [stage.query for stage in self._stages]

    def record(self) -> None:
        """Write each stage's progress since the previous call and its current backlog."""
        schema = StructType.fromDDL(_OBSERVATION_SCHEMA)
        rows = pa.Table.from_pylist(
            list(map(self._observe, self._stages)), to_arrow_schema(schema)
        )
        observations_df = self._spark.createDataFrame(rows, schema)
        observations_df.coalesce(1).write.mode("append").parquet(self._table)

    def history(self) -> DataFrame:
        """Return all recorded progress rows."""
        return self._spark.read.schema(_OBSERVATION_SCHEMA).parquet(self._table)

    def _hear(self, progress: StreamingQueryProgress) -> None:
        if any(metric.startswith(_INPUT_PREFIX) for metric in progress.observedMetrics):
            self._unrecorded[str(progress.runId)].append(progress)

    def _observe(self, stage: _StageMetrics) -> dict:
        self._listener.flush(stage.query)
        pending = self._unrecorded[str(stage.query.runId)]
        batches = [pending.popleft() for _ in range(len(pending))]
        message_count = sum(
            _record_batch_progress(stage, progress) for progress in batches
        )
        backlog = sum(
            src.topic.read(self._spark, src.read_until).count() for src in stage.inputs
        )
        execution_ms = sum(
            progress.durationMs["triggerExecution"] for progress in batches
        )

        now = time.time_ns() // 1_000
        if not backlog:
            stage.waiting_since = None
        elif batches or stage.waiting_since is None:
            stage.waiting_since = now
        timed_out = (
            stage.waiting_since is not None
            and now - stage.waiting_since > self._stall_after
        )
        return {
            "stage": stage.name,
            "observed_at": now,
            "is_active": stage.query.isActive,
            "batches": len(batches),
            "input_messages": message_count,
            "backlog_messages": backlog,
            "messages_per_second": (
                1_000 * message_count / execution_ms if execution_ms else None
            ),
            "latest_event_time": stage.latest_event,
            "event_delay_s": stage.latest_event and (now - stage.latest_event) / SECOND,
            "state_rows": stage.state_rows,
            "state_bytes": stage.state_bytes,
            "late_drops": sum(map(_count_dropped_late_rows, batches)),
            "stalled": timed_out or not stage.query.isActive,
        }


def _count_dropped_late_rows(progress: StreamingQueryProgress) -> int:
    if TALLY in progress.observedMetrics:
        return progress.observedMetrics[TALLY]["late_rows"] or 0
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


def _record_batch_progress(
    stage: _StageMetrics, progress: StreamingQueryProgress
) -> int:
    """Update stage metrics from a finished micro-batch and return its input message count."""
    stage.state_bytes = sum(
        operator.memoryUsedBytes for operator in progress.stateOperators
    )
    if TALLY in progress.observedMetrics:
        stage.state_rows += progress.observedMetrics[TALLY]["held_change"] or 0
    else:
        stage.state_rows = sum(
            operator.numRowsTotal for operator in progress.stateOperators
        )
    event_times = (
        row.asDict().get(LATEST_EVENT_METRIC)
        for row in progress.observedMetrics.values()
    )
    stage.latest_event = max(
        filter(None, [stage.latest_event, *event_times]), default=None
    )
    message_count = 0
    for topic in stage.inputs:
        metrics = progress.observedMetrics.get(topic.metric)
        if metrics and metrics["messages"]:
            topic.read_until = max(
                metrics["newest"], topic.read_until or metrics["newest"]
            )
            message_count += metrics["messages"]
    return message_count


def start_monitored_stages(
    spark: SparkSession,
    monitor: ProgressMonitor,
    inputs: tuple[Topic, Topic, Topic],
    outputs: tuple[Topic, Topic, DocumentStore],
    run: Run,
) -> None:
    """Start the moving-statistics, z-score and load stages and register them with the monitor.

    ``inputs`` are the tick, statistics and z-score topics. ``outputs`` has one sink per stage.
    """
    ticks, statistics, scores = inputs
    stages = {
        "moving": (start_moving_stats, [ticks]),
        "zscore": (start_zscore, [ticks, statistics]),
        "load": (start_load, [scores]),
    }
    for (name, (start_stage, topics)), sink in zip(stages.items(), outputs):
        metered = monitor.meter(topics)
        monitor.watch(
            name, start_stage(spark, *metered, sink, run.stage(name)), metered
        )


def run_monitored(
    spark: SparkSession,
    ticks: Topic,
    statistics: Topic,
    scores: Topic,
    store: DocumentStore,
    table: str,
    run: Run,
    stall_after: int = STALL_TIMEOUT,
) -> None:
    """Run the moving-statistics, z-score and load stages, periodically recording their progress."""
    with ProgressMonitor(spark, table, stall_after) as monitor:
        inputs = (ticks, statistics, scores)
        outputs = (statistics, scores, store)
        start_monitored_stages(spark, monitor, inputs, outputs, run)
        await_all(monitor.queries, monitor.record)


def stream_progress_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None, num_chunks: int = 2
) -> DataFrame:
    """Replay the captured topics in chunks through all three stages and return their progress."""
    folder = resolve_output_folder(spark, output)
    stages = ("tick", "moving", "zscore")
    captured_dfs = {
        stage: read_table(spark, data_dir, f"{stage}_messages") for stage in stages
    }
    split_times = compute_split_times(captured_dfs["tick"], num_chunks)
    replayers = [
        TopicReplayer(df, f"{folder}/{name}_messages", split_times)
        for name, df in captured_dfs.items()
    ]
    outputs = (
        FolderTopic(f"{folder}/moving"),
        FolderTopic(f"{folder}/zscores"),
        ParquetDocumentStore(f"{folder}/collections"),
    )
    with ProgressMonitor(spark, f"{folder}/progress") as monitor:
        run = Run(f"{folder}/checkpoint", trigger=SECOND // 10)
        start_monitored_stages(
            spark,
            monitor,
            tuple(replayer.topic for replayer in replayers),
            outputs,
            run,
        )
        for chunk_index in range(num_chunks):
            for replayer in replayers:
                replayer.deliver(chunk_index)
            monitor.record()
            for query in monitor.queries:
                await_caught_up(query)
            monitor.record()
    return monitor.history()
