"""Streaming query lifecycle: checkpoints, triggers, watermarks and draining."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.times import SECOND, format_interval
from tickloom.operators.groups import SHUFFLE_PARTITIONS, task_count
from tickloom.session import runs_locally, session_settings
from tickloom.sources.files import Location
from tickloom.sources.scratch import scratch_scope
from tickloom.sources.topics import Topic

DEFAULT_TRIGGER = 10 * SECOND
# Observed metric holding a micro-batch's maximum event time, in epoch microseconds.
LATEST_EVENT_METRIC = "latest_event_us"

_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"
# On a cluster, keep state off-heap so that a long backlog cannot exhaust executor memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BUCKETS_PER_TASK = 8

# Sentinel timestamp, in epoch seconds, later than any timestamp a message can contain.
_MAX_TIMESTAMP = 300_000_000_000


@dataclass(frozen=True)
class MicroBatchId:
    """A micro-batch's query ID and batch ID. Both are stable when it is retried after a restart."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number}"


@dataclass(frozen=True)
class Run:
    """Checkpoint location and execution mode of a streaming query.

    With a ``trigger``, the query runs until stopped. Without one, it processes the available input
    and terminates, leaving buffered state in the checkpoint for the next run. ``drain`` signals
    the end of input, so that all buffered state is flushed as well.
    """

    checkpoint: str
    trigger: int | None = DEFAULT_TRIGGER
    drain: bool = False

    def __post_init__(self):
        if self.drain and self.trigger is not None:
            raise ValueError("a run that drains has an end, so it takes no trigger")

    @classmethod
    def backlog(cls, folder: str, drain: bool = False) -> "Run":
        """Create an ``availableNow`` run with its checkpoint under ``folder``."""
        return cls(f"{folder}/checkpoint", trigger=None, drain=drain)

    def stage(self, name: str) -> "Run":
        """Return a copy of this run with a separate checkpoint for the named stage."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def read(self, spark: SparkSession, topic: Topic) -> DataFrame:
        """Read a topic as a stream.

        A drain reads all remaining input in one micro-batch, as rows in later ones would be late.
        """
        return topic.read_stream(
            spark, limit_batches=not self.drain, live=self.trigger is not None
        )

    def lanes(self, spark: SparkSession) -> int:
        """Return the number of state hash buckets: a few per task, fixed across restarts."""
        bucket_count_dir = Location(spark, f"{self.checkpoint}/lanes")
        if not bucket_count_dir.names():
            (
                bucket_count_dir / str(_BUCKETS_PER_TASK * task_count(spark))
            ).make_folder()
        return int(bucket_count_dir.names()[0])

    def watermarked(self, df: DataFrame, time_col: str, lateness: int) -> DataFrame:
        """Add a watermark to ``df`` that advances past all event times when the run drains.

        A sentinel row with the maximum timestamp is unioned into the stream to advance the
        watermark, then filtered out downstream of the watermark operator.
        """
        max_timestamp = F.timestamp_seconds(F.lit(_MAX_TIMESTAMP))
        sentinel_df = self._drain_signal(df.sparkSession).select(
            max_timestamp.alias(time_col)
        )
        unioned_df = df.unionByName(sentinel_df, allowMissingColumns=True)
        watermarked_df = unioned_df.withWatermark(
            time_col, format_interval(lateness)
        ).filter(F.col(time_col) < max_timestamp)
        # observe() also blocks pushdown of later filters, which could stall the watermark.
        max_event_time = F.max(F.unix_micros(time_col)).alias(LATEST_EVENT_METRIC)
        return watermarked_df.observe(f"watermark-{uuid.uuid4().hex}", max_event_time)

    def publish(
        self,
        df: DataFrame,
        topic: Topic,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Start appending a stream to a topic, applying ``transform`` to each micro-batch."""

        def write_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
            topic.publish(transform(batch_df), str(batch_id))

        topic.create(df.sparkSession)
        return self.for_each_batch(df, write_batch)

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, MicroBatchId], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``.

        ``write_batch`` must be idempotent, because a micro-batch can be retried.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope():
                write_batch(batch_df, MicroBatchId(query_id, batch_id))

        writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self._start(df.sparkSession, writer)

    def _drain_signal(self, spark: SparkSession) -> DataFrame:
        """Return a file stream from the checkpoint that is empty until a drain adds one row."""
        signal_dir = Location(spark, f"{self.checkpoint}/signals")
        signal_dir.make_folder()
        is_drained = (signal_dir / "drain").exists()
        if is_drained and not self.drain:
            raise ValueError(
                f"{self.checkpoint} has been drained, so all new input would be late"
            )
        if self.drain and not is_drained:
            (signal_dir / "drain").write_text("drain\n")
        elif (
            self.trigger is None
            and Location(spark, f"{self.checkpoint}/commits").exists()
        ):
            # Force a micro-batch with a new file. Otherwise, results finalized by the previous
            # run's last watermark would not be emitted.
            (signal_dir / f"resume-{uuid.uuid4().hex}").write_text("")
        return spark.readStream.text(signal_dir.path)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, named after its checkpoint. Without a trigger, await its termination."""
        writer = writer.queryName(self.checkpoint).option(
            "checkpointLocation", self.checkpoint
        )
        if self.trigger is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.trigger))
        with session_settings(spark, _get_stream_defaults(spark, self.checkpoint)):
            query = writer.start()
        if self.trigger is None:
            await_all([query])
        return query


def _get_stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return defaults for the streaming config keys that are not set on the session."""
    defaults = {
        SHUFFLE_PARTITIONS: str(task_count(spark)),
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if not runs_locally(spark):
        defaults |= STATE_ON_DISK
    if Location(spark, checkpoint).is_mounted():
        # On mounted file systems, the default manager spawns several shell commands per rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def await_all(
    queries: Iterable[StreamingQuery],
    report: Callable[[], None] = lambda: None,
    report_interval: int = 30 * SECOND,
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``report`` is called periodically while waiting, and once more on success or failure.
    """
    running, last_report_time = list(queries), monotonic()
    try:
        while running := [query for query in running if not query.awaitTermination(1)]:
            if monotonic() - last_report_time >= report_interval / SECOND:
                report()
                last_report_time = monotonic()
    finally:
        stop_all(running)
        report()


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    """Stop the queries. Each can be resumed from its checkpoint."""
    for query in queries:
        query.stop()


def await_caught_up(query: StreamingQuery) -> None:
    """Wait until a live query has processed everything that was published before this call.

    Waits twice to avoid a race: a source poll that began before this call can satisfy the first
    wait, but not the second.
    """
    query.processAllAvailable()
    query.processAllAvailable()
