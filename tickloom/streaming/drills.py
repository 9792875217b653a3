"""Operational drills that replay captured topics in chunks, in their original arrival order.

Processing a backlog all at once hides timing-dependent behavior. These runs show how a restart or
a late tick affects the published results before it happens in production.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal
from tickloom.horizons import STANDARD
from tickloom.operators.sliding import unpivot_horizons
from tickloom.sources.files import ManagedFolder
from tickloom.sources.messages import (
    MISSING_SENTINEL,
    decode_moving,
    decode_ticks,
    decode_score_entries,
    explode_windows,
)
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.tables import ENVELOPE_SCHEMA, read_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.moving import aggregate_closed_windows, start_moving_stats
from tickloom.streaming.progress import await_input
from tickloom.streaming.runtime import DEFAULT_TRIGGER, Run
from tickloom.streaming.zscore import settled_instants, zscore_messages

RESTART_AT = "2024-09-04T12:00:00Z"


class TopicReplayer:
    """Replay captured messages into a new folder topic, in chunks split by arrival time.

    A drill must start from a clean state, so an existing folder is rejected.
    """

    def __init__(
        self, messages_df: DataFrame, path: str, split_times: Sequence[Column]
    ):
        self._messages = messages_df
        self._cuts = split_times
        self.topic = FolderTopic(ManagedFolder(messages_df.sparkSession, path).path)

    def piece(self, index: int) -> DataFrame:
        """Return the chunk of messages logged between split times ``index - 1`` and ``index``."""
        messages_df = self._messages
        if index > 0:
            messages_df = messages_df.filter(
                F.col("logged_at") >= self._cuts[index - 1]
            )
        if index < len(self._cuts):
            messages_df = messages_df.filter(F.col("logged_at") < self._cuts[index])
        return messages_df

    def deliver(self, index: int) -> None:
        """Publish one chunk to the topic."""
        self.topic.publish(self.piece(index), f"piece-{index}")


def compute_split_times(messages_df: DataFrame, pieces: int) -> list[Column]:
    """Return the arrival times that split the messages into chunks of roughly equal size."""
    arrivals_df = messages_df.select(F.unix_seconds("logged_at").alias("second"))
    quantiles = arrivals_df.approxQuantile(
        "second", [i / pieces for i in range(1, pieces)], 0.001
    )
    return [
        F.timestamp_seconds(F.lit(seconds))
        for seconds in quantiles or [0] * (pieces - 1)
    ]


def _replay_with_restart(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    tables: Sequence[str],
    restart_at: str,
) -> Iterator[tuple[int, list[DataFrame]]]:
    """Replay the pre-restart messages, then the rest, yielding each run's number and streams."""
    replayers = [
        TopicReplayer(
            read_table(spark, data_dir, name),
            f"{folder}/{name}",
            [timestamp_literal(restart_at)],
        )
        for name in tables
    ]
    for run_number in (1, 2):
        for replayer in replayers:
            replayer.deliver(run_number - 1)
        yield run_number, [replayer.topic.read_stream(spark) for replayer in replayers]


def moving_stats_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    restart_at: str = RESTART_AT,
) -> DataFrame:
    """Restart the moving statistics stage, and return each window with the run that closed it.

    Open windows keep their state across the restart. Published ones are never updated or re-emitted.
    """
    folder = resolve_output_folder(spark, output)
    run = Run.backlog(folder)
    for run_number, (ticks_df,) in _replay_with_restart(
        spark, data_dir, folder, ["tick_messages"], restart_at
    ):
        closed_df = aggregate_closed_windows(decode_ticks(ticks_df), run)
        windows_df = closed_df.withColumn("closed_in_run", F.lit(run_number))
        windows_topic = FolderTopic(f"{folder}/windows", windows_df.schema)
        run.publish(windows_df, windows_topic)
    entries = unpivot_horizons(
        STANDARD, tick_count="count", avg_price="avg", std_price="std"
    )
    return (
        windows_topic.read(spark)
        .select("*", entries)
        .fillna({"std_price": MISSING_SENTINEL})
        .select(
            "symbol",
            "window_end",
            "window_label",
            "closed_in_run",
            "tick_count",
            "avg_price",
            "std_price",
        )
    )


def zscore_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    restart_at: str = RESTART_AT,
) -> DataFrame:
    """Restart the z-score stage, and return each score with the run that published it.

    Buffered ticks still join their statistics after the restart. Rows too late by then are dropped.
    """
    folder = resolve_output_folder(spark, output)
    run = Run.backlog(folder)
    scores = FolderTopic(
        f"{folder}/zscores", f"{ENVELOPE_SCHEMA}, published_in_run int"
    )
    tables = ["tick_messages", "moving_messages"]

    def encode_with_run_number(run_number: int, finalized_df: DataFrame) -> DataFrame:
        return zscore_messages(finalized_df).withColumn(
            "published_in_run", F.lit(run_number)
        )

    for run_number, (ticks_df, statistics_df) in _replay_with_restart(
        spark, data_dir, folder, tables, restart_at
    ):
        finalized_df = settled_instants(decode_ticks(ticks_df), statistics_df, run)
        run.publish(finalized_df, scores, partial(encode_with_run_number, run_number))
    return decode_score_entries(scores.read(spark), "published_in_run")


def moving_stats_live_lateness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pieces: int = 3,
    trigger: int = DEFAULT_TRIGGER,
) -> DataFrame:
    """Replay the captured ticks through the live moving statistics stage, and return its output.

    Each trigger (every 10 seconds by default) reads the next chunk. A tick that arrives in a later
    chunk than its event time implies is excluded only from windows that earlier chunks have closed.
    """
    folder = resolve_output_folder(spark, output)
    messages_df = read_table(spark, data_dir, "tick_messages")
    replayer = TopicReplayer(
        messages_df, f"{folder}/ticks", compute_split_times(messages_df, pieces)
    )
    statistics = FolderTopic(f"{folder}/moving")
    live_run = Run(f"{folder}/checkpoint", trigger)
    replayer.deliver(0)
    query = start_moving_stats(spark, replayer.topic, statistics, live_run)
    try:
        last_batch = await_input(query, replayer.piece(0).count())
        for index in range(1, pieces):
            replayer.deliver(index)
            last_batch = await_input(
                query, replayer.piece(index).count(), after=last_batch
            )
    finally:
        query.stop()
    # Flush the windows closed by the last chunk without waiting for another trigger.
    start_moving_stats(
        spark, replayer.topic, statistics, replace(live_run, trigger=None)
    )
    return explode_windows(decode_moving(statistics.read(spark)))
