"""Backfill recreated topics from the archive, bypassing the streaming stages.

Messages are published in event-time order, so a stream sees no late data at any batch size. Older
messages cannot be inserted before existing ones, so non-empty topics are rejected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.horizons import STANDARD, Horizons
from tickloom.operators.groups import task_count
from tickloom.operators.ordering import with_row_index
from tickloom.operators.sliding import moving_statistics
from tickloom.plans.scoring.history import grid_scores
from tickloom.sources.messages import (
    decode_moving,
    encode_moving_message,
    decode_score_entries,
    encode_tick_message,
    explode_windows,
    encode_zscore_message,
)
from tickloom.sources.scratch import materialize, resolve_output_folder
from tickloom.sources.tables import archived_ticks, read_table
from tickloom.sources.topics import FolderTopic


def _republish(messages: DataFrame, output: str | None) -> DataFrame:
    """Publish the messages to a new folder topic, and read them back."""
    spark = messages.sparkSession
    topic = FolderTopic(resolve_output_folder(spark, output), messages.schema)
    topic.fill(messages)
    return topic.read(spark)


def _sort_by_range(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort into one range partition per task. The input is read twice, first to sample the bounds."""
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *sort_columns)
    return partitioned.sortWithinPartitions(*sort_columns)


def _monotonic_offset() -> Column:
    return F.monotonically_increasing_id().alias("msg_offset")


def replay_messages(ticks: DataFrame) -> DataFrame:
    """Encode valid ticks as messages, numbering ``msg_offset`` from 0 by time, then ``tick_id``."""
    indexed = with_row_index(ticks, ["event_time", "tick_id"], "msg_offset")
    return _sort_by_range(indexed, "msg_offset").select(
        "tick_id", "msg_offset", *encode_tick_message()
    )


def tick_archive_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archived ticks, in time order, to a folder that the streaming jobs can read."""
    published = _republish(replay_messages(archived_ticks(spark, data_dir)), output)
    return published.selectExpr("tick_id", "msg_offset AS replay_offset", "msg_value")


def moving_topic_refill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizons: Horizons = STANDARD,
) -> DataFrame:
    """Publish the archive's moving statistics as messages, and return the decoded entries."""
    windows = moving_statistics(
        archived_ticks(spark, data_dir), horizons, ["avg", "std"]
    )
    ordered = _sort_by_range(materialize(windows), "window_end", "symbol")
    published = _republish(
        ordered.select(_monotonic_offset(), *encode_moving_message(horizons.labels)),
        output,
    )
    return explode_windows(decode_moving(published))


def zscore_topic_refill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizons: Horizons = STANDARD,
) -> DataFrame:
    """Publish the archive's z-scores as messages for the load stage, and return the decoded entries.

    Ticks with the same timestamp get separate messages, so message size is independent of tick volume.
    """
    scored = grid_scores(read_table(spark, data_dir, "price_ticks"), horizons)
    entries = (
        F.expr(f"struct('{h}' AS window, z_{h} AS zscore_price)")
        for h in horizons.labels
    )
    projected = scored.select(
        "tick_id", "symbol", "event_time", *(f"z_{h}" for h in horizons.labels)
    )
    ordered = _sort_by_range(materialize(projected), "event_time", "tick_id")
    with_zscores = ordered.withColumn("zscores", F.array(*entries))
    messages = with_zscores.select(_monotonic_offset(), *encode_zscore_message())
    return decode_score_entries(_republish(messages, output))
