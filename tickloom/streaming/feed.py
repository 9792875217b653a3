"""Streaming queries that deduplicate and sessionize the tick feed and rank its top movers."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.scores import change_bp, round_score
from tickloom.functions.times import MINUTE, format_interval
from tickloom.horizons import MAX_SILENCE, TICK_LATENESS
from tickloom.operators.arrays import combine_locally
from tickloom.operators.resampling import first_price, last_price
from tickloom.sources.messages import decode_ticks, encode_tick_message
from tickloom.sources.scratch import resolve_output_folder, persisted
from tickloom.sources.tables import filter_valid_ticks
from tickloom.sources.topics import FolderTopic, Topic, get_captured_topic
from tickloom.streaming.runtime import MicroBatchId, Run

_TICK_COLUMNS = ["symbol", "event_time", "price"]
_SESSION_SCHEMA = (
    "symbol string, first_time timestamp, last_time timestamp, tick_count bigint,"
    " min_price double, max_price double"
)
_MOVER_SCHEMA = (
    "minute_start timestamp, place int, symbol string, open_price double, close_price double,"
    " change_bp double"
)


def _read_valid_ticks(spark: SparkSession, ticks: Topic, run: Run) -> DataFrame:
    return filter_valid_ticks(decode_ticks(run.read(spark, ticks))).select(
        "msg_offset", *_TICK_COLUMNS
    )


def start_dedup(
    spark: SparkSession,
    ticks: Topic,
    distinct_ticks: Topic,
    run: Run,
    lateness: int = TICK_LATENESS,
) -> StreamingQuery:
    """Publish deduplicated tick messages, retaining deduplication state for ``lateness``."""

    def deduplicate(table: pa.Table) -> pa.Table:
        return table.group_by(_TICK_COLUMNS, use_threads=False).aggregate([])

    valid_df = _read_valid_ticks(spark, ticks, run).select(*_TICK_COLUMNS)
    watermarked_df = run.watermarked(
        combine_locally(valid_df, deduplicate, valid_df.schema), "event_time", lateness
    )
    return run.publish(
        watermarked_df.dropDuplicates(_TICK_COLUMNS).select(*encode_tick_message()),
        distinct_ticks,
    )


def tick_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the captured tick topic, and return the distinct ticks."""
    folder = resolve_output_folder(spark, output)
    distinct_ticks = FolderTopic(f"{folder}/ticks")
    ticks = get_captured_topic(data_dir, "tick_messages")
    start_dedup(spark, ticks, distinct_ticks, Run.backlog(folder))
    return decode_ticks(distinct_ticks.read(spark)).select(*_TICK_COLUMNS)


def start_sessions(
    spark: SparkSession,
    ticks: Topic,
    sessions: Topic,
    run: Run,
    max_silence: int = MAX_SILENCE,
    lateness: int = TICK_LATENESS,
) -> StreamingQuery:
    """Publish each symbol's session windows as they close, using ``max_silence`` as the gap."""
    sessions_df = (
        run.watermarked(_read_valid_ticks(spark, ticks, run), "event_time", lateness)
        .groupBy("symbol", F.session_window("event_time", format_interval(max_silence)))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("tick_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    return run.publish(sessions_df.drop("session_window"), sessions)


def feed_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the captured ticks by symbol, and return the closed sessions."""
    folder = resolve_output_folder(spark, output)
    sessions = FolderTopic(f"{folder}/sessions", _SESSION_SCHEMA)
    start_sessions(
        spark,
        get_captured_topic(data_dir, "tick_messages"),
        sessions,
        Run.backlog(folder),
    )
    return sessions.read(spark)


def start_top_movers(
    spark: SparkSession,
    ticks: Topic,
    rankings: Topic,
    run: Run,
    places: int = 5,
    lateness: int = TICK_LATENESS,
) -> StreamingQuery:
    """Publish the symbols with the largest price moves in each closed one-minute window.

    The watermark closes a window for all symbols in the same micro-batch, so ranking is per batch.
    """

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        rank_window = Window.partitionBy("minute_start").orderBy(
            -round_score(F.abs("change_bp")), "symbol"
        )
        with persisted(batch) as cached_df:
            ranked_df = cached_df.withColumn("place", F.row_number().over(rank_window))
            rankings.publish(ranked_df.filter(F.col("place") <= places), str(batch_id))

    price_changes_df = (
        run.watermarked(_read_valid_ticks(spark, ticks, run), "event_time", lateness)
        .groupBy("symbol", F.window("event_time", format_interval(MINUTE)))
        .agg(
            first_price("msg_offset").alias("open_price"),
            last_price("msg_offset").alias("close_price"),
            F.count("*").alias("ticks"),
        )
        .filter("ticks >= 2")
        .selectExpr(
            "window.start AS minute_start", "symbol", "open_price", "close_price"
        )
        .withColumn("change_bp", change_bp("open_price", "close_price"))
    )
    return run.for_each_batch(price_changes_df, write_batch)


def top_movers_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the top five movers per minute in the captured ticks, and return the rankings."""
    folder = resolve_output_folder(spark, output)
    rankings = FolderTopic(f"{folder}/rankings", _MOVER_SCHEMA)
    ticks = get_captured_topic(data_dir, "tick_messages")
    start_top_movers(spark, ticks, rankings, Run.backlog(folder))
    return rankings.read(spark)
