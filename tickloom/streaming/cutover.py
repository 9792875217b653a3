"""Backfill a deployment from the archive, then cut over to the live topic without gaps.

A single batch job computes the scores before the cutover. The streaming windows are then seeded
with the archive's last ticks, so even the first live score is based on a full hour of data.
The first run records the cutover time in the checkpoint, because the archive keeps growing.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import floor_time, shift_time
from tickloom.horizons import STANDARD, Horizons
from tickloom.operators.sliding import unpivot_horizons
from tickloom.plans.scoring.history import grid_scores
from tickloom.sources.documents import (
    COLLECTION_PREFIX,
    DocumentStore,
    ParquetDocumentStore,
)
from tickloom.sources.files import Location
from tickloom.sources.messages import decode_ticks, encode_moving_message
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.tables import (
    SCHEMAS,
    drop_null_keys,
    get_table_path,
    filter_valid_ticks,
)
from tickloom.sources.topics import FolderTopic, Topic, get_captured_topic
from tickloom.streaming.load import start_load
from tickloom.streaming.moving import aggregate_closed_windows
from tickloom.streaming.runtime import Run, await_all, stop_all
from tickloom.streaming.zscore import settled_instants, zscore_messages

_TICK_COLUMNS = ["symbol", "event_time", "price"]
# Cutover time for an empty archive, in epoch microseconds. Precedes any possible message timestamp.
_MIN_TIMESTAMP = -63_000_000_000_000_000


def run_cutover(
    spark: SparkSession,
    archive: str,
    ticks: Topic,
    statistics: Topic,
    scores: Topic,
    store: DocumentStore,
    run: Run,
    horizons: Horizons = STANDARD,
    prefix: str | None = None,
) -> None:
    """Backfill the collections from the archive, then keep them up to date from the tick topic.

    The job can be stopped at any point and restarted from the same checkpoint.
    """
    store = store if prefix is None else replace(store, prefix=prefix)
    archive_df = drop_null_keys(
        spark.read.schema(SCHEMAS["price_ticks"]).parquet(archive)
    ).select(_TICK_COLUMNS)
    cutover, warmup_topic = _backfill_archive(
        archive_df, store, run.stage("archive").checkpoint, horizons
    )

    def read_live_ticks() -> DataFrame:
        decoded_df = decode_ticks(run.read(spark, ticks))
        return decoded_df.filter(F.col("event_time") >= cutover).select(_TICK_COLUMNS)

    moving_run, zscore_run, load_run = map(run.stage, ("moving", "zscore", "load"))
    windows_df = aggregate_closed_windows(
        read_live_ticks().union(warmup_topic.read_stream(spark)), moving_run, horizons
    )
    full_windows_df = windows_df.filter(F.col("window_end") >= cutover).select(
        *encode_moving_message(horizons.labels)
    )
    queries = [moving_run.publish(full_windows_df, statistics)]
    try:
        inputs = read_live_ticks(), run.read(spark, statistics)
        finalized_df = settled_instants(*inputs, zscore_run, horizons.slide)
        queries.append(zscore_run.publish(finalized_df, scores, zscore_messages))
        queries.append(start_load(spark, scores, store, load_run, horizons.labels))
        await_all(queries)
    finally:
        stop_all(queries)


def _backfill_archive(
    archive_df: DataFrame,
    store: DocumentStore,
    checkpoint_path: str,
    horizons: Horizons,
) -> tuple[Column, FolderTopic]:
    """Run the backfill unless already complete, and return the cutover time and warm-up topic."""
    checkpoint_dir = Location(archive_df.sparkSession, checkpoint_path)
    cutover_dir = checkpoint_dir / "cutover"
    warmup_topic = FolderTopic(f"{checkpoint_path}/last_ticks", archive_df.schema)
    if not cutover_dir.names():
        latest_boundary = F.unix_micros(floor_time(F.max("event_time"), horizons.slide))
        (cutover_micros,) = archive_df.agg(
            F.coalesce(latest_boundary, F.lit(_MIN_TIMESTAMP))
        ).first()
        (cutover_dir / str(cutover_micros)).make_folder()
    (cutover_micros,) = cutover_dir.names()
    cutover = F.timestamp_micros(F.lit(int(cutover_micros)))
    batch_id = f"archive-{cutover_micros}"

    if not checkpoint_dir.is_complete():
        history_df = archive_df.filter(F.col("event_time") < cutover)
        entries = unpivot_horizons(horizons, zscore_price="z")
        scores_df = grid_scores(history_df, horizons).select(
            "symbol", "event_time", entries
        )
        store.append(scores_df, horizons.labels, batch_id)
        in_warmup_period = F.col("event_time") >= shift_time(
            cutover, -horizons.longest.duration
        )
        warmup_topic.publish(
            filter_valid_ticks(history_df).filter(in_warmup_period), batch_id
        )
        checkpoint_dir.mark_complete()
    return cutover, warmup_topic


def archive_to_live_cutover(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = COLLECTION_PREFIX,
) -> DataFrame:
    """Score the archive, cut over to the captured tick topic, and return the stored documents."""
    folder = resolve_output_folder(spark, output)
    sources = get_table_path(data_dir, "price_ticks"), get_captured_topic(
        data_dir, "tick_messages"
    )
    topics = (FolderTopic(f"{folder}/{name}") for name in ("moving", "zscores"))
    store = ParquetDocumentStore(f"{folder}/collections", prefix)
    run_cutover(spark, *sources, *topics, store, Run.backlog(folder, drain=True))
    return store.read(spark).select(
        "symbol", "event_time", "window_label", "zscore_price"
    )
