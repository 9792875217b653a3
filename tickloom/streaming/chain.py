"""End-to-end streaming pipeline from raw poll responses to the document collections."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.horizons import STANDARD, Horizons
from tickloom.sources.documents import DocumentStore, ParquetDocumentStore
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.topics import FolderTopic, Topic, get_captured_topic
from tickloom.streaming.extract import extracting
from tickloom.streaming.load import start_load
from tickloom.streaming.moving import start_moving_stats
from tickloom.streaming.runtime import Run, await_all, stop_all
from tickloom.streaming.zscore import start_zscore


def run_chain(
    spark: SparkSession,
    responses: Topic,
    ticks: Topic,
    statistics: Topic,
    scores: Topic,
    store: DocumentStore,
    run: Run,
    horizons: Horizons = STANDARD,
) -> None:
    """Run the extract, moving statistics, z-score and load stages, each with its own checkpoint.

    Live stages run concurrently. With bounded input they run sequentially, so each reads the
    complete upstream output. If any stage fails, all are stopped and the error is propagated.
    """
    with extracting(spark, responses, ticks, run.stage("extract")) as (
        extract_query,
        _,
    ):
        queries = [extract_query]
        try:
            moving_run, zscore_run, load_run = map(
                run.stage, ("moving", "zscore", "load")
            )
            queries.append(
                start_moving_stats(spark, ticks, statistics, moving_run, horizons)
            )
            queries.append(
                start_zscore(
                    spark, ticks, statistics, scores, zscore_run, horizons.slide
                )
            )
            queries.append(start_load(spark, scores, store, load_run, horizons.labels))
            await_all(queries)
        finally:
            stop_all(queries)


def polls_to_collections_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the captured poll responses and return the stored documents."""
    output_dir = resolve_output_folder(spark, output)
    topics = (
        FolderTopic(f"{output_dir}/{name}") for name in ("ticks", "moving", "zscores")
    )
    store = ParquetDocumentStore(f"{output_dir}/collections")
    responses = get_captured_topic(data_dir, "poll_responses")
    run_chain(spark, responses, *topics, store, Run.backlog(output_dir, drain=True))
    return store.read(spark).select(
        "symbol", "event_time", "window_label", "zscore_price"
    )
