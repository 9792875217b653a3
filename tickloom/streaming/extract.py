"""Extract stage: convert raw poll responses to tick messages."""

import logging
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickloom.sources.messages import (
    POLL_OUTCOMES,
    TICK_PAYLOAD_SCHEMA,
    TICK_PRECISION,
    decode_responses,
    encode_tick_message,
    with_parsed_payload,
)
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.topics import FolderTopic, Topic, get_captured_topic
from tickloom.streaming.progress import BatchListener
from tickloom.streaming.runtime import Run, await_all

_METRICS_NAME = "poll_outcomes"
_log = logging.getLogger(__name__)


def start_extract(
    spark: SparkSession,
    responses: Topic,
    ticks: Topic,
    run: Run,
    precision: int = TICK_PRECISION,
) -> StreamingQuery:
    """Publish a tick per valid response, stamped with its request time floored to ``precision``.

    Failed responses are skipped and counted by cause in each micro-batch's observed metrics.
    """
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in POLL_OUTCOMES
    ]
    decoded_df = decode_responses(run.read(spark, responses), precision)
    observed_df = decoded_df.select("symbol", "price", "event_time", "outcome").observe(
        _METRICS_NAME, *outcome_counts
    )
    return run.publish(
        observed_df.filter("outcome = 'tick'").select(*encode_tick_message()), ticks
    )


@contextmanager
def extracting(
    spark: SparkSession,
    responses: Topic,
    ticks: Topic,
    run: Run,
    precision: int = TICK_PRECISION,
) -> Iterator[tuple[StreamingQuery, Counter]]:
    """Run the extract stage for the duration of a ``with`` block, logging skipped response counts.

    Yields the query and the totals per outcome. The totals are final only after the block exits.
    """
    totals = Counter()

    def record_outcomes(progress: StreamingQueryProgress) -> None:
        if progress.name == run.checkpoint:
            outcome_counts = progress.observedMetrics[_METRICS_NAME].asDict()
            totals.update(outcome_counts)
            tick_count = outcome_counts.pop("tick")
            if any(outcome_counts.values()):
                _log.warning(
                    "batch %d: %d ticks, skipped %s",
                    progress.batchId,
                    tick_count,
                    outcome_counts,
                )

    with BatchListener(spark, record_outcomes) as listener:
        query = start_extract(spark, responses, ticks, run, precision)
        try:
            yield query, totals
        finally:
            query.stop()
            listener.flush(query)


def run_extract(
    spark: SparkSession,
    responses: Topic,
    ticks: Topic,
    run: Run,
    precision: int = TICK_PRECISION,
) -> Counter:
    """Run the extract stage until it ends, logging failures, and return the totals per outcome."""
    with extracting(spark, responses, ticks, run, precision) as (query, totals):
        await_all([query])
    return totals


def extract_ticks_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the captured poll responses to tick messages, and return their payloads."""
    folder = resolve_output_folder(spark, output)
    ticks = FolderTopic(f"{folder}/ticks")
    run_extract(
        spark,
        get_captured_topic(data_dir, "poll_responses"),
        ticks,
        Run.backlog(folder),
    )
    return with_parsed_payload(ticks.read(spark), TICK_PAYLOAD_SCHEMA).select(
        "payload.*"
    )
