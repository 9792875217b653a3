"""Alert on extreme z-scores, with a cooldown to suppress duplicate alerts for the same event."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.scores import is_finite
from tickloom.functions.times import MINUTE
from tickloom.horizons import STANDARD_LABELS, TICK_LATENESS
from tickloom.operators.arrays import trace_path, sort_table
from tickloom.sources.documents import SCORE_KEY
from tickloom.sources.messages import decode_zscores, explode_scores
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.tables import drop_null_keys
from tickloom.sources.topics import FolderTopic, Topic, get_captured_topic
from tickloom.streaming.runtime import Run
from tickloom.streaming.state import SeriesResult, SeriesBatch, buffer_until_due

_BREACH_SCHEMA = "msg_offset bigint, zscore_price double, suppressed_before bigint"
ALERT_SCHEMA = (
    f"symbol string, window_label string, event_time timestamp, {_BREACH_SCHEMA}"
)


def start_alerts(
    spark: SparkSession,
    scores: Topic,
    alerts: Topic,
    run: Run,
    labels: Sequence[str] = STANDARD_LABELS,
    threshold: float = 3.0,
    pause: int = 5 * MINUTE,
    lateness: int = TICK_LATENESS,
) -> StreamingQuery:
    """Start a query that alerts when an absolute z-score reaches ``threshold``.

    Each symbol and horizon alerts at most once per cooldown period (``pause``). Breaches are
    buffered until the watermark reaches them, so they are evaluated in event-time order. All
    messages advance the watermark, so an alert does not have to wait for the next breach.
    """
    messages_df = drop_null_keys(decode_zscores(run.read(spark, scores)))
    watermarked_df = run.watermarked(
        messages_df.select("msg_offset", "symbol", "event_time", "zscores"),
        "event_time",
        lateness,
    )
    breaches_df = (
        explode_scores(watermarked_df, labels)
        .filter(is_finite("zscore_price") & (F.abs("zscore_price") >= threshold))
        .selectExpr(
            *SCORE_KEY, "msg_offset", "position", "zscore_price", "1L AS breaches"
        )
    )
    integer_fields = dict.fromkeys(
        ["event_time", "msg_offset", "position", "breaches"], np.int64
    )
    alerts_df = buffer_until_due(
        breaches_df,
        series=["symbol", "window_label"],
        lanes=run.lanes(spark),
        combine=_deduplicate_breaches,
        fields={**integer_fields, "zscore_price": np.float64},
        release=partial(_raise_alerts, pause),
        output=f"event_time bigint, {_BREACH_SCHEMA}",
    )
    return run.publish(
        alerts_df.withColumn("event_time", F.timestamp_micros("event_time")), alerts
    )


def _deduplicate_breaches(breaches: pa.Table) -> pa.Table:
    """Keep the first breach per score key and sum the counts, since only the first can alert."""
    first_aggs = [
        (name, "first") for name in ("msg_offset", "position", "zscore_price")
    ]
    sorted_breaches = sort_table(breaches, ["msg_offset", "position"])
    grouped = sorted_breaches.group_by(SCORE_KEY, use_threads=False)
    return grouped.aggregate([*first_aggs, ("breaches", "sum")]).rename_columns(
        breaches.column_names
    )


def _raise_alerts(pause: int, turn: SeriesBatch) -> SeriesResult:
    """Emit alerts for breaches up to the watermark, suppressing those within a cooldown.

    The state holds the current cooldown's end time and the number of breaches it has suppressed.
    """
    breaches = turn.timely_rows()
    breaches = breaches[
        np.lexsort([breaches[n] for n in ("position", "msg_offset", "event_time")])
    ]
    due_count = breaches["event_time"].searchsorted(turn.watermark, "right")
    due = breaches[:due_count]
    pending = breaches[due_count:]

    cooldown_end, prior_suppressed = turn.memory or (0, 0)
    times = due["event_time"]
    cumulative_counts = np.append(0, due["breaches"].cumsum())
    next_indices = np.maximum(
        times.searchsorted(times + pause), np.arange(1, len(due) + 1)
    )
    alert_indices = trace_path(next_indices, start=times.searchsorted(cooldown_end))
    # Count the breaches suppressed before each alert and after the last one.
    suppressed = (
        np.diff(
            cumulative_counts[alert_indices],
            prepend=-prior_suppressed - 1,
            append=cumulative_counts[-1],
        )
        - 1
    )
    state = [
        int(times[alert_indices[-1]]) + pause if len(alert_indices) else cooldown_end,
        int(suppressed[-1]),
    ]
    output = {
        "event_time": due["event_time"][alert_indices],
        "msg_offset": due["msg_offset"][alert_indices],
        "zscore_price": due["zscore_price"][alert_indices],
        "suppressed_before": suppressed[:-1],
    }
    next_due_time = int(pending["event_time"][0]) if len(pending) else None
    return SeriesResult(output, pending, next_due_time, state)


def zscore_alerts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the alert job on the captured z-score topic and return the alerts."""
    output_dir = resolve_output_folder(spark, output)
    alerts = FolderTopic(f"{output_dir}/alerts", ALERT_SCHEMA)
    scores = get_captured_topic(data_dir, "zscore_messages")
    start_alerts(spark, scores, alerts, Run.backlog(output_dir, drain=True))
    return alerts.read(spark)
