"""Collector poll metrics, feed gap detection and backfill from the standby collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    micros_between,
    period_index,
    seconds_between,
)
from tickloom.horizons import MAX_SILENCE
from tickloom.operators.ordering import with_preceding_max
from tickloom.sources.messages import (
    decode_responses,
    decode_ticks,
    encode_tick_message,
)
from tickloom.sources.scratch import materialize, resolve_output_folder
from tickloom.sources.tables import read_payloads, filter_valid_ticks
from tickloom.sources.topics import FolderTopic

_OUTCOME_COUNTS = {
    "no_answer": "no_answer",
    "http_error": "http_errors",
    "bad_body": "bad_bodies",
    "tick": "ticks",
}
_GAP_COLUMNS = ["symbol", "gap_start", "gap_end"]


def summarise_polls(responses: DataFrame) -> DataFrame:
    """Aggregate poll outcome counts and latency per requested symbol and minute."""
    minute_start = floor_time("requested_at", MINUTE).alias("minute_start")
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(name)
        for outcome, name in _OUTCOME_COUNTS.items()
    ]
    return (
        decode_responses(responses)
        .select("poll_id", "requested_symbol", minute_start, "outcome", "latency_ms")
        .distinct()
        .groupBy("requested_symbol", "minute_start")
        .agg(
            F.count("*").alias("polls"),
            *outcome_counts,
            F.avg("latency_ms").alias("avg_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful polls, failures by cause and service latency."""
    return summarise_polls(read_payloads(spark, data_dir, "poll_responses"))


def _with_preceding_symbol_max(df: DataFrame, **exprs: str) -> DataFrame:
    """Add each named expression's maximum over the symbol's preceding rows by ``event_time``."""
    bucketed = df.withColumn("hour", period_index("event_time", HOUR))
    columns = {name: F.expr(expr) for name, expr in exprs.items()}
    return with_preceding_max(
        bucketed, columns, keys=["symbol"], chunk=["hour"], order=["event_time"]
    )


def find_gaps(ticks: DataFrame, max_gap: int = MAX_SILENCE) -> DataFrame:
    """Find consecutive tick timestamps per symbol that are more than ``max_gap`` apart.

    Such a gap cannot fit inside a time bucket of length ``max_gap``, so only the first and last
    timestamps of each bucket are needed.
    """
    bucket_bounds = materialize(
        ticks.groupBy(
            "symbol", period_index("event_time", max_gap).alias("period")
        ).agg(
            F.min("event_time").alias("event_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    return (
        _with_preceding_symbol_max(bucket_bounds, gap_start="last_time")
        .filter(micros_between("gap_start", "event_time") > max_gap)
        .selectExpr("symbol", "gap_start", "event_time AS gap_end")
    )


def fill_gaps(gaps: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per standby tick inside each gap, plus one for the end of the gap.

    Each row has the gap columns, ``event_time``, ``price`` and ``step_s``, the seconds since the
    previous tick. The price is null in the row for the end of the gap.
    """
    standby_ticks = filter_valid_ticks(
        decode_responses(responses).filter("outcome = 'tick'")
    )
    gap_boundaries = gaps.selectExpr(
        "symbol",
        "stack(2, gap_start, struct(gap_start, gap_end), gap_end, NULL) AS (event_time, opens)",
    )
    timeline = materialize(
        standby_ticks.select("symbol", "event_time", "price", "poll_id")
        .unionByName(gap_boundaries, allowMissingColumns=True)
        .groupBy("symbol", "event_time")
        .agg(F.min_by("price", "poll_id").alias("price"), F.max("opens").alias("opens"))
    )
    return (
        _with_preceding_symbol_max(timeline, gap="opens", previous_time="event_time")
        .filter("event_time <= gap.gap_end")
        .select(
            "symbol",
            "gap.*",
            "event_time",
            F.expr("IF(event_time < gap.gap_end, price, NULL) AS price"),
            seconds_between("previous_time", "event_time").alias("step_s"),
        )
    )


def feed_gap_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find outages in the tick topic and publish the standby collector's ticks to backfill them.

    Rerunning with the same output folder only appends ticks whose symbol and timestamp are missing.
    """
    gaps = find_gaps(
        filter_valid_ticks(
            decode_ticks(read_payloads(spark, data_dir, "tick_messages"))
        )
    )
    filled_gaps = materialize(
        fill_gaps(gaps, read_payloads(spark, data_dir, "poll_responses"))
    )
    backfill_messages = filled_gaps.filter("price IS NOT NULL").select(
        "event_time", *encode_tick_message()
    )
    topic = FolderTopic(resolve_output_folder(spark, output), backfill_messages.schema)
    topic.publish_missing(backfill_messages, ["msg_key", "event_time"])
    return filled_gaps.groupBy(*_GAP_COLUMNS).agg(
        F.count("price").alias("filled_ticks"),
        F.avg("price").alias("filled_avg_price"),
        F.max("step_s").alias("longest_left_s"),
    )
