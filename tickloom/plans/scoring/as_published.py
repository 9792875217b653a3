"""Point-in-time scoring, using only the statistics available when each tick arrived.

This is an as-of join on both event time and arrival time. It resolves the window end first and then
its version, which avoids joining ticks to every version of a window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, period_index, shift_time
from tickloom.horizons import JOIN_LATENESS, STANDARD_LABELS
from tickloom.operators.ordering import with_preceding_max
from tickloom.operators.sliding import horizon_scores
from tickloom.sources.messages import (
    decode_moving,
    decode_ticks,
    extract_statistics_columns,
)
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import drop_null_keys, read_payloads, filter_valid_ticks

_WINDOW_KEYS = ["symbol", "window_end"]
_ARRIVAL_KEYS = [*_WINDOW_KEYS, "logged_at"]


def score_as_published(
    tick_messages: DataFrame,
    moving_messages: DataFrame,
    labels: Sequence[str] = STANDARD_LABELS,
    max_age: int = JOIN_LATENESS,
) -> DataFrame:
    """Score each valid tick against the latest window within ``max_age`` logged by its arrival."""
    versions = materialize(
        drop_null_keys(decode_moving(moving_messages), "window_end")
        .filter("size(windows) > 0")
        .select(*_ARRIVAL_KEYS, "msg_offset", *extract_statistics_columns(labels))
        .withColumnRenamed("msg_offset", "moving_offset")
    )
    ticks = filter_valid_ticks(decode_ticks(tick_messages)).select(
        "msg_offset", "symbol", "event_time", "price", "logged_at"
    )
    ticks_with_window = materialize(_with_latest_window_end(ticks, versions, max_age))
    ticks_with_version = ticks_with_window.filter("NOT superseded").unionByName(
        _with_as_of_version(
            ticks_with_window.filter("superseded").drop("moving_offset"), versions
        )
    )
    # Salt the join key for ticks without statistics so they do not all shuffle to one partition.
    salted_key = F.expr(
        "struct(moving_offset, IF(moving_offset IS NULL, msg_offset, 0) AS spread)"
    )
    statistics = versions.withColumn(
        "lookup", F.expr("struct(moving_offset, 0L AS spread)")
    )
    return (
        ticks_with_version.withColumn("lookup", salted_key)
        .join(statistics.drop(*_ARRIVAL_KEYS, "moving_offset"), "lookup", "left")
        .select(
            "msg_offset",
            "symbol",
            "event_time",
            "window_end",
            "moving_offset",
            *horizon_scores(labels),
        )
    )


def _with_latest_window_end(
    ticks: DataFrame, versions: DataFrame, max_age: int
) -> DataFrame:
    """Add each tick's ``window_end`` and the ``moving_offset`` of that window's final version.

    ``superseded`` marks ticks that arrived before the final version and need an earlier one.
    """
    minute_buckets = F.sequence(
        period_index("window_end", MINUTE),
        period_index(shift_time("window_end", max_age), MINUTE),
    )
    usable_until = shift_time("window_end", max_age).alias("usable_until")
    window_struct = F.struct(
        "window_end", usable_until, "first_logged", "final_logged", "moving_offset"
    )
    # One small array per symbol and minute, bounded by the time range rather than message volume.
    candidate_windows = (
        versions.groupBy(*_WINDOW_KEYS)
        .agg(
            F.min("logged_at").alias("first_logged"),
            F.max_by("logged_at", "moving_offset").alias("final_logged"),
            F.max("moving_offset").alias("moving_offset"),
        )
        .withColumn("minute", F.explode(minute_buckets))
        .groupBy("minute", "symbol")
        .agg(F.collect_list(window_struct).alias("ends"))
    )
    eligible_windows = F.filter(
        "ends",
        lambda window: (window.first_logged <= F.col("logged_at"))
        & (window.window_end <= F.col("event_time"))
        & (window.usable_until >= F.col("event_time")),
    )
    return (
        ticks.withColumn("minute", period_index("event_time", MINUTE))
        .join(candidate_windows, ["minute", "symbol"], "left")
        .withColumn("latest", F.array_max(eligible_windows))
        .selectExpr(
            *ticks.columns,
            "latest.window_end",
            "latest.moving_offset",
            "nvl(latest.final_logged > logged_at, false) AS superseded",
        )
    )


def _with_as_of_version(ticks: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the highest ``moving_offset`` logged for each tick's window as of the tick's arrival."""
    lookup_keys = ticks.select(*_ARRIVAL_KEYS)
    arrivals = (
        versions.join(lookup_keys, _WINDOW_KEYS, "semi")
        .unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(*_ARRIVAL_KEYS)
        .agg(F.max("moving_offset").alias("arrived"))
        .withColumn("minute", period_index("logged_at", MINUTE))
    )
    running_offsets = with_preceding_max(
        arrivals,
        {"earlier": F.col("arrived")},
        keys=_WINDOW_KEYS,
        chunk=["minute"],
        order=["logged_at"],
    )
    as_of_offsets = running_offsets.selectExpr(
        *_ARRIVAL_KEYS, "greatest(arrived, earlier) AS moving_offset"
    )
    return ticks.join(as_of_offsets, _ARRIVAL_KEYS)


def zscore_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against the latest statistics that had been published when it arrived."""
    return score_as_published(
        read_payloads(spark, data_dir, "tick_messages"),
        read_payloads(spark, data_dir, "moving_messages"),
    )
