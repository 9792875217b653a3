"""Message latency and the data loss caused by a given watermark delay.

The ``front`` column holds the maximum event time of all previously received ticks, across all
symbols. A streaming query derives its watermark from this value.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import (
    MINUTE,
    SECOND,
    floor_time,
    micros_between,
    period_index,
    seconds_between,
    shift_time,
)
from tickloom.horizons import STANDARD, STANDARD_SLIDE, TICK_LATENESS, Horizons
from tickloom.operators.ordering import partition_by_range, with_preceding_max
from tickloom.sources.messages import decode_header, decode_ticks
from tickloom.sources.scratch import persisted
from tickloom.sources.tables import archived_ticks, read_payloads, filter_valid_ticks

AUDITED_HORIZONS = Horizons.parse(["30s", "5m", "1h"], STANDARD_SLIDE)
CANDIDATE_DELAYS_S = (0, 1, 2, 5, 10, 30, 60, 120, 600)

_DELAY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
_STAGE_DECODERS = {
    "tick": decode_ticks,
    "moving": decode_header,
    "zscore": decode_header,
}


def with_max_event_time(ticks: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    """Add ``front``, the maximum event time of earlier arrivals (null for the first tick)."""
    partitioned = partition_by_range(ticks, arrival_order)
    return with_preceding_max(
        partitioned,
        {"front": F.col("event_time")},
        keys=[],
        chunk=["part"],
        order=["row_id"],
    )


def late_ticks(
    messages: DataFrame,
    horizons: Horizons = AUDITED_HORIZONS,
    lateness: int = TICK_LATENESS,
) -> DataFrame:
    """Return ticks more than ``lateness`` behind ``front``, with their missed window counts."""
    ticks = filter_valid_ticks(decode_ticks(messages)).select(
        "msg_offset", "symbol", "event_time"
    )
    closed_window_count = period_index(
        shift_time("front", -lateness), horizons.slide
    ) - period_index("event_time", horizons.slide)
    missed_counts = [
        F.least(closed_window_count, F.lit(horizon.slots))
        .cast("int")
        .alias(f"missed_{horizon.label}")
        for horizon in horizons
    ]
    # Persist because the ticks are read twice: to compute range bounds, then to write partitions.
    with persisted(ticks):
        ticks_with_max_time = with_max_event_time(ticks, ["msg_offset"])
    return ticks_with_max_time.filter(
        micros_between("event_time", "front") > lateness
    ).select(
        *ticks.columns,
        seconds_between("event_time", "front").alias("lateness_s"),
        *missed_counts,
    )


def late_tick_audit(
    spark: SparkSession,
    data_dir: str,
    horizons: Horizons = AUDITED_HORIZONS,
    lateness: int = TICK_LATENESS,
) -> DataFrame:
    """List late tick messages and how many of their windows had closed before they arrived."""
    return late_ticks(
        read_payloads(spark, data_dir, "tick_messages"), horizons, lateness
    )


def sweep_delays(
    ticks: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
    horizons: Horizons = STANDARD,
) -> DataFrame:
    """Count the ticks behind the watermark for each candidate delay.

    Also count those that miss at least one (``clipped_ticks``) or all (``lost_ticks``) of their
    windows for the shortest horizon.
    """

    def count_late_ticks(delay_s: int) -> Column:
        delay_us = delay_s * SECOND
        loss_threshold = delay_us + horizons.shortest.duration
        return F.expr(
            f"struct({delay_s} AS delay_s, count(*) AS ticks,"
            f" count_if(behind > {delay_us}) AS late_ticks,"
            f" count_if(slot_behind >= {delay_us + horizons.slide}) AS clipped_ticks,"
            f" count_if(slot_behind >= {loss_threshold}) AS lost_ticks)"
        )

    arrivals = ticks.select("received_at", "tick_id", "event_time")
    lags = with_max_event_time(arrivals, ["received_at", "tick_id"]).select(
        micros_between("event_time", "front").alias("behind"),
        micros_between(floor_time("event_time", horizons.slide), "front").alias(
            "slot_behind"
        ),
    )
    return lags.agg(F.array(*map(count_late_ticks, delays_s)).alias("delays")).select(
        F.inline("delays")
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many archived ticks each candidate watermark delay would have dropped."""
    return sweep_delays(archived_ticks(spark, data_dir, "received_at"))


def stage_latencies(
    topics: Mapping[str, DataFrame],
    bucket_size: int = 10 * MINUTE,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate latency percentiles per stage and arrival time bucket.

    The relative rank error is at most ``1 / accuracy``.
    """
    stage_delays = [
        _STAGE_DECODERS[stage](messages).select(
            F.lit(stage).alias("stage"),
            floor_time("logged_at", bucket_size).alias("bucket_start"),
            seconds_between("event_time", "logged_at").alias("delay_s"),
        )
        for stage, messages in topics.items()
    ]
    percentiles = F.percentile_approx(
        "delay_s", list(_DELAY_QUANTILES.values()), accuracy
    )
    return (
        reduce(lambda left, right: left.unionByName(right), stage_delays)
        .filter("delay_s IS NOT NULL")
        .groupBy("stage", "bucket_start")
        .agg(
            F.count("*").alias("message_count"),
            F.max("delay_s").alias("max_delay_s"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
        )
    )


def approx_stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay from event time to publication for each topic over time."""
    return stage_latencies(
        {
            stage: read_payloads(spark, data_dir, f"{stage}_messages")
            for stage in _STAGE_DECODERS
        }
    )
