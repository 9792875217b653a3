"""Batch views of the equi-join between the tick topic and the statistics topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.scores import finite_or_null
from tickloom.functions.times import HOUR, floor_time, is_on_grid
from tickloom.horizons import STANDARD
from tickloom.sources.messages import (
    MISSING_SENTINEL,
    decode_header,
    decode_moving,
    decode_ticks,
)
from tickloom.sources.tables import drop_null_keys, read_payloads

_JOIN_KEYS = ["event_time", "symbol"]


def score_with_unmasked_sentinels(ticks: DataFrame, statistics: DataFrame) -> DataFrame:
    """Compute z-scores treating the missing-value sentinel as a number, flagged in ``from_marker``."""
    moving_stats = statistics.selectExpr(
        "symbol", "window_end AS event_time", "msg_offset AS moving_offset", "windows"
    )
    price, mean, stddev = map(
        finite_or_null, ["price", "entry.avg_price", "entry.std_price"]
    )
    # Force a sort-merge join: topics compress so well that Spark would broadcast millions of ticks.
    joined = ticks.join(moving_stats.hint("merge"), _JOIN_KEYS)
    return joined.selectExpr("*", "posexplode(windows) AS (index, entry)").select(
        F.col("msg_offset").alias("tick_offset"),
        "moving_offset",
        (F.col("index") + 1).alias("position"),
        "symbol",
        "event_time",
        F.col("entry.window").alias("window_label"),
        F.try_divide(price - mean, stddev).alias("zscore_price"),
        (mean.eqNullSafe(MISSING_SENTINEL) | stddev.eqNullSafe(MISSING_SENTINEL)).alias(
            "from_marker"
        ),
    )


def zscore_sentinel_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce legacy scores, which divide by the -1 sentinel, and flag the affected rows."""
    return score_with_unmasked_sentinels(
        decode_ticks(read_payloads(spark, data_dir, "tick_messages")),
        decode_moving(read_payloads(spark, data_dir, "moving_messages")),
    )


def join_coverage(
    ticks: DataFrame, statistics: DataFrame, slide: int = STANDARD.slide
) -> DataFrame:
    """Count each topic's matched and unmatched messages per symbol and hour.

    Both topics are counted per join key in one aggregation, which avoids fan-out from duplicates.
    """
    counts_per_key = (
        ticks.selectExpr(*_JOIN_KEYS, "1 AS tick", "0 AS stat")
        .unionByName(statistics.selectExpr(*_JOIN_KEYS, "0 AS tick", "1 AS stat"))
        .groupBy(*_JOIN_KEYS)
        .agg(F.sum("tick").alias("ticks"), F.sum("stat").alias("stats"))
        .withColumn("on_grid", is_on_grid("event_time", slide))
    )
    return counts_per_key.groupBy(
        "symbol", floor_time("event_time", HOUR).alias("hour_start")
    ).agg(
        F.expr("sum(ticks) AS ticks"),
        F.expr("sum(IF(stats > 0, ticks, 0)) AS matched_ticks"),
        F.expr("sum(IF(stats = 0 AND on_grid, ticks, 0)) AS unmatched_on_grid"),
        F.expr("sum(IF(stats = 0 AND NOT on_grid, ticks, 0)) AS unmatched_off_grid"),
        F.expr("sum(stats) AS stats"),
        F.expr("sum(IF(ticks = 0, stats, 0)) AS unmatched_stats"),
    )


def zscore_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain missing z-scores: count ticks without statistics and statistics without a tick."""
    return join_coverage(
        drop_null_keys(decode_ticks(read_payloads(spark, data_dir, "tick_messages"))),
        drop_null_keys(
            decode_header(read_payloads(spark, data_dir, "moving_messages"))
        ),
    )
