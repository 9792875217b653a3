"""Checks for duplicate timestamps, stale prices and low price cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, floor_time, is_on_grid, micros_between
from tickloom.horizons import MAX_SILENCE, STANDARD
from tickloom.operators.runs import collapse_runs, first_in_run
from tickloom.sources.tables import archived_ticks

_GRAINS = {"hour": HOUR, "day": DAY}


def find_duplicate_timestamps(
    ticks: DataFrame, slide: int = STANDARD.slide
) -> DataFrame:
    """Find timestamps with multiple ticks for a symbol and flag conflicting prices."""
    keys = ["event_time", "symbol"]
    arrival_order = F.struct("received_at", "tick_id")
    return (
        ticks.groupBy(*keys, "price")
        .agg(
            F.count("*").alias("ticks"),
            F.min(arrival_order).alias("first"),
            F.max(arrival_order).alias("last"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.count("*").alias("distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min_by("price", "first").alias("first_price"),
            F.max_by("price", "last").alias("last_price"),
        )
        .filter("tick_count > 1")
        .select(
            "symbol",
            F.expr("* EXCEPT (symbol)"),
            F.expr("IF(distinct_prices = 1, 'resent', 'conflict') AS kind"),
            is_on_grid("event_time", slide).alias("on_grid"),
        )
    )


def repeated_stamp_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timestamps, which are double-counted in statistics and duplicate z-scores."""
    return find_duplicate_timestamps(archived_ticks(spark, data_dir, "received_at"))


def find_stale_prices(
    ticks: DataFrame,
    min_duration: int = STANDARD.shortest.duration,
    max_gap: int = MAX_SILENCE,
) -> DataFrame:
    """Find runs of consecutive ticks with the same price lasting at least ``min_duration``."""
    runs = collapse_runs(
        ticks,
        keys=["symbol"],
        order=["event_time", "tick_id"],
        value="price",
        max_step=max_gap,
        aggregates={"tick_id": first_in_run},
        keep=micros_between("run_start", "run_end") >= min_duration,
    )
    return runs.selectExpr(
        "tick_id AS first_tick_id",
        "symbol",
        "price",
        "run_start",
        "run_end",
        "run_length AS tick_count",
    )


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a symbol's price is constant, so its z-scores carry no signal."""
    return find_stale_prices(archived_ticks(spark, data_dir))


def estimate_price_cardinality(ticks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count ticks and estimate distinct prices per symbol for each UTC hour and day.

    Daily estimates merge the hourly HyperLogLog sketches. The default sketch size gives a relative
    error of about 0.8%.
    """
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("hour", duration).alias("period_start"),
        )
        for grain, duration in _GRAINS.items()
    ]
    approx_distinct = F.hll_sketch_estimate(F.hll_union_agg("prices"))
    return (
        ticks.groupBy("symbol", floor_time("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("ticks"),
            F.hll_sketch_agg(F.xxhash64("price"), lg_config_k).alias("prices"),
        )
        .select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.least(approx_distinct, F.sum("ticks")).alias("distinct_prices"),
        )
    )


def approx_distinct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct price count per symbol to detect pegged or stale feeds."""
    return estimate_price_cardinality(archived_ticks(spark, data_dir))
