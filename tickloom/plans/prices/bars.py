"""Open, high, low and close (OHLC) bars."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import floor_time
from tickloom.horizons import STANDARD, Horizons
from tickloom.operators.resampling import first_price, last_price
from tickloom.operators.sliding import unpivot_horizons
from tickloom.sources.tables import archived_ticks


def roll_up_bars(ticks: DataFrame, horizons: Horizons = STANDARD) -> DataFrame:
    """Build epoch-aligned tumbling-window bars for every horizon in one pass over the ticks."""
    base_duration = math.gcd(*(horizon.duration for horizon in horizons))
    base_bars = ticks.groupBy(
        floor_time("event_time", base_duration).alias("base_start"), "symbol"
    ).agg(
        first_price().alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        last_price().alias("close"),
        F.count("*").alias("ticks"),
        F.sum("price").alias("total"),
    )
    bar_starts = {
        f"start_{h.label}": floor_time("base_start", h.duration) for h in horizons
    }
    return (
        base_bars.withColumns(bar_starts)
        .select("*", unpivot_horizons(horizons, bar_start="start"))
        .groupBy("symbol", "window_label", "bar_start")
        .agg(
            F.min_by("open", "base_start").alias("open_price"),
            F.max("high").alias("high_price"),
            F.min("low").alias("low_price"),
            F.max_by("close", "base_start").alias("close_price"),
            F.sum("ticks").alias("tick_count"),
            (F.sum("total") / F.sum("ticks")).alias("avg_price"),
        )
    )


def price_bars(
    spark: SparkSession, data_dir: str, horizons: Horizons = STANDARD
) -> DataFrame:
    """Aggregate the archived ticks into OHLC bars for each horizon."""
    return roll_up_bars(archived_ticks(spark, data_dir), horizons)
