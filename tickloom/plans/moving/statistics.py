"""Moving averages and standard deviations over the full tick archive."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, date_of, timestamp_literal, shift_time
from tickloom.horizons import STANDARD, Horizons
from tickloom.operators.sliding import moving_statistics, unpivot_horizons
from tickloom.sources.messages import MISSING_SENTINEL
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.store import PartitionedTable
from tickloom.sources.tables import archived_ticks

LONG_HORIZONS = Horizons.parse(["2h", "6h", "24h"], slide="1m")


def wide_statistics(
    ticks: DataFrame, horizons: Horizons = STANDARD, day: datetime.date | None = None
) -> DataFrame:
    """Return aligned statistics in wide format, with one row per symbol and window end.

    Missing values use the same sentinel as messages. If ``day`` is set, return only the windows
    ending on that UTC date and read only the ticks they cover.
    """
    if day is not None:
        midnight = timestamp_literal(f"{day.isoformat()}T00:00:00Z")
        start, end = (
            shift_time(midnight, offset) for offset in (-horizons.longest.duration, DAY)
        )
        ticks = ticks.filter(F.col("event_time").between(start, end))
    stat_cols = [
        F.coalesce(f"{name}_{label}", F.lit(MISSING_SENTINEL)).alias(f"{name}_{label}")
        for label in horizons.labels
        for name in ("avg", "std")
    ]
    wide_df = moving_statistics(ticks, horizons, ["avg", "std"]).select(
        "symbol", "window_end", date_of("window_end").alias("end_date"), *stat_cols
    )
    return (
        wide_df if day is None else wide_df.filter(F.col("end_date") == day.isoformat())
    )


def moving_stats_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizons: Horizons = STANDARD,
    day: datetime.date | None = None,
) -> DataFrame:
    """Backfill a wide, date-partitioned table of aligned statistics; ``day`` rebuilds one day."""
    wide_df = wide_statistics(archived_ticks(spark, data_dir), horizons, day)
    table = PartitionedTable.by_day(resolve_output_folder(spark, output), "end_date")
    table.replace(wide_df, end_date=day or "*")
    return table.read(spark, wide_df.schema)


def moving_stats_each_horizon(
    spark: SparkSession, data_dir: str, horizons: Horizons = STANDARD
) -> DataFrame:
    """Return every non-empty window, including those after a gap that alignment would drop."""
    ticks = archived_ticks(spark, data_dir)
    window_starts = {
        f"start_{h.label}": shift_time("window_end", -h.duration) for h in horizons
    }
    unpivoted_stats = unpivot_horizons(
        horizons,
        window_start="start",
        tick_count="count",
        avg_price="avg",
        std_price="std",
    )
    return (
        moving_statistics(ticks, horizons, linger=horizons.longest.duration)
        .withColumns(window_starts)
        .select("symbol", "window_end", unpivoted_stats)
        .filter("tick_count > 0")
        .select(
            "symbol",
            "window_label",
            "window_start",
            "window_end",
            "tick_count",
            "avg_price",
            "std_price",
        )
    )


def moving_stats_long_horizons(
    spark: SparkSession, data_dir: str, horizons: Horizons = LONG_HORIZONS
) -> DataFrame:
    """Return aligned statistics with moving min and max, by default over multi-hour horizons."""
    unpivoted_stats = unpivot_horizons(
        horizons,
        tick_count="count",
        avg_price="avg",
        std_price="std",
        min_price="min",
        max_price="max",
    )
    ticks = archived_ticks(spark, data_dir)
    windows = moving_statistics(ticks, horizons, ["count", "avg", "std", "min", "max"])
    return windows.select("symbol", "window_end", unpivoted_stats)
