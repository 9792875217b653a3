"""Daily risk metrics per symbol."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MINUTE, date_of, period_index, period_start
from tickloom.operators.ordering import with_range_partitions
from tickloom.sources.tables import archived_ticks

TRADING_DAY_OFFSET = 7 * HOUR


def summarise_days(ticks: DataFrame, utc_offset: int = TRADING_DAY_OFFSET) -> DataFrame:
    """Compute open, close, realised volatility and maximum drawdown per symbol and local date.

    The maximum drawdown either occurs within one minute or runs from an earlier minute's high to
    a later minute's low. Ticks therefore only need sorting within each minute, and a day reduces
    to 1,440 one-minute aggregates.
    """
    day_keys = ["symbol", "local_date"]
    day_window = Window.partitionBy(*day_keys)
    preceding_window = day_window.orderBy("minute", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    minute_bars = (
        _summarise_minutes(ticks)
        .withColumn(
            "local_date", date_of(period_start(F.col("minute"), MINUTE), utc_offset)
        )
        .withColumn(
            "fall",
            F.greatest("fall", 1 - F.col("low") / F.max("high").over(preceding_window)),
        )
        .groupBy(*day_keys, "minute")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.min_by("open", "part").alias("open"),
            F.max_by("close", "part").alias("close"),
            F.max("fall").alias("fall"),
        )
    )
    lag_window = day_window.orderBy("minute")
    is_consecutive = F.lag("minute").over(lag_window) == F.col("minute") - 1
    log_return = F.when(
        is_consecutive, F.log(F.col("close") / F.lag("close").over(lag_window))
    )
    return (
        minute_bars.withColumn("log_return", log_return)
        .groupBy(*day_keys)
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.min_by("open", "minute").alias("open_price"),
            F.max_by("close", "minute").alias("close_price"),
            F.expr("sqrt(sum(log_return * log_return)) AS realised_vol"),
            F.max("fall").alias("max_drawdown"),
        )
    )


def _summarise_minutes(ticks: DataFrame) -> DataFrame:
    """Aggregate per symbol and minute, or per range partition if a minute is too big for a task."""
    keys = ["minute", "symbol"]
    order_cols = ["event_time", "tick_id"]
    partitioned = with_range_partitions(
        ticks.withColumn("minute", period_index("event_time", MINUTE)), keys, order_cols
    )
    ordered_window = Window.partitionBy(*keys, "part").orderBy(*order_cols)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {
        "position": F.row_number().over(ordered_window),
        "peak": F.max("price").over(running_window),
    }
    return (
        partitioned.withColumns(running_cols)
        .groupBy(*keys, "part")
        .agg(
            F.count("*").alias("ticks"),
            F.min_by("price", "position").alias("open"),
            F.max_by("price", "position").alias("close"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.expr("max(1 - price / peak) AS fall"),
        )
    )


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's local trading day."""
    return summarise_days(archived_ticks(spark, data_dir))
