"""Resample irregular ticks into closing prices, returns and price validity intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    micros_between,
    order_key,
)
from tickloom.operators.groups import explode_to_time_blocks


def first_price(tie_breaker: str = "tick_id") -> Column:
    """Return an aggregate for the group's first price by ``event_time``."""
    return F.min_by("price", order_key("event_time", tie_breaker))


def last_price(tie_breaker: str = "tick_id") -> Column:
    """Return an aggregate for the group's last price by ``event_time``."""
    return F.max_by("price", order_key("event_time", tie_breaker))


def last_per_instant(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks by symbol and timestamp, keeping the highest ``tick_id``."""
    return ticks.groupBy("symbol", "event_time").agg(
        F.max("tick_id").alias("tick_id"), F.max_by("price", "tick_id").alias("price")
    )


def last_per_stretch(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last tick of each group, ordered by ``event_time`` and then ``tick_id``."""
    return ticks.groupBy(*keys).agg(
        F.max("event_time").alias("event_time"),
        F.max_by("tick_id", order_key("event_time", "tick_id")).alias("tick_id"),
        last_price().alias("price"),
    )


def closing_prices(ticks: DataFrame, period_length: int) -> DataFrame:
    """Return ``period_start`` and ``close`` for each symbol and period with at least one tick."""
    period = floor_time("event_time", period_length).alias("period_start")
    return ticks.groupBy(period, "symbol").agg(last_price().alias("close"))


def minute_returns(ticks: DataFrame) -> DataFrame:
    """Return the close-to-close ``log_return`` for each symbol and ``minute_start`` with a tick.

    The return is null if the previous minute has no close.
    """
    closes = closing_prices(ticks, MINUTE).withColumnRenamed(
        "period_start", "minute_start"
    )
    day_window = Window.partitionBy("symbol", "block").orderBy("minute_start")
    is_consecutive = (
        micros_between(F.lag("minute_start").over(day_window), "minute_start") == MINUTE
    )
    log_return = F.when(
        is_consecutive, F.log(F.col("close") / F.lag("close").over(day_window))
    )
    return (
        explode_to_time_blocks(closes, "minute_start", block=DAY, before=MINUTE)
        .withColumn("log_return", log_return)
        .filter("at_home")
        .select("symbol", "minute_start", "log_return")
    )


def price_validity_intervals(ticks: DataFrame, max_age: int) -> DataFrame:
    """Return the last tick per timestamp with its validity interval ``[from_us, until_us)``.

    A price is valid until the symbol's next tick, but for no longer than ``max_age``.
    """
    exploded_df = explode_to_time_blocks(
        last_per_instant(ticks),
        "event_time",
        block=max(HOUR, 4 * max_age),
        after=max_age,
    )
    start = F.unix_micros("event_time")
    next_start = F.lead(start).over(
        Window.partitionBy("symbol", "block").orderBy("event_time")
    )
    intervals = exploded_df.withColumns(
        {"from_us": start, "until_us": F.least(next_start, start + max_age)}
    )
    return intervals.filter("at_home").select(
        "symbol", "tick_id", "price", "from_us", "until_us"
    )
