"""Price spreads between each symbol and the market leader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import shift_time
from tickloom.horizons import STANDARD_SLIDE, Horizons
from tickloom.operators.lookups import apply_lookups
from tickloom.operators.resampling import closing_prices
from tickloom.operators.trailing import trailing_windows_lookup
from tickloom.sources.tables import archived_ticks

# A spread standard deviation below this threshold is treated as rounding error.
_FLAT_SPREAD_TOLERANCE = 1e-9


def find_most_active_symbol(ticks: DataFrame) -> str | None:
    """Return the symbol with the most ticks, breaking ties by code point, or None for empty input."""
    leader = ticks.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").first()
    return None if leader is None else leader.symbol


def spread_scores(
    ticks: DataFrame,
    leader: str | None,
    horizon: str = "15m",
    slide: str = STANDARD_SLIDE,
    min_observations: int = 10,
) -> DataFrame:
    """Compute the log ratio of each symbol's close to the leader's, and its trailing z-score."""
    horizons = Horizons.parse([f"past={horizon}"], slide)

    def get_closes(df: DataFrame) -> DataFrame:
        period_end = shift_time("period_start", horizons.slide).alias("event_time")
        return closing_prices(df, horizons.slide).select(period_end, "symbol", "close")

    leader_symbol = F.lit(leader).cast("string")
    is_leader = F.col("symbol") == leader_symbol
    leader_closes = get_closes(ticks.filter(is_leader)).selectExpr(
        "event_time", "close AS leader_close"
    )
    # Alias the spread as price to reuse the trailing-window lookup.
    spreads = (
        get_closes(ticks.filter(~is_leader))
        .join(leader_closes, "event_time")
        .selectExpr("symbol", "event_time", "ln(close / leader_close) AS price")
    )
    scored = apply_lookups(
        spreads,
        trailing_windows_lookup(horizons, ["count", "std", "z"]),
        may_crowd=False,
    )
    is_reliable = (F.col("count_past") >= min_observations) & (
        F.col("std_past") >= _FLAT_SPREAD_TOLERANCE
    )
    return scored.select(
        "symbol",
        F.col("event_time").alias("window_end"),
        leader_symbol.alias("leader"),
        F.col("price").alias("spread"),
        F.when(is_reliable, F.col("z_past")).alias("zscore"),
    )


def spread_zscore_to_busiest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol's spread to the most active symbol, to detect divergence from the leader."""
    ticks = archived_ticks(spark, data_dir)
    return spread_scores(ticks, find_most_active_symbol(ticks))
