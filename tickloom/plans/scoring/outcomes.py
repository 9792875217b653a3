"""Subsequent price moves and forward returns by z-score band."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.scores import change_bp, score_band
from tickloom.functions.times import SECOND
from tickloom.horizons import STANDARD, STANDARD_SLIDE, Horizons
from tickloom.operators.lookahead import (
    LOOK_AHEAD,
    first_moves_lookup,
    forward_prices_lookup,
    window_seconds,
)
from tickloom.operators.lookups import apply_lookups
from tickloom.operators.sliding import unpivot_horizons
from tickloom.operators.trailing import trailing_windows_lookup
from tickloom.sources.tables import archived_ticks


def next_move_by_band(
    ticks: DataFrame, horizons: Horizons = STANDARD, reach: int = LOOK_AHEAD
) -> DataFrame:
    """Count first price moves by direction and average the wait times per horizon and score band."""

    def count_first_moves(direction: str, opposite: str) -> Column:
        wait_col = f"{direction}_wait_us"
        return F.expr(
            f"count_if({wait_col} < nvl({opposite}_wait_us, {wait_col} + 1)) AS {direction}_first"
        )

    return (
        apply_lookups(
            ticks,
            trailing_windows_lookup(horizons, on_grid=True),
            first_moves_lookup(reach),
        )
        .select(
            "higher_wait_us", "lower_wait_us", unpivot_horizons(horizons, score="z")
        )
        .filter("score IS NOT NULL")
        .groupBy("window_label", score_band("score").alias("band"))
        .agg(
            F.count("*").alias("tick_count"),
            count_first_moves("higher", "lower"),
            count_first_moves("lower", "higher"),
            F.avg(window_seconds("higher", reach)).alias("avg_higher_window"),
            F.avg(window_seconds("lower", reach)).alias("avg_lower_window"),
        )
    )


def zscore_vs_next_move(
    spark: SparkSession, data_dir: str, horizons: Horizons = STANDARD
) -> DataFrame:
    """Measure whether prices with extreme z-scores tend to revert before deviating further."""
    return next_move_by_band(archived_ticks(spark, data_dir), horizons)


def returns_by_band(
    ticks: DataFrame, horizon: str = "5m", leads_s: Sequence[int] = (10, 60, 300)
) -> DataFrame:
    """Count price rises and falls and average the forward return per score band and lead time."""
    horizons = Horizons.parse([horizon], STANDARD_SLIDE)
    forward_lookup = forward_prices_lookup([lead_s * SECOND for lead_s in leads_s])
    lead_structs = [
        F.expr(f"struct({lead_s} AS lead_s, later_{lead_s * SECOND} AS later)")
        for lead_s in leads_s
    ]
    return (
        apply_lookups(
            ticks, trailing_windows_lookup(horizons, on_grid=True), forward_lookup
        )
        .withColumn("band", score_band(f"z_{horizon}"))
        .select("band", "price", F.inline(F.array(*lead_structs)))
        .filter("band IS NOT NULL AND later IS NOT NULL")
        .groupBy("band", "lead_s")
        .agg(
            F.count("*").alias("tick_count"),
            F.expr("count_if(later > price) AS rose"),
            F.expr("count_if(later < price) AS fell"),
            F.avg(change_bp("price", "later")).alias("avg_return_bp"),
        )
    )


def zscore_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-second, 1-minute and 5-minute forward returns per 5-minute z-score band."""
    return returns_by_band(archived_ticks(spark, data_dir))
