"""Moving time-weighted average price (TWAP)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND, floor_div, period_start
from tickloom.horizons import MAX_SILENCE, STANDARD_SLIDE, Horizons
from tickloom.operators.resampling import price_validity_intervals
from tickloom.operators.sliding import slide_windows
from tickloom.sources.tables import archived_ticks


def time_weighted_means(
    ticks: DataFrame,
    horizon: str = "5m",
    slide: str = STANDARD_SLIDE,
    max_age: int = MAX_SILENCE,
) -> DataFrame:
    """Return the TWAP and the seconds covered by a valid price, per symbol and window end."""
    horizons = Horizons.parse([horizon], slide)
    step = horizons.slide
    slots = F.sequence(
        floor_div(F.col("from_us"), step), floor_div(F.col("until_us") - 1, step)
    )
    overlap = F.expr(
        f"least(until_us, (slot + 1) * {step}) - greatest(from_us, slot * {step})"
    )
    summaries = (
        price_validity_intervals(ticks, max_age)
        .withColumn("slot", F.explode(slots))
        .withColumn("stood", overlap)
        .groupBy("symbol", period_start(F.col("slot"), step).alias("slot_start"))
        .agg(
            F.sum("stood").alias("n"), F.expr("sum(stood * price) / sum(stood) AS mean")
        )
        .withColumn("m2", F.lit(0.0))
    )
    return slide_windows(summaries, horizons, ["count", "avg"]).selectExpr(
        "symbol",
        "window_end",
        f"count_{horizon} / {SECOND} AS covered_s",
        f"avg_{horizon} AS weighted_avg_price",
    )


def time_weighted_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 5-minute moving TWAP, which is not biased by bursts or repeated ticks."""
    return time_weighted_means(archived_ticks(spark, data_dir))
