"""Resample prices onto a regular time grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND, floor_div
from tickloom.horizons import MAX_SILENCE
from tickloom.operators.resampling import price_validity_intervals
from tickloom.sources.tables import archived_ticks


def resample_ticks(
    ticks: DataFrame, step: int = SECOND, max_age: int = MAX_SILENCE
) -> DataFrame:
    """Return each symbol's latest tick at every multiple of ``step``, if newer than ``max_age``."""
    first_point = floor_div(F.col("from_us") + (step - 1), step) * step
    grid_points = F.sequence(first_point, F.col("until_us") - 1, F.lit(step))
    return (
        price_validity_intervals(ticks, max_age)
        .filter(first_point < F.col("until_us"))
        .withColumn("grid_us", F.explode(grid_points))
        .selectExpr(
            "symbol",
            "timestamp_micros(grid_us) AS grid_time",
            "tick_id",
            "price",
            f"(grid_us - from_us) / {SECOND} AS age_s",
        )
    )


def regular_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the ticks to one price per symbol and second, forward-filling short gaps."""
    return resample_ticks(archived_ticks(spark, data_dir))
