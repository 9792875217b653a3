"""Find the peak of the rally that follows each tick."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import SECOND
from tickloom.operators.chains import find_rally_peaks
from tickloom.operators.lookahead import LOOK_AHEAD
from tickloom.sources.tables import archived_ticks


def rising_chains(
    spark: SparkSession, data_dir: str, look_ahead: int = LOOK_AHEAD
) -> DataFrame:
    """Follow each tick's chain of next-higher ticks until none occurs within ``look_ahead``."""
    return find_rally_peaks(archived_ticks(spark, data_dir), look_ahead).selectExpr(
        "tick_id",
        "symbol",
        "peak_tick_id",
        "int(hops) AS hops",
        "peak_price",
        f"(peak_us - unix_micros(event_time)) / {SECOND} AS climb_s",
    )
