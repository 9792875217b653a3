"""Detect crossovers between fast and slow moving averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, period_index
from tickloom.horizons import STANDARD, STANDARD_SLIDE, Horizons
from tickloom.operators.ordering import with_preceding_max
from tickloom.operators.sliding import moving_statistics
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import archived_ticks

# Differences within this fraction of the slow average count as ties, not crossovers.
_CROSSOVER_TOLERANCE = 1e-9


def find_crossovers(ticks: DataFrame, fast: str = "1m", slow: str = "15m") -> DataFrame:
    """Return the window ends where the spread between the fast and slow averages changes sign."""
    horizons = Horizons.parse([fast, slow], STANDARD_SLIDE)
    avg_cols = [f"avg_{fast}", f"avg_{slow}"]
    spread = F.col(avg_cols[0]) - F.col(avg_cols[1])
    directions = materialize(
        moving_statistics(ticks, horizons, ["avg"], linger=STANDARD.shortest.duration)
        .filter(F.abs(spread) > _CROSSOVER_TOLERANCE * F.col(avg_cols[1]))
        .withColumn("direction", F.when(spread > 0, "up").otherwise("down"))
        .select("symbol", "window_end", "direction", *avg_cols)
    )
    with_previous = with_preceding_max(
        directions.withColumn("day", period_index("window_end", DAY)),
        {"previous": F.struct("window_end", "direction")},
        keys=["symbol"],
        chunk=["day"],
        order=["window_end"],
    )
    return with_previous.filter("direction != previous.direction").selectExpr(
        "symbol",
        "window_end",
        "direction",
        "previous.window_end AS previous_end",
        *avg_cols,
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a symbol's 1-minute moving average crosses its 15-minute moving average."""
    return find_crossovers(archived_ticks(spark, data_dir))
