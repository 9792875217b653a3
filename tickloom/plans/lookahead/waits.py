"""Wait times from each archived tick to the next higher and next lower price."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND
from tickloom.operators.lookahead import (
    DIRECTIONS,
    LOOK_AHEAD,
    first_moves_lookup,
    window_seconds,
)
from tickloom.operators.lookups import apply_lookups
from tickloom.operators.records import find_unbounded_first_moves
from tickloom.sources.scratch import materialize, resolve_output_folder
from tickloom.sources.store import write_new_table
from tickloom.sources.tables import archived_ticks

_TICK_COLUMNS = ["tick_id", "symbol", "event_time"]


def higher_lower_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    look_ahead: int = LOOK_AHEAD,
) -> DataFrame:
    """Write each tick's first higher and first lower tick within ``look_ahead`` to two tables.

    A window equal to the full look-ahead indicates a match only if its tick id is non-null.
    """
    result_columns = []
    for direction in DIRECTIONS:
        window = window_seconds(direction, look_ahead).alias(f"{direction}_window")
        result_columns += [window, f"{direction}_tick_id"]
    ticks = archived_ticks(spark, data_dir)
    moves = materialize(
        apply_lookups(ticks, first_moves_lookup(look_ahead)).select(
            *_TICK_COLUMNS, *result_columns
        )
    )
    folder = resolve_output_folder(spark, output)
    for direction in DIRECTIONS:
        columns = [*_TICK_COLUMNS, f"{direction}_window", f"{direction}_tick_id"]
        write_new_table(moves.select(*columns), f"{folder}/{direction}")
    return moves


def wait_profile(ticks: DataFrame, reach: int = LOOK_AHEAD) -> DataFrame:
    """Count newly matched and still unmatched ticks per symbol, direction and second of wait time."""
    waits = [
        F.expr(
            f"struct('{name}' AS direction, int(ceil({name}_wait_us / {SECOND})) AS second)"
        )
        for name in DIRECTIONS
    ]
    histograms = (
        apply_lookups(ticks, first_moves_lookup(reach))
        .select("symbol", F.inline(F.array(*waits)))
        .groupBy("symbol", "direction", F.expr("nvl(second, 0) AS second"))
        .count()
        .groupBy("symbol", "direction")
        .agg(
            F.sum("count").alias("ticks"),
            F.map_from_entries(F.collect_list(F.struct("second", "count"))).alias(
                "matches"
            ),
        )
    )
    running_total = F.sum("matched").over(
        Window.partitionBy("symbol", "direction").orderBy("within_s")
    )
    return (
        histograms.selectExpr(
            "*", f"explode(sequence(1, {-(-reach // SECOND)})) AS within_s"
        )
        .selectExpr("*", "nvl(matches[within_s], 0) AS matched")
        .withColumn("so_far", running_total)
        .selectExpr(
            "symbol",
            "direction",
            "within_s",
            "matched",
            "ticks - so_far AS still_waiting",
            "so_far / ticks AS share_matched",
        )
    )


def higher_lower_wait_profile(
    spark: SparkSession, data_dir: str, look_ahead: int = LOOK_AHEAD
) -> DataFrame:
    """Return each symbol's wait-time distribution, counting unmatched ticks separately."""
    return wait_profile(archived_ticks(spark, data_dir), look_ahead)


def higher_lower_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time from each tick to the first higher and lower price, with no look-ahead limit."""
    result_columns = []
    for name in DIRECTIONS:
        result_columns += [
            f"{name}_tick_id",
            f"{name}_wait_us / {SECOND} AS {name}_wait_s",
        ]
    moves = find_unbounded_first_moves(archived_ticks(spark, data_dir))
    return moves.selectExpr("tick_id", "symbol", *result_columns)
