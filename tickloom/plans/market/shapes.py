"""Similarity search over segments of price time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND, floor_time
from tickloom.operators.neighbours import nearest_neighbours
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import archived_ticks

# Segments whose standard deviation is at most this fraction of the mean are excluded as flat.
_FLAT_TOLERANCE = 1e-9


def price_shapes(
    ticks: DataFrame, slot_duration: int = 30 * SECOND, num_slots: int = 10
) -> DataFrame:
    """Return a ``vector`` of standardised slot means per symbol and segment with no empty slots."""
    return (
        ticks.groupBy(
            "symbol", floor_time("event_time", slot_duration).alias("slot_start")
        )
        .agg(F.avg("price").alias("price"))
        .groupBy(
            floor_time("slot_start", slot_duration * num_slots).alias("segment_start"),
            "symbol",
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(slot_start, price))).price AS prices"
            ),
            F.avg("price").alias("mean"),
            F.stddev_samp("price").alias("deviation"),
        )
        .filter(
            (F.size("prices") == num_slots)
            & (F.col("deviation") > _FLAT_TOLERANCE * F.col("mean"))
        )
        .selectExpr(
            "symbol",
            "segment_start",
            "transform(prices, p -> (p - mean) / deviation) AS vector",
        )
    )


def match_shapes(shapes: DataFrame, k: int = 3) -> DataFrame:
    """Find each segment's ``k`` nearest neighbours across all symbols and times, excluding itself."""
    segments = materialize(shapes.withColumn("id", F.monotonically_increasing_id()))
    segment_keys = segments.select("id", "symbol", "segment_start")
    return (
        nearest_neighbours(segments, k)
        .join(segment_keys, "id")
        .join(segment_keys.toDF("match_id", "match_symbol", "match_start"), "match_id")
        .select(
            "symbol",
            "segment_start",
            "place",
            "match_symbol",
            "match_start",
            "distance",
        )
    )


def similar_price_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most similar segments for each five-minute segment of standardised prices."""
    return match_shapes(price_shapes(archived_ticks(spark, data_dir)))
