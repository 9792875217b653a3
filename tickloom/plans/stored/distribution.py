"""Measure distribution drift between live and stored z-scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.scores import is_finite
from tickloom.horizons import STANDARD_LABELS
from tickloom.operators.ordering import with_range_partitions
from tickloom.plans.stored.upkeep import get_latest_entries
from tickloom.sources.documents import get_latest_scores
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_payloads, read_table

_SIDES = ("stored", "live")


def compute_ks_distances(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute both sample sizes and the exact two-sample Kolmogorov-Smirnov distance per group.

    ``samples`` needs non-null keys, ``score`` and ``side``. Equal scores are aggregated before the
    shuffle, and large groups are split into range partitions that exchange only their totals.
    """
    counts = (F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    score_counts = with_range_partitions(
        materialize(samples.groupBy(*keys, "score").agg(*counts)), keys, ["score"]
    )

    group_window = Window.partitionBy(*keys)
    partition_keys = [*keys, "part"]
    range_totals = score_counts.groupBy(partition_keys).agg(
        *(F.sum(side).alias(side) for side in _SIDES)
    )
    ecdfs = []
    for side in _SIDES:
        preceding_count = F.sum(side).over(group_window.orderBy("part")) - F.col(side)
        range_totals = range_totals.withColumns(
            {f"{side}_count": F.sum(side).over(group_window), side: preceding_count}
        )
        range_totals = range_totals.withColumnRenamed(side, f"{side}_before")
        running_count = F.sum(side).over(
            Window.partitionBy(partition_keys).orderBy("score")
        )
        ecdfs.append(
            F.try_divide(F.col(f"{side}_before") + running_count, f"{side}_count")
        )
    return (
        score_counts.join(range_totals, partition_keys)
        .withColumn("gap", F.abs(ecdfs[0] - ecdfs[1]))
        .groupBy(*keys, *(f"{side}_count" for side in _SIDES))
        .agg(F.max("gap").alias("ks_distance"))
    )


def zscore_distribution_drift(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = STANDARD_LABELS
) -> DataFrame:
    """Compare live and stored z-scores per horizon and symbol, to see where alerts need retuning.

    The row with a null symbol pools all symbols for its horizon.
    """
    stored = get_latest_scores(read_table(spark, data_dir, "zscore_documents"))
    live = get_latest_entries(read_payloads(spark, data_dir, "zscore_messages"), labels)
    stored, live = (
        scores.selectExpr(
            "window_label", "symbol", "zscore_price AS score", f"'{side}' AS side"
        )
        for scores, side in zip((stored, live), _SIDES)
    )
    samples = (
        stored.union(live)
        .filter(F.col("window_label").isin(*labels) & is_finite("score"))
        .withColumn("pooled", F.explode(F.lit([False, True])))
        .withColumn("symbol", F.expr("IF(pooled, '', symbol)"))
    )
    distances = compute_ks_distances(samples, ["window_label", "symbol", "pooled"])
    return distances.withColumn("symbol", F.expr("IF(pooled, NULL, symbol)")).drop(
        "pooled"
    )
