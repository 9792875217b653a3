"""Price outlier detection using median absolute deviation (MAD) and sigma clipping.

Bad prices inflate the standard deviation, so an ordinary z-score can miss them. Both methods work
on counts per distinct price, which are aggregated before any shuffle and stay small however often a
price repeats.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.scores import SCORE_DECIMALS, round_score, zscore
from tickloom.functions.times import HOUR, MINUTE, floor_time, period_index
from tickloom.operators.arrays import apply_sorted, column_to_numpy
from tickloom.operators.groups import find_skewed_groups
from tickloom.operators.medians import with_median
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import archived_ticks

# The median absolute deviation of a standard normal distribution.
_NORMAL_MAD = 0.6745

_HOUR_KEYS = ["symbol", "hour_start"]
_CLIPPED_SCHEMA = (
    "symbol string, hour_start timestamp, tick_count bigint, kept_count bigint, rounds int,"
    " avg_price double, std_price double"
)


def find_mad_outliers(
    ticks: DataFrame,
    bucket_size: int = 5 * MINUTE,
    threshold: float = 3.5,
    min_ticks: int = 5,
) -> DataFrame:
    """Find ticks whose absolute MAD-based z-score per symbol and bucket exceeds ``threshold``."""
    keys = ["bucket", "symbol"]
    bucketed = ticks.withColumn("bucket", period_index("event_time", bucket_size))
    price_counts = bucketed.groupBy(*keys, "price").count()
    # Counting ticks is cheaper than counting distinct prices, and nearly always rules out skew.
    skewed_groups = find_skewed_groups(bucketed, keys)
    if skewed_groups is not None:
        price_counts = materialize(price_counts)
        skewed_groups = find_skewed_groups(price_counts, keys)

    prices_with_median = with_median(
        price_counts, keys, "price", "median_price", skewed_groups
    )
    abs_deviations = prices_with_median.withColumn(
        "distance", F.expr("abs(price - median_price)")
    )
    robust_z = F.try_divide(
        _NORMAL_MAD * (F.col("price") - F.col("median_price")), "mad"
    )
    outliers = (
        with_median(abs_deviations, keys, "distance", "mad", skewed_groups)
        .withColumn("robust_z", robust_z)
        .filter((F.col("total") >= min_ticks) & (F.abs("robust_z") > threshold))
    )
    return bucketed.join(outliers, [*keys, "price"]).select(
        "tick_id", "symbol", "event_time", "price", "median_price", "mad", "robust_z"
    )


def robust_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price outliers with a MAD-based z-score per symbol and five-minute bucket."""
    return find_mad_outliers(archived_ticks(spark, data_dir))


def clipped_statistics(ticks: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compute the hourly mean and standard deviation, sigma clipping until no outliers remain."""
    hour_start = floor_time("event_time", HOUR).alias("hour_start")
    price_counts = materialize(
        ticks.groupBy("symbol", hour_start, "price").agg(F.count("*").alias("ticks"))
    )

    def clip_in_memory(df: DataFrame) -> DataFrame:
        return apply_sorted(
            df,
            _HOUR_KEYS,
            ["price"],
            lambda group: _clip_group(group, threshold),
            _CLIPPED_SCHEMA,
        )

    skewed_groups = find_skewed_groups(price_counts, _HOUR_KEYS)
    if skewed_groups is None:
        return clip_in_memory(price_counts)
    return clip_in_memory(
        price_counts.join(skewed_groups, _HOUR_KEYS, "anti")
    ).unionByName(
        _clip_distributed(
            price_counts.join(skewed_groups, _HOUR_KEYS, "semi"), threshold
        )
    )


def _clip_group(group: pa.Table, threshold: float) -> pa.Table:
    prices = column_to_numpy(group, "price")
    counts = column_to_numpy(group, "ticks")
    total_count, iterations = counts.sum(), 0
    while len(prices) > 1:
        mean = np.average(prices, weights=counts)
        stddev = np.sqrt((counts * (prices - mean) ** 2).sum() / (counts.sum() - 1))
        is_outlier = np.abs((prices - mean) / stddev).round(SCORE_DECIMALS) > threshold
        if not is_outlier.any():
            break
        prices = prices[~is_outlier]
        counts = counts[~is_outlier]
        iterations = iterations + 1
    else:
        mean = prices[0]
        stddev = 0.0 if counts[0] > 1 else None
    return pa.table(
        {
            **{key: group[key][:1] for key in _HOUR_KEYS},
            "tick_count": [total_count],
            "kept_count": [counts.sum()],
            "rounds": pa.array([iterations], pa.int32()),
            "avg_price": [mean],
            "std_price": pa.array([stddev], pa.float64()),
        }
    )


def _clip_distributed(price_counts: DataFrame, threshold: float) -> DataFrame:
    """Sigma-clip hours with too many distinct prices for one task, running a job per iteration."""
    price_counts = price_counts.withColumn("removed_in", F.lit(0))
    inlier_filter = "FILTER (WHERE removed_in = 0)"
    iteration = 0
    while True:
        iteration += 1
        means = price_counts.groupBy(*_HOUR_KEYS).agg(
            F.expr("sum(ticks) AS tick_count"),
            F.expr(f"sum(ticks) {inlier_filter} AS kept_count"),
            F.expr("max(removed_in) AS rounds"),
            F.expr(
                f"IF(count(*) {inlier_filter} = 1, min(price) {inlier_filter},"
                f" sum(ticks * price) {inlier_filter} / sum(ticks) {inlier_filter}) AS avg_price"
            ),
        )
        sum_of_squares = f"sum(ticks * pow(price - avg_price, 2)) {inlier_filter}"
        statistics = materialize(
            price_counts.join(means, _HOUR_KEYS)
            .groupBy(*means.columns)
            .agg(
                F.expr(
                    f"sqrt(try_divide({sum_of_squares}, kept_count - 1)) AS std_price"
                )
            )
        )
        is_outlier = (
            F.abs(round_score(zscore("price", "avg_price", "std_price"))) > threshold
        )
        removed_in = F.when(
            (F.col("removed_in") == 0) & is_outlier, iteration
        ).otherwise(F.col("removed_in"))
        price_counts = materialize(
            price_counts.join(statistics, _HOUR_KEYS)
            .withColumn("removed_in", removed_in)
            .select(*price_counts.columns)
        )
        if price_counts.filter(F.col("removed_in") == iteration).isEmpty():
            return statistics


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped hourly means and standard deviations from the archived ticks."""
    return clipped_statistics(archived_ticks(spark, data_dir))
