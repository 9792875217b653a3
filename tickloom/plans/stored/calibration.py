"""Distribution statistics of the stored scores, used to calibrate alert thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.scores import finite_or_null, is_finite
from tickloom.sources.documents import get_latest_documents
from tickloom.sources.tables import read_table

_ALERT_QUANTILES = {"p95": 0.95, "p99": 0.99, "p999": 0.999}


def compute_calibration_stats(documents: DataFrame) -> DataFrame:
    """Compute counts, moments and tail shares per label and symbol; a null symbol is the rollup."""
    latest = get_latest_documents(documents).withColumn(
        "score", finite_or_null("zscore_price")
    )
    tail_shares = [
        F.expr(f"avg(int(abs(score) >= {sigma})) AS share_{sigma}")
        for sigma in (1, 2, 3)
    ]
    grouping_sets = [["window_label", "symbol"], ["window_label"]]
    return latest.groupingSets(grouping_sets, "window_label", "symbol").agg(
        F.expr("sum(copies - 1) AS superseded"),
        F.expr("count_if(score IS NULL) AS missing"),
        F.count("score").alias("scored"),
        F.avg("score").alias("mean_zscore"),
        F.stddev_samp("score").alias("std_zscore"),
        *tail_shares,
    )


def zscore_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored scores against the standard normal and count missing values and duplicates."""
    return compute_calibration_stats(read_table(spark, data_dir, "zscore_documents"))


def alert_thresholds(documents: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Estimate upper quantiles of absolute scores per label, within ``1 / accuracy`` rank error."""
    quantiles = list(_ALERT_QUANTILES.values())
    estimates = F.percentile_approx(F.abs("zscore_price"), quantiles, accuracy)
    return (
        documents.filter(is_finite("zscore_price"))
        .groupBy("window_label")
        .agg(
            F.count("*").alias("score_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(_ALERT_QUANTILES)
            ),
        )
    )


def approx_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-horizon thresholds that would alert on 5%, 1% and 0.1% of the scores."""
    return alert_thresholds(read_table(spark, data_dir, "zscore_documents"))
