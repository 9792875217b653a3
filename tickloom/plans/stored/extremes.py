"""Reports on extreme stored scores over time, across horizons and across symbols."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import date_of
from tickloom.horizons import STANDARD, STANDARD_LABELS
from tickloom.operators.runs import collapse_runs
from tickloom.sources.documents import get_latest_scores, pivot_latest_scores
from tickloom.sources.tables import read_table

# Scores >= this threshold are high; scores <= its negative are low.
EXTREME_THRESHOLD = 2.0


def _read_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_scores(read_table(spark, data_dir, "zscore_documents"))


def _classify_side(threshold: float) -> Column:
    """Classify a score as ``high`` or ``low``, or null if it is neither."""
    score = F.col("zscore_price")
    return F.when(score >= threshold, "high").when(score <= -threshold, "low")


def _extremity_sort_key() -> Column:
    """Build a struct that sorts by descending absolute score, then by earliest event time."""
    return F.struct(
        (-F.abs("zscore_price")).alias("rank"), "event_time", "zscore_price"
    )


def find_episodes(
    scores: DataFrame,
    threshold: float = EXTREME_THRESHOLD,
    max_step: int = STANDARD.slide,
) -> DataFrame:
    """Find runs of consecutive high or consecutive low scores, with the peak of each run."""
    episodes = collapse_runs(
        scores.withColumns(
            {"side": _classify_side(threshold), "peak": _extremity_sort_key()}
        ),
        keys=["symbol", "window_label"],
        order=["event_time"],
        value="side",
        max_step=max_step,
        aggregates={"peak": F.min},
        keep=F.col("side").isNotNull(),
        may_crowd=False,
    )
    return episodes.selectExpr(
        "symbol",
        "window_label",
        "run_start AS start_time",
        "run_end AS end_time",
        "side",
        "run_length AS score_count",
        "peak.zscore_price AS peak_zscore",
        "peak.event_time AS peak_time",
    )


def zscore_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored scores into episodes far above or below the moving mean."""
    return find_episodes(_read_current_scores(spark, data_dir))


def classify_horizon_agreement(
    documents: DataFrame,
    labels: Sequence[str] = STANDARD_LABELS,
    threshold: float = EXTREME_THRESHOLD,
) -> DataFrame:
    """Return each horizon's score, the high and low counts and a verdict per symbol and time."""
    score_columns = [f"z_{label}" for label in labels]

    def count_matching(condition: str) -> Column:
        return F.expr(
            " + ".join(f"IF({column} {condition}, 1, 0)" for column in score_columns)
        )

    high_count = F.col("high_count")
    low_count = F.col("low_count")
    verdict = (
        F.when(high_count == len(labels), "all_high")
        .when(low_count == len(labels), "all_low")
        .when((high_count > 0) & (low_count > 0), "mixed")
        .when(high_count > 0, "some_high")
        .when(low_count > 0, "some_low")
        .otherwise("calm")
    )
    return (
        pivot_latest_scores(documents, labels)
        .dropna("all", subset=score_columns)
        .withColumn("high_count", count_matching(f">= {threshold}"))
        .withColumn("low_count", count_matching(f"<= {-threshold}"))
        .withColumn("verdict", verdict)
    )


def zscore_horizon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored scores by horizon and report whether they agree that a price is extreme."""
    return classify_horizon_agreement(read_table(spark, data_dir, "zscore_documents"))


def rank_extremes(scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` distinct symbols by peak absolute score per UTC day and label."""
    daily_window = Window.partitionBy("event_date", "window_label")
    rank_window = daily_window.orderBy("rank", "event_time", "symbol")
    return (
        scores.groupBy(
            date_of("event_time").alias("event_date"), "window_label", "symbol"
        )
        .agg(F.min(_extremity_sort_key()).alias("extreme"))
        .select("event_date", "window_label", "symbol", "extreme.*")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "event_date",
            "window_label",
            "place",
            "symbol",
            "event_time",
            "zscore_price",
        )
    )


def zscore_top_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten symbols with the most extreme score for each day and horizon."""
    return rank_extremes(_read_current_scores(spark, data_dir))


def find_shocks(
    scores: DataFrame,
    threshold: float = EXTREME_THRESHOLD,
    min_symbols: int = 3,
    min_share: float = 0.2,
) -> DataFrame:
    """Find each time, label and side where extreme symbols reach ``min_symbols`` and ``min_share``.

    ``leaders`` lists the ``min_symbols`` most extreme symbols; ranking them shuffles only each
    partition's top rows.
    """
    snapshot_keys = ["event_time", "window_label"]
    shock_keys = [*snapshot_keys, "side"]
    classified = scores.withColumn("side", _classify_side(threshold))
    extreme_count = F.col("extreme_symbols")
    shocks = (
        classified.groupBy(*shock_keys)
        .agg(
            F.count("*").alias("extreme_symbols"),
            F.avg("zscore_price").alias("mean_zscore"),
        )
        .withColumn(
            "scored_symbols",
            F.sum(extreme_count).over(Window.partitionBy(*snapshot_keys)),
        )
        .filter(
            (extreme_count >= min_symbols)
            & (extreme_count / F.col("scored_symbols") >= min_share)
        )
    )
    rank_window = Window.partitionBy(*shock_keys).orderBy(
        F.abs("zscore_price").desc(), "symbol"
    )
    leaders = (
        classified.filter("side IS NOT NULL")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= min_symbols)
        .groupBy(*shock_keys)
        .agg(
            F.expr("sort_array(collect_list(struct(place, symbol))).symbol AS leaders")
        )
    )
    return shocks.join(leaders, shock_keys).select(
        *shock_keys, "scored_symbols", "extreme_symbols", "mean_zscore", "leaders"
    )


def market_wide_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find times when many symbols are extreme at once, to separate market moves from anomalies."""
    return find_shocks(_read_current_scores(spark, data_dir))
