"""Flatten the statistics topic and reconcile it against the ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.scores import change_bp, finite_or_null
from tickloom.horizons import STANDARD, Horizons
from tickloom.operators.sliding import moving_statistics, unpivot_horizons
from tickloom.sources.messages import (
    MISSING_SENTINEL,
    decode_moving,
    decode_ticks,
    extract_statistics_columns,
    explode_windows,
)
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.store import write_new_table
from tickloom.sources.tables import drop_null_keys, read_payloads, filter_valid_ticks

_WINDOW_KEYS = ["symbol", "window_end"]


def _keep_latest_versions(statistics: DataFrame) -> DataFrame:
    """Deduplicate by symbol and window end, keeping only the message with the highest offset."""
    latest_windows = F.max_by("windows", "msg_offset").alias("windows")
    return (
        drop_null_keys(statistics, "window_end")
        .groupBy("window_end", "symbol")
        .agg(latest_windows)
    )


def flatten_statistics(messages: DataFrame) -> DataFrame:
    """Flatten a topic's latest statistics, replacing sentinels and non-finite values with nulls."""
    latest = _keep_latest_versions(decode_moving(messages).filter("size(windows) > 0"))
    return explode_windows(latest).withColumns(
        {
            c: F.nullif(finite_or_null(c), F.lit(MISSING_SENTINEL))
            for c in ("avg_price", "std_price")
        }
    )


def moving_messages_flatten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest values from the statistics topic to a flat table."""
    flattened = flatten_statistics(read_payloads(spark, data_dir, "moving_messages"))
    return write_new_table(
        flattened, f"{resolve_output_folder(spark, output)}/statistics"
    )


def reconcile_means(
    tick_messages: DataFrame, moving_messages: DataFrame, horizons: Horizons = STANDARD
) -> DataFrame:
    """Report window match counts and the largest difference in means per symbol and horizon."""
    labels = horizons.labels
    ticks = filter_valid_ticks(decode_ticks(tick_messages))
    recomputed = moving_statistics(ticks, horizons, ["avg"]).selectExpr(
        *_WINDOW_KEYS, *(f"avg_{label} AS recomputed_{label}" for label in labels)
    )
    published = (
        _keep_latest_versions(decode_moving(moving_messages))
        .select(*_WINDOW_KEYS, *extract_statistics_columns(labels))
        .selectExpr(
            *_WINDOW_KEYS,
            *(f"IF(avg_{h} > 0, avg_{h}, NULL) AS published_{h}" for h in labels),
        )
    )
    return (
        recomputed.join(published, _WINDOW_KEYS, "full")
        .select(
            "symbol",
            unpivot_horizons(horizons, published="published", recomputed="recomputed"),
        )
        .filter("published IS NOT NULL OR recomputed IS NOT NULL")
        .groupBy("symbol", "window_label")
        .agg(
            F.expr("count(published, recomputed) AS both_ends"),
            F.expr("count_if(recomputed IS NULL) AS only_published"),
            F.expr("count_if(published IS NULL) AS only_recomputed"),
            F.max(F.abs(change_bp("recomputed", "published"))).alias("max_diff_bp"),
        )
    )


def moving_stats_reconciliation(
    spark: SparkSession, data_dir: str, horizons: Horizons = STANDARD
) -> DataFrame:
    """Compare another deployment's published means with means recomputed from the tick topic."""
    return reconcile_means(
        read_payloads(spark, data_dir, "tick_messages"),
        read_payloads(spark, data_dir, "moving_messages"),
        horizons,
    )
