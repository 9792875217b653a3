"""Rolling z-scores for archived ticks and event metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.scores import finite_or_null
from tickloom.functions.times import is_on_grid
from tickloom.horizons import STANDARD, Horizons
from tickloom.operators.lookups import apply_lookups
from tickloom.operators.sliding import unpivot_horizons, score_against_history
from tickloom.operators.trailing import trailing_windows_lookup
from tickloom.sources.documents import COLLECTION_PREFIX, from_documents, to_documents
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.store import PartitionedTable
from tickloom.sources.tables import (
    archived_ticks,
    drop_null_keys,
    read_table,
    filter_valid_ticks,
)

# The standard horizons and slide interval, scaled by 60.
METRIC_HORIZONS = Horizons.parse(["30m", "1h", "5h", "15h", "30h", "60h"], slide="10m")

_TICK_COLUMNS = ["tick_id", "symbol", "event_time"]


def grid_scores(raw_ticks: DataFrame, horizons: Horizons = STANDARD) -> DataFrame:
    """Compute ``z_<label>`` for each tick on a window end, matching the streaming stages.

    As in streaming, ticks with invalid prices are excluded from window statistics but still output.
    """
    aligned_ticks = drop_null_keys(raw_ticks).filter(
        is_on_grid("event_time", horizons.slide)
    )
    cleaned_ticks = aligned_ticks.withColumn("price", finite_or_null("price"))
    return score_against_history(cleaned_ticks, filter_valid_ticks(raw_ticks), horizons)


def zscore_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizons: Horizons = STANDARD,
    prefix: str = COLLECTION_PREFIX,
) -> DataFrame:
    """Rebuild the z-score collections from the archive, overwriting existing data.

    Collections with this prefix that get no scores, such as those for removed horizons, are emptied.
    """
    scored = grid_scores(read_table(spark, data_dir, "price_ticks"), horizons)
    scores = scored.select(*_TICK_COLUMNS, unpivot_horizons(horizons, zscore_price="z"))
    documents = to_documents(scores, prefix)
    collections = PartitionedTable(
        resolve_output_folder(spark, output), ("collection",)
    )
    collections.replace(documents, collection=f"{prefix}*")
    stored_documents = collections.read(spark, documents.schema).filter(
        F.col("collection").startswith(prefix)
    )
    return from_documents(stored_documents).drop("collection")


def zscore_every_tick(
    spark: SparkSession, data_dir: str, horizons: Horizons = STANDARD
) -> DataFrame:
    """Score every archived tick, grid-aligned or not, against the latest closed windows."""
    ticks = archived_ticks(spark, data_dir)
    scored = score_against_history(ticks, ticks, horizons)
    return scored.select(
        *_TICK_COLUMNS, "window_end", *(f"z_{label}" for label in horizons.labels)
    )


def zscore_trailing_per_tick(
    spark: SparkSession, data_dir: str, horizons: Horizons = STANDARD
) -> DataFrame:
    """Score every archived tick against trailing windows that end at its event time."""
    return apply_lookups(
        archived_ticks(spark, data_dir), trailing_windows_lookup(horizons)
    ).drop("price")


def score_metric(
    df: DataFrame, *, series: str, time: str, value: str, horizons: Horizons
) -> DataFrame:
    """Score any positive metric as a price series, returning one row per input row and horizon."""
    column_mapping = {
        "symbol": F.col(series),
        "event_time": F.col(time),
        "price": F.col(value),
    }
    ticks = filter_valid_ticks(df.withColumns(column_mapping))
    scored = score_against_history(ticks, ticks, horizons)
    horizon_stats = unpivot_horizons(
        horizons, avg_value="avg", std_value="std", zscore="z"
    )
    return scored.select(*df.columns, "window_end", horizon_stats)


def event_metric_zscores(
    spark: SparkSession, data_dir: str, horizons: Horizons = METRIC_HORIZONS
) -> DataFrame:
    """Compute rolling z-scores per event type for a low-frequency event stream."""
    events = read_table(spark, data_dir, "events")
    scored = score_metric(
        events, series="event_type", time="ts", value="value", horizons=horizons
    )
    return scored.drop("ts", "value")
