"""Apply retention to the collections by rolling up expired documents into hourly summaries.

A day's summaries share a partition with its documents. One journaled rewrite therefore adds the
summaries and removes the documents, so a crash cannot double-count or lose a document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.scores import finite_or_null
from tickloom.functions.times import HOUR, date_of, floor_time, timestamp_literal
from tickloom.plans.stored.upkeep import collection_store
from tickloom.sources.documents import COLLECTION_PREFIX, from_documents, to_documents
from tickloom.sources.files import Location
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.store import PartitionedTable
from tickloom.sources.tables import read_table

DEFAULT_CUTOFF = "2024-09-04T00:00:00Z"

_DOCUMENT_KEYS = ["collection", "day", "window", "symbol", "timestamp"]
_STORE_SCHEMA = (
    "tier string, window string, symbol string, timestamp timestamp, doc_id bigint,"
    " zscore_price double, document_count bigint, score_count bigint, mean_zscore double,"
    " std_zscore double, min_zscore double, max_zscore double, collection string, day date"
)


def expire_documents(
    spark: SparkSession, store: PartitionedTable, cutoff: Column
) -> None:
    """Summarise and remove documents before the cutoff, rewriting only the affected partitions."""
    is_expired = (F.col("tier") == "kept") & (F.col("timestamp") < cutoff)

    def roll_up_expired(stored: DataFrame, expired: DataFrame) -> DataFrame:
        existing_summaries = stored.filter("tier = 'summary'")
        summaries = _merge_hourly_summaries(
            existing_summaries.unionByName(
                _summarise_hourly(expired), allowMissingColumns=True
            )
        )
        retained = stored.filter(
            (F.col("tier") == "kept") & (F.col("timestamp") >= cutoff)
        )
        return retained.unionByName(summaries, allowMissingColumns=True)

    stored = store.current(spark, StructType.fromDDL(_STORE_SCHEMA))
    store.merge(
        stored.filter((F.col("day") <= date_of(cutoff)) & is_expired), roll_up_expired
    )


def _summarise_hourly(documents: DataFrame) -> DataFrame:
    """Aggregate by hour, counting all documents but using only each key's latest score, if finite."""
    latest_score = finite_or_null(F.max_by("zscore_price", "doc_id")).alias("score")
    return (
        documents.groupBy(_DOCUMENT_KEYS)
        .agg(F.count("*").alias("copies"), latest_score)
        .withColumn("timestamp", floor_time("timestamp", HOUR))
        .groupBy(_DOCUMENT_KEYS)
        .agg(
            F.sum("copies").alias("document_count"),
            F.count("score").alias("score_count"),
            F.avg("score").alias("mean_zscore"),
            F.stddev_samp("score").alias("std_zscore"),
            F.min("score").alias("min_zscore"),
            F.max("score").alias("max_zscore"),
        )
    )


def _merge_hourly_summaries(summaries: DataFrame) -> DataFrame:
    """Merge hourly summaries by key. Assumes at most two per key: one stored and one new."""
    count = "sum(score_count)"
    within_sum_sq = "nvl(sum(pow(std_zscore, 2) * (score_count - 1)), 0)"
    mean_diff_sq = "pow(max(mean_zscore) - min(mean_zscore), 2)"
    between_sum_sq = f"{mean_diff_sq} * min(score_count) * max(score_count) / {count}"
    stddev = f"sqrt(({within_sum_sq} + {between_sum_sq}) / ({count} - 1))"
    return summaries.groupBy(_DOCUMENT_KEYS).agg(
        F.lit("summary").alias("tier"),
        F.sum("document_count").alias("document_count"),
        F.expr(f"{count} AS score_count"),
        F.expr(f"try_divide(sum(mean_zscore * score_count), {count}) AS mean_zscore"),
        F.expr(f"IF({count} > 1, {stddev}, NULL) AS std_zscore"),
        F.min("min_zscore").alias("min_zscore"),
        F.max("max_zscore").alias("max_zscore"),
    )


def collections_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    prefix: str = COLLECTION_PREFIX,
) -> DataFrame:
    """Replace documents before the cutoff with hourly summaries and return the store's contents.

    If the store at ``output`` does not exist yet, it is seeded with the documents in ``data_dir``.
    """
    store = collection_store(resolve_output_folder(spark, output))
    seed_marker = Location(spark, f"{store.path}/_filling")
    if store.is_new(spark):
        seed_marker.make_folder()
    if seed_marker.exists() and not seed_marker.is_complete():
        documents = to_documents(
            read_table(spark, data_dir, "zscore_documents"), prefix
        )
        extra_columns = {"tier": F.lit("kept"), "day": date_of("timestamp")}
        store.replace_partitions(documents.withColumns(extra_columns))
        seed_marker.mark_complete()
    expire_documents(spark, store, timestamp_literal(cutoff))
    return from_documents(store.read(spark, StructType.fromDDL(_STORE_SCHEMA))).drop(
        "collection", "day"
    )
