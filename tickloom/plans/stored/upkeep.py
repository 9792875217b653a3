"""Keep the collections in sync with the z-score topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, date_of, floor_time
from tickloom.horizons import STANDARD_LABELS
from tickloom.sources.documents import (
    COLLECTION_PREFIX,
    SCORE_KEY,
    get_latest_documents,
    from_documents,
    to_documents,
)
from tickloom.sources.messages import decode_zscores, explode_scores
from tickloom.sources.scratch import materialize, resolve_output_folder
from tickloom.sources.store import PartitionedTable
from tickloom.sources.tables import drop_null_keys, read_payloads, read_table

_UPSERT_KEYS = ["timestamp", "symbol", "window", "collection", "day"]


def _filter_documents_by_label(
    documents: DataFrame, labels: Sequence[str]
) -> DataFrame:
    return drop_null_keys(documents).filter(F.col("window_label").isin(*labels))


def _decode_published_scores(messages: DataFrame, labels: Sequence[str]) -> DataFrame:
    return explode_scores(drop_null_keys(decode_zscores(messages)), labels)


def get_latest_entries(
    messages: DataFrame, labels: Sequence[str] = STANDARD_LABELS
) -> DataFrame:
    """Return the latest published score per symbol, time and label."""
    latest_score = F.max_by("zscore_price", F.struct("msg_offset", "position")).alias(
        "zscore_price"
    )
    return (
        _decode_published_scores(messages, labels).groupBy(*SCORE_KEY).agg(latest_score)
    )


def collection_store(path: str) -> PartitionedTable:
    """Return a table partitioned by collection and day, so merges rewrite only affected days."""
    return PartitionedTable.by_day(path, "collection", "day")


def _to_store_documents(scores: DataFrame, prefix: str, from_topic: bool) -> DataFrame:
    action = F.lit("inserted" if from_topic else "kept")
    extra_columns = {
        "action": action,
        "from_topic": F.lit(from_topic),
        "day": date_of("event_time"),
    }
    return to_documents(scores.withColumns(extra_columns), prefix)


def _seed_store(store: PartitionedTable, documents: DataFrame) -> None:
    """Upsert new or changed documents without overwriting scores that came from the topic."""
    spark = documents.sparkSession
    if store.is_new(spark):
        store.replace_partitions(documents)
        return
    stored = store.current(spark, documents.schema).alias("old")
    keep_existing = F.expr("old.from_topic OR old.zscore_price <=> new.zscore_price")
    key_conditions = [
        F.col(f"old.{name}") == F.col(f"new.{name}") for name in _UPSERT_KEYS
    ]
    changes = documents.alias("new").join(
        stored, [*key_conditions, keep_existing], "anti"
    )
    store.upsert(materialize(changes), _UPSERT_KEYS)


def upsert_scores(
    store: PartitionedTable,
    messages: DataFrame,
    labels: Sequence[str] = STANDARD_LABELS,
    prefix: str = COLLECTION_PREFIX,
) -> None:
    """Upsert the latest published entry for each key, even if its score is null.

    Each document's ``action`` records how the latest merge into its day partition affected it.
    """

    def merge_documents(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            stored.alias("old")
            .join(incoming.alias("new"), _UPSERT_KEYS, "full")
            .selectExpr(
                *_UPSERT_KEYS,
                "nvl2(new.action, new.zscore_price, old.zscore_price) AS zscore_price",
                "nvl2(new.action, nvl2(old.action, 'updated', 'inserted'), 'kept') AS action",
                "coalesce(new.from_topic, old.from_topic) AS from_topic",
            )
        )

    incoming = get_latest_entries(messages, labels)
    store.merge(
        materialize(_to_store_documents(incoming, prefix, from_topic=True)),
        merge_documents,
    )


def collections_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = COLLECTION_PREFIX,
) -> DataFrame:
    """Merge the z-score topic into the stored collections, leaving one document per key.

    Scores merged by earlier runs are preserved even if their messages have expired from the topic.
    """
    documents = _filter_documents_by_label(
        read_table(spark, data_dir, "zscore_documents"), STANDARD_LABELS
    )
    seed_documents = _to_store_documents(
        get_latest_documents(documents).drop("copies"), prefix, from_topic=False
    )
    store = collection_store(resolve_output_folder(spark, output))
    _seed_store(store, seed_documents)
    upsert_scores(
        store, read_payloads(spark, data_dir, "zscore_messages"), prefix=prefix
    )
    return from_documents(store.read(spark, seed_documents.schema)).drop(
        "collection", "day", "from_topic"
    )


def audit_load(
    messages: DataFrame, documents: DataFrame, labels: Sequence[str] = STANDARD_LABELS
) -> DataFrame:
    """Count published, stored, not yet loaded and surplus scores per label and hour."""
    published = _decode_published_scores(messages, labels).selectExpr(
        *SCORE_KEY, "true AS is_published"
    )
    stored = _filter_documents_by_label(documents, labels).selectExpr(
        *SCORE_KEY, "false AS is_published"
    )
    return (
        published.unionByName(stored)
        .groupBy(*SCORE_KEY)
        .agg(
            F.expr("count_if(is_published) AS published"),
            F.expr("count_if(NOT is_published) AS stored"),
        )
        .groupBy("window_label", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            F.expr("sum(published) AS published"),
            F.expr("sum(stored) AS stored"),
            F.expr("sum(greatest(published - stored, 0)) AS not_loaded"),
            F.expr("sum(greatest(stored - published, 0)) AS surplus"),
        )
    )


def collection_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the z-score topic with the collections."""
    return audit_load(
        read_payloads(spark, data_dir, "zscore_messages"),
        read_table(spark, data_dir, "zscore_documents"),
    )
