"""Load stage: write z-score messages to the collections and to a table of latest scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.functions.scores import is_finite
from tickloom.horizons import STANDARD_LABELS
from tickloom.sources.documents import DocumentStore, ParquetDocumentStore
from tickloom.sources.messages import decode_zscores, explode_scores
from tickloom.sources.scratch import resolve_output_folder, persisted
from tickloom.sources.store import PartitionedTable
from tickloom.sources.tables import drop_null_keys
from tickloom.sources.topics import Topic, get_captured_topic
from tickloom.streaming.runtime import LATEST_EVENT_METRIC, MicroBatchId, Run

_LATEST_SCORES_SCHEMA = (
    "symbol string, window_label string, event_time timestamp, msg_offset bigint,"
    " zscore_price double, scores_seen bigint"
)


def start_load(
    spark: SparkSession,
    scores: Topic,
    store: DocumentStore,
    run: Run,
    labels: Sequence[str] = STANDARD_LABELS,
) -> StreamingQuery:
    """Append each z-score entry to the collection for its horizon.

    One query writes all collections, so the topic is read once and any failed write stops the job.
    """

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        store.append(batch, labels, str(batch_id))

    entries_df = explode_scores(decode_zscores(run.read(spark, scores)), labels)
    max_event_time = F.max(F.unix_micros("event_time")).alias(LATEST_EVENT_METRIC)
    documents_df = entries_df.drop("msg_offset", "position").observe(
        "documents", max_event_time
    )
    return run.for_each_batch(documents_df, write_batch)


def load_collections_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the captured z-score topic into the collections, and return their documents."""
    folder = resolve_output_folder(spark, output)
    store = ParquetDocumentStore(f"{folder}/collections")
    start_load(
        spark,
        get_captured_topic(data_dir, "zscore_messages"),
        store,
        Run.backlog(folder),
    )
    return store.read(spark)


def _get_serving_table(path: str) -> PartitionedTable:
    return PartitionedTable(path, ("window_label",))


def start_latest_scores(
    spark: SparkSession,
    scores: Topic,
    table: str,
    run: Run,
    labels: Sequence[str] = STANDARD_LABELS,
) -> StreamingQuery:
    """Upsert the latest finite score per symbol and horizon into the serving table.

    Running totals are kept in streaming state and only their updated values are written, so
    replaying a micro-batch is idempotent.
    """
    key_columns = ["symbol", "window_label"]

    def upsert_batch(batch: DataFrame, _: MicroBatchId) -> None:
        with persisted(batch) as updates_df:
            _get_serving_table(table).upsert(updates_df, key_columns)

    latest_score = F.max(
        F.struct("event_time", "msg_offset", "position", "zscore_price")
    )
    latest_scores_df = (
        explode_scores(drop_null_keys(decode_zscores(run.read(spark, scores))), labels)
        .filter(is_finite("zscore_price"))
        .groupBy(*key_columns)
        .agg(latest_score.alias("newest"), F.count("*").alias("scores_seen"))
        .select(*key_columns, "newest.*", "scores_seen")
        .drop("position")
    )
    return run.for_each_batch(latest_scores_df, upsert_batch, mode="update")


def latest_scores_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the captured z-score topic into the table of latest scores, and return that table."""
    folder = resolve_output_folder(spark, output)
    table = f"{folder}/latest_scores"
    scores = get_captured_topic(data_dir, "zscore_messages")
    start_latest_scores(spark, scores, table, Run.backlog(folder))
    return _get_serving_table(table).read(
        spark, StructType.fromDDL(_LATEST_SCORES_SCHEMA)
    )
