"""Back up raw messages beyond topic retention, in a few files per topic and hour."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import HOUR, timestamp_literal, period_index, period_start
from tickloom.sources.scratch import materialize, resolve_output_folder
from tickloom.sources.store import PartitionedTable
from tickloom.sources.tables import ENVELOPE_SCHEMA, read_table

TOPICS = ("tick", "moving", "zscore")
# Simulated schedule: the time of the first run, and the retention cutoff at the second run.
FIRST_RUN_AT = "2024-09-04T12:01:00Z"
EXPIRED_BEFORE = "2024-09-04T12:00:00Z"

_BACKUP_SCHEMA = f"topic string, {ENVELOPE_SCHEMA}, hour bigint, copied_in_run int"


class TopicBackup:
    """An exact copy of every message seen by a backup run. Payloads are never parsed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._schema = StructType.fromDDL(_BACKUP_SCHEMA)
        self._table = PartitionedTable(path, ("topic", "hour"), rebalance=True)

    def read(self) -> DataFrame:
        """Return the stored messages with their ``topic``, ``hour_start`` and ``copied_in_run``."""
        stored = self._table.read(self._spark, self._schema)
        with_hour_start = stored.withColumn("hour", period_start(F.col("hour"), HOUR))
        return with_hour_start.withColumnRenamed("hour", "hour_start")

    def copy(self, topics: Mapping[str, DataFrame], run_id: int) -> None:
        """Insert messages whose topic and offset are not yet stored, writing only affected partitions.

        Existing hourly partitions are rewritten together with the new messages, which compacts them.
        """
        topic_dfs = (
            messages.withColumn("topic", F.lit(name))
            for name, messages in topics.items()
        )
        metadata_columns = {
            "hour": period_index("logged_at", HOUR),
            "copied_in_run": F.lit(run_id),
        }
        incoming = (
            reduce(DataFrame.union, topic_dfs)
            .withColumns(metadata_columns)
            .select(self._schema.names)
        )
        if self._table.is_new(self._spark):
            self._table.replace_partitions(incoming)
            return

        # Predicate pushdown uses file statistics to skip files whose offsets have all expired.
        unexpired = F.lit(False)
        for topic, min_offset in incoming.groupBy("topic").min("msg_offset").collect():
            unexpired |= (F.col("topic") == topic) & (F.col("msg_offset") >= min_offset)
        stored = self._table.current(self._spark, self._schema).filter(unexpired)
        self._table.insert(
            materialize(incoming.join(stored, ["topic", "msg_offset"], "anti"))
        )


def topic_backup_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Back up the captured topics in two overlapping runs, and return the backup's contents."""
    backup = TopicBackup(spark, resolve_output_folder(spark, output))
    captured = {
        topic: read_table(spark, data_dir, f"{topic}_messages") for topic in TOPICS
    }
    logged_at = F.col("logged_at")
    run_filters = logged_at < timestamp_literal(
        FIRST_RUN_AT
    ), logged_at >= timestamp_literal(EXPIRED_BEFORE)
    for run_id, is_visible in enumerate(run_filters, 1):
        backup.copy(
            {
                topic: messages.filter(is_visible)
                for topic, messages in captured.items()
            },
            run_id,
        )
    return backup.read()
