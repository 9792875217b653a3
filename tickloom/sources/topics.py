"""Message topics backed by Kafka or by a directory of Parquet files.

Both backends expose the columns ``msg_offset``, ``msg_key``, ``msg_value`` and ``logged_at``.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import MILLISECOND
from tickloom.sources.deliveries import BatchCommitLog
from tickloom.sources.files import Location
from tickloom.sources.messages import encode_message
from tickloom.sources.store import create_empty_dataframe
from tickloom.sources.tables import (
    ENVELOPE_SCHEMA,
    SCHEMAS,
    has_fewer_splits_than_cores,
    spread,
    get_table_path,
)


class Topic(Protocol):
    """An append-only log of messages.

    Rows to publish have ``msg_key`` and ``msg_value``, or are unencoded records with a ``symbol``.
    """

    def read_stream(
        self, spark: SparkSession, limit_batches: bool = True, live: bool = False
    ) -> DataFrame:
        """Stream from the earliest offset. Set ``live`` if the reader will await new messages."""

    def read(self, spark: SparkSession, logged_after: int | None = None) -> DataFrame:
        """Read existing messages, optionally only those after a time in epoch microseconds."""

    def create(self, spark: SparkSession) -> None:
        """Initialize the topic so streams can start reading while it is still empty."""

    def publish(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch. ``batch_id`` must be stable across retries."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with exactly-once delivery. Unencoded records keep their types.

    Concurrent writers are not supported. Offsets are unique and increase across batches, and
    streams read each batch's files in partition order. ``batch_bytes`` limits the bytes read per
    micro-batch.
    """

    path: str
    schema: StructType | str = ENVELOPE_SCHEMA
    batch_bytes: int | None = None

    def read_stream(
        self, spark: SparkSession, limit_batches: bool = True, live: bool = False
    ) -> DataFrame:
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if self.batch_bytes and limit_batches:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        path = self.path
        if Location(spark, path).is_file():
            # The file source requires a directory or glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        stream_df = reader.parquet(path)
        # Only a bounded backlog is known to stay small enough to benefit from this shuffle.
        return (
            spread(stream_df)
            if not live and has_fewer_splits_than_cores(self.read(spark))
            else stream_df
        )

    def read(self, spark: SparkSession, logged_after: int | None = None) -> DataFrame:
        if not Location(spark, self.path).exists():
            return create_empty_dataframe(spark, self.schema)
        df = spark.read.schema(self.schema).parquet(self.path, recursiveFileLookup=True)
        return _filter_logged_after(df, logged_after)

    def create(self, spark: SparkSession) -> None:
        Location(spark, self.path).make_folder()

    def publish(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch unless it is already committed. Only retries may reuse a ``batch_id``."""
        commit_log = self._deliveries(df.sparkSession)
        if commit_log.has(batch_id):
            # Streaming state is only saved when the output is computed, so evaluate retries too.
            df.write.save(format="noop", mode="append")
        else:
            commit_log.add(df, batch_id)

    def publish_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append rows whose key is not yet in the topic. Idempotent for non-null keys."""
        commit_log = self._deliveries(df.sparkSession)
        missing_df = df.join(self.read(df.sparkSession), list(key_columns), "anti")
        commit_log.add(missing_df, uuid.uuid4().hex)

    def fill(self, df: DataFrame) -> None:
        """Write the topic's initial rows, raising ``ValueError`` if it is not empty."""
        commit_log = self._deliveries(df.sparkSession)
        if not self.read(df.sparkSession).isEmpty():
            raise ValueError(
                f"{self.path} already holds messages; a refill needs a new topic"
            )
        commit_log.add(df, uuid.uuid4().hex)

    def _deliveries(self, spark: SparkSession) -> BatchCommitLog:
        commit_log = BatchCommitLog(spark, self.path)
        commit_log.finish_interrupted()
        return commit_log


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector, with at-least-once delivery.

    Unencoded records are serialized as JSON. ``batch_messages`` limits the messages read per
    micro-batch. ``connector`` is the Spark data source format name.
    """

    servers: str
    name: str
    batch_messages: int | None = None
    connector: str = "kafka"

    def source_options(self, limit_batches: bool = False) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.batch_messages and limit_batches:
            options["maxOffsetsPerTrigger"] = str(self.batch_messages)
        return options

    def sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def read_stream(
        self, spark: SparkSession, limit_batches: bool = True, live: bool = False
    ) -> DataFrame:
        options = self.source_options(limit_batches)
        # Messages are keyed by symbol, so split partitions to avoid one task reading a hot key.
        options["minPartitions"] = str(spark.sparkContext.defaultParallelism)
        return self.from_records(
            spark.readStream.load(format=self.connector, **options)
        )

    def read(self, spark: SparkSession, logged_after: int | None = None) -> DataFrame:
        options = self.source_options()
        if logged_after is not None:
            options["startingTimestamp"] = str(logged_after // MILLISECOND)
            options["startingOffsetsByTimestampStrategy"] = "latest"
        df = self.from_records(spark.read.load(format=self.connector, **options))
        return _filter_logged_after(df, logged_after)

    def create(self, spark: SparkSession) -> None:
        """Do nothing: Kafka topics are created by the broker or its administrators."""

    def publish(self, df: DataFrame, batch_id: str) -> None:
        records_df = self.to_records(df)
        records_df.write.save(
            format=self.connector, mode="append", **self.sink_options()
        )

    @staticmethod
    def from_records(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to the message envelope schema."""
        return records_df.selectExpr(
            "offset AS msg_offset",
            "string(key) AS msg_key",
            "string(value) AS msg_value",
            "timestamp AS logged_at",
        )

    @staticmethod
    def to_records(df: DataFrame) -> DataFrame:
        """Convert messages or unencoded records to Kafka ``key`` and ``value`` columns."""
        if "msg_value" not in df.columns:
            df = df.select(*encode_message(*df.columns))
        return df.selectExpr("msg_key AS key", "msg_value AS value")


def _filter_logged_after(messages: DataFrame, cutoff_micros: int | None) -> DataFrame:
    if cutoff_micros is None:
        return messages
    return messages.filter(
        F.col("logged_at") > F.timestamp_micros(F.lit(cutoff_micros))
    )


def parse_topic(address: str, of_responses: bool = False) -> Topic:
    """Parse ``kafka://host:port[,host:port]/name`` or a directory path into a topic.

    A ``?batch=N`` suffix limits each micro-batch to N messages (Kafka) or N bytes (directory).
    Poll responses are collector log rows, not messages, so they must be read from a directory.
    """
    address, _, raw_limit = address.partition("?batch=")
    batch_limit = int(raw_limit) if raw_limit else None
    if not address.startswith("kafka://"):
        return FolderTopic(
            address,
            SCHEMAS["poll_responses"] if of_responses else ENVELOPE_SCHEMA,
            batch_limit,
        )
    if of_responses:
        raise ValueError("poll responses are read from a folder")
    match = re.fullmatch(r"kafka://([^/]+)/([^/]+)", address)
    if match is None:
        raise ValueError(f"expected kafka://servers/topic, got {address!r}")
    return KafkaTopic(match[1], match[2], batch_limit)


def get_captured_topic(data_dir: str, table_name: str) -> FolderTopic:
    """Return a topic backed by a table in the data directory."""
    return FolderTopic(get_table_path(data_dir, table_name), SCHEMAS[table_name])
