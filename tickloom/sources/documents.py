"""The z-score collections: one per horizon, holding one document per scored tick."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.scores import finite_or_null, is_finite
from tickloom.horizons import STANDARD_LABELS
from tickloom.sources.scratch import persisted
from tickloom.sources.store import PartitionedTable
from tickloom.sources.tables import drop_null_keys

COLLECTION_PREFIX = "price-zscore-"
DOCUMENT_SCHEMA = (
    "timestamp timestamp, symbol string, window string, zscore_price double"
)
SCORE_KEY = ("symbol", "event_time", "window_label")

STORE_VARIABLE = "TICKLOOM_STORE"
DATABASE_VARIABLE = "TICKLOOM_DATABASE"
PREFIX_VARIABLE = "TICKLOOM_COLLECTION_PREFIX"

_DOCUMENT_FIELD_NAMES = {"event_time": "timestamp", "window_label": "window"}


def to_documents(scores: DataFrame, prefix: str = COLLECTION_PREFIX) -> DataFrame:
    """Rename score columns to document field names and add the target ``collection``."""
    collection = F.concat(F.lit(prefix), "window_label")
    return scores.withColumn("collection", collection).withColumnsRenamed(
        _DOCUMENT_FIELD_NAMES
    )


def from_documents(documents: DataFrame) -> DataFrame:
    """Rename document fields to the column names used by the jobs."""
    return documents.withColumnsRenamed(
        {field_name: column for column, field_name in _DOCUMENT_FIELD_NAMES.items()}
    )


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by symbol, time and label, keeping the latest score and a count of ``copies``."""
    latest_score = F.max_by("zscore_price", "doc_id").alias("zscore_price")
    return (
        drop_null_keys(documents)
        .groupBy(*SCORE_KEY)
        .agg(latest_score, F.count("*").alias("copies"))
    )


def get_latest_scores(documents: DataFrame) -> DataFrame:
    """Return the latest score per symbol, time and label, dropping keys where it is not finite."""
    return (
        get_latest_documents(documents).filter(is_finite("zscore_price")).drop("copies")
    )


def pivot_latest_scores(
    documents: DataFrame, labels: Sequence[str] = STANDARD_LABELS
) -> DataFrame:
    """Pivot the latest scores per symbol and time into ``z_<label>`` columns in one aggregation."""

    def get_latest_score(label: str) -> Column:
        latest_score = F.expr(
            f"max_by(zscore_price, IF(window_label = '{label}', doc_id, NULL))"
        )
        return finite_or_null(latest_score).alias(f"z_{label}")

    return (
        drop_null_keys(documents)
        .groupBy("symbol", "event_time")
        .agg(*map(get_latest_score, labels))
    )


class DocumentStore(Protocol):
    """A store that the load stage appends documents to."""

    def append(self, scores: DataFrame, labels: Sequence[str], batch_name: str) -> None:
        """Write one batch. Must be idempotent for a given ``batch_name``."""


@dataclass(frozen=True)
class ParquetDocumentStore:
    """Document store backed by independently readable ``collection=<name>`` Parquet partitions."""

    path: str
    prefix: str = COLLECTION_PREFIX

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.path, ("collection", "delivery"))

    def append(self, scores: DataFrame, labels: Sequence[str], batch_name: str) -> None:
        documents = to_documents(scores, self.prefix)
        self._table.replace_partitions(
            documents.withColumn("delivery", F.lit(batch_name))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the documents from all collections."""
        schema = StructType.fromDDL(f"collection string, {DOCUMENT_SCHEMA}")
        return from_documents(self._table.read(spark, schema))


@dataclass(frozen=True)
class MongoCollections:
    """Document store backed by MongoDB, using the MongoDB Spark connector."""

    uri: str = field(repr=False)
    database: str
    prefix: str = COLLECTION_PREFIX

    def write_options(self, label: str) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.prefix + label,
            "operationType": "replace",
            "upsertDocument": "true",
        }

    @staticmethod
    def with_ids(scores: DataFrame, batch_name: str) -> DataFrame:
        """Build documents whose ``_id`` is stable across retries and unique even for duplicates."""
        fields = StructType.fromDDL(DOCUMENT_SCHEMA).names
        numbered = to_documents(scores).groupBy(*fields).count()
        numbered = numbered.withColumn("copy", F.expr("explode(sequence(1, count))"))
        hash_input = F.to_json(
            F.struct(F.lit(batch_name), *fields, "copy"), {"timeZone": "UTC"}
        )
        return numbered.select(F.sha2(hash_input, 256).alias("_id"), *fields)

    def append(self, scores: DataFrame, labels: Sequence[str], batch_name: str) -> None:
        with persisted(self.with_ids(scores, batch_name)) as documents:
            for label in labels:
                collection = documents.filter(F.col("window") == label)
                collection.write.save(
                    format="mongodb", mode="append", **self.write_options(label)
                )


def create_store_from_environment(
    environment: Mapping[str, str] = os.environ,
) -> DocumentStore:
    """Create a store from ``TICKLOOM_STORE``, a MongoDB connection string or a folder path.

    The value is read from the environment to keep credentials out of command lines.
    ``TICKLOOM_COLLECTION_PREFIX`` is prepended to the horizon label to form collection names.
    """
    location = environment.get(STORE_VARIABLE)
    if not location:
        raise ValueError(
            f"set {STORE_VARIABLE} to a folder or a MongoDB connection string"
        )
    prefix = environment.get(PREFIX_VARIABLE, COLLECTION_PREFIX)
    if location.startswith(("mongodb://", "mongodb+srv://")):
        return MongoCollections(
            location, environment.get(DATABASE_VARIABLE, "prices"), prefix
        )
    return ParquetDocumentStore(location, prefix)
