"""Tests for folder topics and the options and records passed to the Kafka and MongoDB connectors.

The addresses and password are dummy values; no connections are made.
"""

import json

import pytest

from tests.feeds import as_messages, timestamp_at, frame, collect_sorted_rows
from tickloom.sources.documents import (
    ParquetDocumentStore,
    MongoCollections,
    create_store_from_environment,
)
from tickloom.sources.files import Location
from tickloom.sources.tables import ENVELOPE_SCHEMA
from tickloom.sources.topics import FolderTopic, KafkaTopic, parse_topic

SCORE_SCHEMA = (
    "symbol string, event_time timestamp, window_label string, zscore_price double"
)


def test_parses_topic_addresses():
    assert parse_topic("/feed/ticks") == FolderTopic("/feed/ticks")
    assert parse_topic("/feed/ticks?batch=64") == FolderTopic(
        "/feed/ticks", batch_bytes=64
    )
    assert parse_topic("kafka://a:1,b:2/ticks?batch=500") == KafkaTopic(
        "a:1,b:2", "ticks", 500
    )
    with pytest.raises(ValueError):
        parse_topic("kafka://a:1")


def test_publish_is_idempotent_per_delivery_id(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for payload, delivery_id in [("a", "first"), ("a", "first"), ("b", "second")]:
        topic.publish(
            frame(spark, ENVELOPE_SCHEMA, as_messages([payload])), delivery_id
        )
    assert collect_sorted_rows(topic.read(spark), "msg_value") == [("a",), ("b",)]


def test_retry_completes_partial_publish_on_object_store(spark, tmp_path, monkeypatch):
    topic = FolderTopic(str(tmp_path))
    original_move_to = Location.move_to
    messages = spark.range(0, 6, 1, 3).selectExpr("string(id) AS msg_value")

    def crash_at_second_file(source, target):
        if "part-00001" in source.path:
            raise OSError("crashed while moving a delivery into place")
        original_move_to(source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Location, "touch", lambda file: False)
        patched.setattr(Location, "move_to", crash_at_second_file)
        topic.publish(messages, "first")
    assert topic.read(spark).count() == 2
    for delivery_id in ("first", "second"):
        topic.publish(messages, delivery_id)
    published = collect_sorted_rows(topic.read(spark), "msg_offset", "msg_value")
    assert len(dict(published)) == len(published) == 12
    assert sorted(value for _, value in published[:6]) == list("012345")


def test_kafka_reads_from_earliest_offsets():
    topic = KafkaTopic("a:1", "ticks", 500)
    assert topic.source_options(limit_batches=True) == {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "ticks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.sink_options() == {"kafka.bootstrap.servers": "a:1", "topic": "ticks"}


def test_rows_serialize_to_kafka_as_json_keyed_by_symbol(spark):
    sent = KafkaTopic.to_records(
        frame(spark, SCORE_SCHEMA, [("Ø", timestamp_at(0), "1m", None)])
    )
    received = sent.selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "7L AS offset",
        "now() AS timestamp",
    )
    ((offset, key, value, _),) = collect_sorted_rows(KafkaTopic.from_records(received))
    expected = {
        "symbol": "Ø",
        "event_time": "2024-09-04T12:00:00.000Z",
        "window_label": "1m",
    }
    assert (offset, key, json.loads(value)) == (7, "Ø", expected)


def test_store_is_configured_from_environment_variables():
    assert create_store_from_environment(
        {"TICKLOOM_STORE": "/c"}
    ) == ParquetDocumentStore("/c")
    store = create_store_from_environment(
        {"TICKLOOM_STORE": "mongodb://user:secret@db.invalid"}
    )
    assert store.write_options("5m")["collection"] == "price-zscore-5m"
    assert "secret" not in repr(store)
    env_with_prefix = {"TICKLOOM_STORE": "/c", "TICKLOOM_COLLECTION_PREFIX": "z-"}
    assert create_store_from_environment(env_with_prefix) == ParquetDocumentStore(
        "/c", "z-"
    )
    with pytest.raises(ValueError, match="TICKLOOM_STORE"):
        create_store_from_environment({})


def test_document_ids_are_stable_on_retry_and_unique_for_duplicates(spark):
    def generate_ids(delivery_id):
        scores = frame(
            spark,
            SCORE_SCHEMA,
            [("A", timestamp_at(0), "1m", 1.0)] * 2 + [(None, None, "1m", None)],
        )
        return set(
            collect_sorted_rows(MongoCollections.with_ids(scores, delivery_id), "_id")
        )

    assert len(generate_ids("first")) == 3
    assert generate_ids("first") == generate_ids("first")
    assert not generate_ids("first") & generate_ids("second")
