"""Jobs that read what other jobs have written, and jobs that run a second time on new input."""

import datetime
import json
from functools import partial

import pytest
from pyarrow.parquet import read_table

from tests.compare import assert_same_rows
from tests.conftest import with_settings
from tests.feeds import (
    as_messages,
    timestamp_at,
    frame,
    collect_sorted_rows,
    tick_json,
    write_tables,
    zscore_json,
)
from tests.stand_ins import Kafka, MongoDB, stored
from tests.test_streams import TWO_HORIZONS, delete_last_commit, topic
from tickloom.horizons import Horizons
from tickloom.plans.archive.merge import tick_archive_merge
from tickloom.plans.archive.replay import (
    moving_topic_refill,
    tick_archive_replay,
    zscore_topic_refill,
)
from tickloom.plans.moving.statistics import moving_stats_backfill
from tickloom.plans.quality.polling import feed_gap_fill
from tickloom.plans.scoring.history import zscore_history_backfill
from tickloom.plans.stored.upkeep import collections_upsert
from tickloom.sources.documents import MongoCollections
from tickloom.sources.messages import decode_moving, decode_ticks, explode_windows
from tickloom.sources.tables import ENVELOPE_SCHEMA
from tickloom.sources.topics import FolderTopic, KafkaTopic
from tickloom.streaming.feed import start_dedup
from tickloom.streaming.load import start_load
from tickloom.streaming.moving import start_moving_stats
from tickloom.streaming.runtime import Run

DAY_S = 86_400
format_quote = '{{"symbol":"{}","price":"{}"}}'.format


def polls(times, symbol="A"):
    return [
        (time, symbol, timestamp_at(time), 200, 9, format_quote(symbol, 100 + time % 7))
        for time in times
    ]


def archive(times):
    return [
        (n, "AB"[n % 2], 100.0 + n % 7, timestamp_at(time), timestamp_at(time))
        for n, time in enumerate(times)
    ]


def test_a_replay_may_be_streamed_one_file_at_a_time(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", price_ticks=archive(range(1_600, 0, -4)))
    replay = tmp_path / "replay"
    eight_tasks = with_settings(spark, {"spark.sql.shuffle.partitions": "8"})
    tick_archive_replay(eight_tasks, data_dir, str(replay))
    assert len(list(replay.rglob("*.parquet"))) == 8

    def streamed(start, batch_bytes):
        output = FolderTopic(f"{tmp_path}/{start.__name__}-{batch_bytes}")
        source = FolderTopic(str(replay), batch_bytes=batch_bytes)
        start(spark, source, output, Run.backlog(f"{output.path}-run"))
        return output.read(spark)

    assert streamed(start_dedup, 1).count() == 400
    statistics = (
        decode_moving(streamed(start_moving_stats, limit)) for limit in (1, None)
    )
    assert_same_rows(*(explode_windows(rows).toArrow() for rows in statistics))


@pytest.mark.parametrize(
    "refill", [tick_archive_replay, moving_topic_refill, zscore_topic_refill]
)
def test_refills_are_in_time_order_and_need_a_new_topic(
    refill, overlapped, tmp_path_factory
):
    def check(spark, refill):
        folder = tmp_path_factory.mktemp("refill")
        data_dir = write_tables(
            folder / "data", price_ticks=archive(range(2_000, 0, -5))
        )
        session = with_settings(spark, {"spark.sql.shuffle.partitions": "8"})
        refill(session, data_dir, str(folder / "topic"))
        files = {
            path.stat().st_mtime_ns: path for path in folder.glob("topic/*/*.parquet")
        }
        messages = [
            row for time in sorted(files) for row in read_table(files[time]).to_pylist()
        ]
        payloads = [json.loads(message["msg_value"]) for message in messages]
        times = [
            payload.get("timestamp") or payload["event_time"] for payload in payloads
        ]
        offsets = [message["msg_offset"] for message in messages]
        assert (
            len(files) == 8
            and times == sorted(times)
            and offsets == sorted(set(offsets))
        )
        with pytest.raises(ValueError, match="new topic"):
            refill(session, data_dir, str(folder / "topic"))

    overlapped(check)


def test_a_second_gap_fill_publishes_exactly_the_new_ticks(spark, tmp_path):
    def run(tick_times, standby_times):
        ticks = as_messages([tick_json(time, 100) for time in tick_times])
        tables = {"tick_messages": ticks, "poll_responses": polls(standby_times)}
        feed_gap_fill(
            spark, write_tables(tmp_path / "data", **tables), str(tmp_path / "out")
        )
        return collect_sorted_rows(
            decode_ticks(FolderTopic(str(tmp_path / "out")).read(spark)), "event_time"
        )

    assert run([0, 100], [50]) == [(50,)]
    assert run([0, 100, 200], [50, 60, 150]) == [(50,), (60,), (150,)]


def test_rebuilt_collections_keep_nothing_stale_and_spare_their_neighbours(
    spark, tmp_path
):
    def labels(times, *lengths, **options):
        data_dir = write_tables(tmp_path / "data", price_ticks=archive(times))
        output = str(tmp_path / "out")
        horizons = Horizons.parse(lengths, "10s")
        scores = zscore_history_backfill(spark, data_dir, output, horizons, **options)
        return {label for (label,) in collect_sorted_rows(scores, "window_label")}

    assert labels(range(0, 60, 5), "30s", "1m") == {"30s", "1m"}
    assert labels(range(0, 60, 5), "2m") == {"2m"}
    assert labels(range(0, 60, 5), "5m", prefix="other-") == {"5m"}
    assert labels([], "2m") == set()
    assert spark.read.parquet(str(tmp_path / "out" / "collection=other-5m")).count()


def test_a_day_that_has_lost_its_ticks_is_emptied(spark, tmp_path):
    def days(times, day=None):
        data_dir = write_tables(tmp_path / "data", price_ticks=archive(times))
        windows = moving_stats_backfill(
            spark, data_dir, str(tmp_path / "out"), TWO_HORIZONS, day
        )
        return {date.day for (date,) in collect_sorted_rows(windows, "end_date")}

    assert days([-DAY_S, 0, DAY_S]) == {3, 4, 5}
    assert days([], datetime.date(2024, 9, 4)) == {3, 5}
    assert days([DAY_S]) == {5}


def test_the_archive_keeps_what_earlier_merges_brought(spark, tmp_path):
    def merge(archived, message_time):
        messages = as_messages([tick_json(message_time, 7)])
        data_dir = write_tables(
            tmp_path / "data", price_ticks=archived, tick_messages=messages
        )
        merged = tick_archive_merge(spark, data_dir, str(tmp_path / "out"))
        return collect_sorted_rows(merged, "event_time", "price", "source")

    first = [(1, "A", 1.0, timestamp_at(0), timestamp_at(0))]
    merge(first, 1)
    assert merge(first, 2) == [(0, 1, "archive"), (1, 7, "topic"), (2, 7, "topic")]
    later = [(2, "A", 3.0, timestamp_at(1), timestamp_at(1))]
    assert merge(later, 2) == [(0, 1, "archive"), (1, 3, "archive"), (2, 7, "topic")]


def test_the_collections_keep_what_earlier_merges_brought(spark, tmp_path):
    def merge(stored_score, message_time):
        tables = {
            "zscore_documents": [
                (time, "A", timestamp_at(time), "1m", stored_score) for time in (0, 10)
            ],
            "zscore_messages": as_messages([zscore_json(message_time, [("1m", 7.0)])]),
        }
        data_dir = write_tables(tmp_path / "data", **tables)
        merged = collections_upsert(spark, data_dir, str(tmp_path / "out"))
        return collect_sorted_rows(merged, "event_time", "zscore_price")

    assert merge(1.0, 10) == [(0, 1), (10, 7)]
    assert merge(1.0, 20) == [(0, 1), (10, 7), (20, 7)]
    assert merge(2.0, 30) == [(0, 2), (10, 7), (20, 7), (30, 7)]


def test_scores_travel_through_the_kafka_and_mongodb_connector_calls(spark, tmp_path):
    for stand_in in (Kafka, MongoDB):
        spark.dataSource.register(stand_in)
    scores = KafkaTopic(str(tmp_path), "scores", connector=Kafka.name())
    payloads = [
        zscore_json(0, [("30s", 1.5), ("1m", 2.5)]),
        zscore_json(10, [("1m", 3.5)]),
    ]
    scores.publish(frame(spark, ENVELOPE_SCHEMA, as_messages(payloads)), "first")
    assert collect_sorted_rows(scores.read(spark), "msg_value") == [
        (payload,) for payload in payloads
    ]

    store = MongoCollections(str(tmp_path), "prices", prefix="mine-")
    load = partial(
        start_load, spark, scores, store, Run.backlog(str(tmp_path)), ["30s", "1m"]
    )
    load()
    delete_last_commit(tmp_path / "checkpoint")
    load()
    for label, expected in {"30s": [1.5], "1m": [2.5, 3.5]}.items():
        by_id = {
            row["_id"]: row for row in stored(tmp_path / "prices" / f"mine-{label}")
        }
        assert sorted(row["zscore_price"] for row in by_id.values()) == expected
