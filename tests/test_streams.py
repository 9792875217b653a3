"""Tests for streaming stage output across restarts, crashes and late data."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tests.conftest import with_settings
from tests.feeds import (
    append_file,
    as_messages,
    timestamp_at,
    moving_stats_json,
    collect_sorted_rows,
    tick_json,
    write_tables,
    zscore_json,
)
from tickloom.functions.times import SECOND
from tickloom.horizons import Horizons
from tickloom.operators.groups import MAX_GROUP_ROWS_SETTING
from tickloom.sources.messages import decode_ticks, decode_waits
from tickloom.sources.tables import SCHEMAS
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.chain import run_chain
from tickloom.streaming.drills import moving_stats_live_lateness
from tickloom.streaming.ewma import start_ewma_scores
from tickloom.streaming.extract import run_extract
from tickloom.streaming.feed import start_dedup
from tickloom.streaming.higher_lower import start_higher_lower
from tickloom.streaming.moving import aggregate_closed_windows, start_moving_stats
from tickloom.streaming.progress import get_finished_batches
from tickloom.streaming.runtime import Run

TICKS = "tick_messages"
MOVING = "moving_messages"
SCORES = "zscore_messages"
POLL_RESPONSES_TABLE = "poll_responses"
TWO_HORIZONS = Horizons.parse(["30s", "1m"], "10s")


def topic(base_dir: Path, table: str) -> FolderTopic:
    return FolderTopic(str(base_dir / table), SCHEMAS[table])


def publish_payloads(
    base_dir: Path, table: str, payloads: list[str], first_offset: int = 0
) -> FolderTopic:
    append_file(base_dir / table, table, as_messages(payloads, first_offset))
    return topic(base_dir, table)


def read_payloads(spark, source_topic: FolderTopic) -> list[tuple[str, dict]]:
    messages = collect_sorted_rows(source_topic.read(spark), "msg_key", "msg_value")
    return [(key, json.loads(value)) for key, value in messages]


def state_rows(query) -> int:
    return sum(
        operator.numRowsTotal
        for operator in get_finished_batches(query)[-1].stateOperators
    )


def publish_feed_half(base_dir: Path, half: int) -> None:
    """Publish one half of a feed. The second half starts with a duplicate and slightly late data."""
    times = [range(0, 300, 5), [295, 292, *range(300, 400, 5), *range(450, 700, 5)]][
        half
    ]
    events = [(time, symbol) for time in times for symbol in "AB"]
    aligned_events = [(time, symbol) for time, symbol in events if time % 10 == 0]
    format_quote = '{{"symbol":"{}","price":"7.5"}}'.format
    append_file(
        base_dir / POLL_RESPONSES_TABLE,
        POLL_RESPONSES_TABLE,
        [(t, s, timestamp_at(t), 200, 9, format_quote(s)) for t, s in events],
    )
    for table, payloads in {
        TICKS: [tick_json(t, 100 + t * ord(s) % 7, s) for t, s in events],
        MOVING: [
            moving_stats_json(t - 20, [("30s", 100, 2)], s) for t, s in aligned_events
        ],
        SCORES: [zscore_json(t, [("30s", t % 7), ("1h", -4)], s) for t, s in events],
    }.items():
        publish_payloads(base_dir, table, payloads, first_offset=1_000 * half)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the last commit to simulate a crash after a micro-batch has written its output."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def test_extract_reports_skipped_responses(spark, tmp_path, caplog):
    valid_body = '{"symbol":"A","price":"68400.50"}'
    responses = [
        (200, valid_body),
        (None, None),
        (203, valid_body),
        (200, "<html>"),
        (200, '{"symbol":"A"}'),
    ]
    rows = [
        (n, "A", timestamp_at(0.478123), status, 9, body)
        for n, (status, body) in enumerate(responses)
    ]
    append_file(tmp_path / POLL_RESPONSES_TABLE, POLL_RESPONSES_TABLE, rows)
    ticks = topic(tmp_path, TICKS)
    outcomes = run_extract(
        spark, topic(tmp_path, POLL_RESPONSES_TABLE), ticks, Run.backlog(str(tmp_path))
    )
    assert read_payloads(spark, ticks) == [
        (
            "A",
            {"symbol": "A", "price": 68400.5, "event_time": "2024-09-04T12:00:00.400Z"},
        )
    ]
    assert outcomes == {"tick": 1, "no_answer": 1, "http_error": 1, "bad_body": 2}
    assert "'bad_body': 2" in caplog.text


def test_extract_counts_outcomes_beyond_recent_progress_limit(spark, tmp_path):
    for n in range(9):
        append_file(
            tmp_path / POLL_RESPONSES_TABLE,
            POLL_RESPONSES_TABLE,
            [(n, "A", timestamp_at(n), 429, 9, None)],
        )
    session = with_settings(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}
    )
    responses = FolderTopic(
        str(tmp_path / POLL_RESPONSES_TABLE),
        SCHEMAS[POLL_RESPONSES_TABLE],
        batch_bytes=1,
    )
    outcomes = run_extract(
        session, responses, topic(tmp_path, TICKS), Run.backlog(str(tmp_path))
    )
    assert +outcomes == {"http_error": 9}


def test_wait_times_are_published_to_both_topics_and_evicted_from_state(
    spark, tmp_path
):
    ticks = publish_payloads(
        tmp_path, TICKS, [tick_json(0, 100), tick_json(3.2, 101), tick_json(4_000, 1)]
    )
    higher, lower = (FolderTopic(str(tmp_path / name)) for name in ("higher", "lower"))
    query = start_higher_lower(spark, ticks, higher, lower, Run.backlog(str(tmp_path)))
    first_tick = {"timestamp": "2024-09-04T12:00:00.000Z"}
    assert read_payloads(spark, higher)[0] == (
        "A",
        {**first_tick, "higher_window": 3.2},
    )
    assert read_payloads(spark, lower)[0] == ("A", {**first_tick, "lower_window": 20.0})
    assert state_rows(query) == 1


def test_closed_windows_are_evicted_from_state(spark, tmp_path):
    old_ticks = [tick_json(0, 100, f"S{n}") for n in range(50)]
    ticks = publish_payloads(tmp_path, TICKS, [*old_ticks, tick_json(3_620, 100)])
    query = start_moving_stats(
        spark, ticks, topic(tmp_path, MOVING), Run.backlog(str(tmp_path))
    )
    assert state_rows(query) == 1


def test_late_tick_is_excluded_only_from_closed_windows(spark, tmp_path):
    on_time = [(1, 100), (35, 100)]
    delayed = [(5, 400), (80, 100)]
    arrivals = [
        (0, on_time[0]),
        (1, on_time[1]),
        (9, delayed[0]),
        *[(9, delayed[1])] * 3,
    ]
    messages = [
        (n, None, tick_json(*tick), timestamp_at(time))
        for n, (time, tick) in enumerate(arrivals)
    ]
    data_dir = write_tables(tmp_path, tick_messages=messages)
    stats = moving_stats_live_lateness(spark, data_dir, pieces=2, trigger=SECOND)
    means = dict(
        collect_sorted_rows(
            stats.filter("window_label = '1m'"), "window_end", "avg_price"
        )
    )
    assert means == {10: 100, 20: 100, 30: 250, 40: 200, 50: 200, 60: 200}


def write_out_of_order_ticks(base_dir: Path, ticks_per_timestamp: int = 1):
    """Write six micro-batches of ticks that may be minutes late.

    Return the (time, price, watermark on arrival) tuples, the final watermark and the topic.
    """
    rng, sent, watermark = random.Random(8), [], -1e9
    for start in range(0, 900, 150):
        times = [start + rng.randrange(-90, 150) for _ in range(40)]
        ticks = [
            (time, rng.randint(1, 5 * ticks_per_timestamp))
            for time in times * ticks_per_timestamp
        ]
        publish_payloads(
            base_dir,
            TICKS,
            [tick_json(*tick) for tick in ticks],
            first_offset=len(sent),
        )
        sent += [(*tick, watermark) for tick in ticks]
        watermark = max(time for time, *_ in sent) - 10
    return sent, watermark, FolderTopic(str(base_dir / TICKS), batch_bytes=1)


def test_window_counts_match_ticks_received_before_close(spark, tmp_path):
    horizons = Horizons.parse(["10s", "20s"], "5s")
    sent, last_watermark, ticks = write_out_of_order_ticks(tmp_path)
    run = Run.backlog(str(tmp_path))
    closed_windows = aggregate_closed_windows(
        decode_ticks(run.read(spark, ticks)), run, horizons
    )
    output = FolderTopic(str(tmp_path / "output"), closed_windows.schema)
    run.publish(closed_windows, output)
    windows = output.read(spark)
    counts_10s, counts_20s = (
        Counter(
            end
            for time, _, watermark in sent
            for end in range(time // 5 * 5 + 5, time + duration + 1, 5)
            if watermark < end <= last_watermark
        )
        for duration in (10, 20)
    )
    expected = [(end, counts_10s[end], counts_20s[end]) for end in sorted(counts_10s)]
    assert (
        collect_sorted_rows(windows, "window_end", "count_10s", "count_20s") == expected
    )


@pytest.mark.parametrize(
    ("group_rows", "per_instant"), [("1000000", 1), ("8", 12), ("1200", 12)]
)
def test_wait_times_exclude_late_ticks(spark, tmp_path, group_rows, per_instant):
    """Cover bursts in none, all and only some of the micro-batches."""
    sent, last_watermark, ticks = write_out_of_order_ticks(tmp_path, per_instant)
    higher, lower = (FolderTopic(str(tmp_path / name)) for name in ("higher", "lower"))
    session = with_settings(spark, {MAX_GROUP_ROWS_SETTING: group_rows})
    start_higher_lower(session, ticks, higher, lower, Run.backlog(str(tmp_path)))
    wait_times = decode_waits(higher.read(spark), "higher")
    on_time = [(time, price) for time, price, watermark in sent if time > watermark]
    expected = [
        (time, min([20, *(t - time for t, p in on_time if t > time and p > price)]))
        for time, price in on_time
        if time + 20 < last_watermark
    ]
    assert collect_sorted_rows(wait_times, "event_time", "higher_window") == sorted(
        expected
    )


def test_hot_key_with_ten_percent_of_ticks_is_split_automatically(spark, tmp_path):
    symbols = ["HOT" if n % 10 == 0 else f"S{n % 300}" for n in range(3_000)]
    ticks = publish_payloads(
        tmp_path,
        TICKS,
        [tick_json(0, 100 + n, symbol) for n, symbol in enumerate(symbols)],
    )

    def count_state_keys(max_group_rows):
        session = with_settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows})
        outputs = (
            FolderTopic(f"{tmp_path}/{max_group_rows}/{name}")
            for name in ("higher", "lower")
        )
        run = Run.backlog(f"{tmp_path}/{max_group_rows}")
        return state_rows(start_higher_lower(session, ticks, *outputs, run))

    assert (
        count_state_keys("400")
        == count_state_keys("1000000") + spark.sparkContext.defaultParallelism
    )


def test_ewma_state_is_preserved_across_a_burst(spark, tmp_path):
    rng, alpha = random.Random(9), 0.5
    prices = [rng.uniform(1, 2) for _ in range(3_100)]
    for batch in (range(50), range(50, 3_050), range(3_050, 3_100)):
        publish_payloads(
            tmp_path, TICKS, [tick_json(n // 3, prices[n]) for n in batch], batch.start
        )
    mean, variance, expected = prices[0], 0, []
    for price in prices:
        deviation = price - mean
        mean += alpha * deviation
        expected.append((mean, deviation / variance**0.5 if variance else None))
        variance = (1 - alpha) * (variance + alpha * deviation**2)

    session = with_settings(spark, {MAX_GROUP_ROWS_SETTING: "1000"})
    ticks = FolderTopic(str(tmp_path / TICKS), batch_bytes=1)
    output_dir = str(tmp_path / "output")
    for drain in (False, True):
        run = Run.backlog(str(tmp_path), drain)
        query = start_ewma_scores(session, ticks, FolderTopic(output_dir), run, alpha)
        assert (
            drain or get_finished_batches(query)[1].stateOperators[0].numRowsTotal > 1
        )
    actual = collect_sorted_rows(
        spark.read.parquet(output_dir), "msg_offset", "ewma_price", "zscore_price"
    )
    assert [row[1:] for row in actual] == list(map(pytest.approx, expected))


def test_restart_from_drained_checkpoint_raises(spark, tmp_path):
    ticks = publish_payloads(tmp_path, TICKS, [tick_json(0, 1)])
    output = FolderTopic(str(tmp_path / "output"))
    start_dedup(spark, ticks, output, Run.backlog(str(tmp_path), drain=True))
    with pytest.raises(ValueError, match="drained"):
        start_dedup(spark, ticks, output, Run.backlog(str(tmp_path)))


def test_store_failure_stops_all_queries_in_chain(spark, tmp_path):
    class FailingStore:
        def append(self, scores, labels, delivery):
            if not scores.isEmpty():
                raise OSError("the store is full")

    quotes = [
        (t, "A", timestamp_at(t), 200, 9, '{"symbol":"A","price":"1"}')
        for t in range(0, 300, 5)
    ]
    append_file(tmp_path / POLL_RESPONSES_TABLE, POLL_RESPONSES_TABLE, quotes)
    topics = [
        topic(tmp_path, table)
        for table in (POLL_RESPONSES_TABLE, TICKS, MOVING, SCORES)
    ]
    session = spark.newSession()
    with pytest.raises(StreamingQueryException, match="the store is full"):
        run_chain(
            session,
            *topics,
            FailingStore(),
            Run(str(tmp_path / "checkpoint"), SECOND // 2),
        )
    assert not session.streams.active
