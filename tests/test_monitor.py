"""Tests that the progress table counts every message and flags stalled stages."""

import threading

from tests.compare import as_pandas, read_relation
from tests.conftest import with_settings
from tests.feeds import (
    append_file,
    as_messages,
    collect_sorted_rows,
    tick_json,
    zscore_json,
)
from tickloom.functions.times import SECOND
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.load import start_load
from tickloom.streaming.monitor import ProgressMonitor, stream_progress_monitor
from tickloom.streaming.moving import start_moving_stats
from tickloom.streaming.runtime import Run, await_caught_up


def test_progress_totals_match_topic_counts(spark, awkward_feed):
    topic_counts = read_relation(awkward_feed, "payloads").stage.value_counts()
    progress = as_pandas(stream_progress_monitor(spark, awkward_feed)).sort_values(
        "observed_at"
    )
    by_stage = progress.groupby("stage")
    expected = {
        "moving": topic_counts.tick,
        "zscore": topic_counts.tick + topic_counts.moving,
        "load": topic_counts.zscore,
    }
    assert by_stage.input_messages.sum().to_dict() == expected
    assert not by_stage.backlog_messages.last().any()
    assert (by_stage.event_delay_s.last() > 0).all()
    assert by_stage.state_rows.max()["moving"] > 0
    assert by_stage.late_drops.sum()["zscore"] > 0
    assert not progress.stalled.any()


def test_moving_stage_reports_late_drops_and_state_rows(spark, tmp_path):
    session = with_settings(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    )
    ticks = FolderTopic(str(tmp_path / "ticks"), batch_bytes=1)

    def run_batches(*batches):
        for times in batches:
            messages = as_messages([tick_json(time, 100) for time in times])
            append_file(tmp_path / "ticks", "tick_messages", messages)
        with ProgressMonitor(session, str(tmp_path / "progress")) as monitor:
            inputs = monitor.meter([ticks])
            output = FolderTopic(str(tmp_path / "moving"))
            query = start_moving_stats(
                session, *inputs, output, Run.backlog(str(tmp_path))
            )
            monitor.watch("moving", query, inputs)
            monitor.record()
        return collect_sorted_rows(
            monitor.history(), "observed_at", "late_drops", "state_rows"
        )[-1][1:]

    # After the first micro-batch, windows ending at or before second 90 are closed.
    late_times = [5, 5, 5, 89, -7_000, -200_000]
    assert run_batches([1, 105], [*late_times, 91], [106], [107]) == (
        len(late_times),
        4,
    )
    assert run_batches([130]) == (0, 5)


def test_hanging_and_stopped_stages_are_flagged_as_stalled(spark, tmp_path):
    release_event = threading.Event()

    class BlockingStore:
        def append(self, scores, labels, delivery):
            release_event.wait(120)
            scores.count()

    append_file(
        tmp_path / "scores",
        "zscore_messages",
        as_messages([zscore_json(0, [("1m", 1)])]),
    )
    monitor = ProgressMonitor(spark, str(tmp_path / "progress"), stall_after=0)
    inputs = monitor.meter([FolderTopic(str(tmp_path / "scores"))])
    query = start_load(
        spark, *inputs, BlockingStore(), Run(str(tmp_path / "state"), SECOND // 10)
    )
    monitor.watch("load", query, inputs)
    try:
        monitor.record()
        monitor.record()
        release_event.set()
        await_caught_up(query)
        monitor.record()
    finally:
        release_event.set()
        query.stop()
    monitor.record()

    history = as_pandas(monitor.history()).sort_values("observed_at")
    assert list(history.backlog_messages) == [1, 1, 0, 0]
    assert list(history.stalled) == [False, True, False, True]
