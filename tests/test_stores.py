"""Tests that table rebuilds and merges rerun without data loss or duplicates, even after a crash."""

import datetime
import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows
from tests.feeds import (
    as_messages,
    frame,
    collect_sorted_rows,
    tick_json,
    make_ticks_df,
    zscore_json,
)
from tickloom.horizons import Horizons
from tickloom.plans.archive.merge import merge_topic, deduplicate_ticks
from tickloom.plans.lookahead.waits import higher_lower_backfill
from tickloom.plans.moving.restatement import WindowTable
from tickloom.plans.moving.statistics import moving_stats_backfill
from tickloom.plans.quality.polling import feed_gap_fill
from tickloom.plans.quality.quarantine import tick_message_quarantine
from tickloom.plans.scoring.history import zscore_history_backfill
from tickloom.plans.stored.upkeep import collection_store, upsert_scores
from tickloom.sources.files import ManagedFolder
from tickloom.sources.messages import decode_ticks
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.store import PartitionedTable
from tickloom.sources.tables import ENVELOPE_SCHEMA, read_table, filter_valid_ticks
from tickloom.sources.topics import FolderTopic

ROW_SCHEMA = "part string, id int, value string"
DAY_S = 86_400
ORIGINAL_WRITE_PARQUET = DataFrameWriter.parquet


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    table = PartitionedTable(str(tmp_path), ("part",))
    table.replace_partitions(
        frame(spark, ROW_SCHEMA, [("a", 1, "old"), ("b", 2, "old"), ("b", 3, "old")])
    )
    unaffected_files = list_parquet_files(tmp_path / "part=a")
    updates = frame(spark, ROW_SCHEMA, [("b", 3, "new"), ("c", 4, "new")])
    table.upsert(updates, ["id"])
    stored = collect_sorted_rows(table.read(spark, updates.schema), "id", "value")
    assert stored == [(1, "old"), (2, "old"), (3, "new"), (4, "new")]
    assert list_parquet_files(tmp_path / "part=a") == unaffected_files


def test_crash_during_partition_swap_loses_no_data(spark, tmp_path):
    class CrashingTable(PartitionedTable):
        def _swap_in(self, df):
            shutil.rmtree(tmp_path / "part=a")
            raise OSError(
                "crashed between removing a partition and moving its successor in"
            )

    table = PartitionedTable(str(tmp_path), ("part",))
    table.replace_partitions(
        frame(spark, ROW_SCHEMA, [("a", 1, "old"), ("a", 2, "old")])
    )
    updates = frame(spark, ROW_SCHEMA, [("a", 2, "new")])
    with pytest.raises(OSError):
        CrashingTable(str(tmp_path), ("part",)).upsert(updates, ["id"])
    table.upsert(updates, ["id"])
    table.upsert(frame(spark, ROW_SCHEMA, [("a", 1, "newer")]), ["id"])
    table.upsert(updates, ["id"])
    assert collect_sorted_rows(table.read(spark, updates.schema), "id", "value") == [
        (1, "newer"),
        (2, "new"),
    ]


def test_tick_merge_is_idempotent(spark, tmp_path):
    archive = PartitionedTable.by_day(str(tmp_path), "event_date")
    stored = deduplicate_ticks(
        make_ticks_df(spark, [(-DAY_S, 1.0), (0, 2.0)]), "archive", "tick_id"
    )
    archive.replace_partitions(stored)
    previous_day_files = list_parquet_files(tmp_path / "event_date=2024-09-03")
    payloads = [tick_json(0, 9), tick_json(1, 3), tick_json(1, 4)]
    for _ in range(2):
        merge_topic(archive, frame(spark, ENVELOPE_SCHEMA, as_messages(payloads)))
        merged = collect_sorted_rows(
            archive.read(spark, stored.schema), "event_time", "price", "topic_copies"
        )
        assert merged == [(-DAY_S, 1.0, 0), (0, 2.0, 1), (1, 3.0, 2)]
    assert list_parquet_files(tmp_path / "event_date=2024-09-03") == previous_day_files


def test_restated_scores_overwrite_existing_scores(spark, tmp_path):
    def upsert_and_read(*payloads):
        messages = frame(spark, ENVELOPE_SCHEMA, as_messages(payloads))
        upsert_scores(collection_store(str(tmp_path)), messages)
        collection = spark.read.parquet(str(tmp_path / "collection=price-zscore-1m"))
        return collect_sorted_rows(collection, "timestamp", "zscore_price")

    upsert_and_read(zscore_json(-DAY_S, [("1m", 1.0)]), zscore_json(0, [("1m", 2.0)]))
    restated = zscore_json(0, [("1m", 3.0), ("1m",)])
    assert (
        upsert_and_read(restated)
        == upsert_and_read(restated)
        == [(-DAY_S, 1.0), (0, None)]
    )


def test_corrected_windows_match_full_rebuild(spark, tmp_path):
    horizons = Horizons.parse(["30s", "1m"], "10s")
    on_time = [(0, 100.0), (5, 102.0), (300, 7.0)]
    late = [(12, 90.0), (43_190, 5.0), (301, 7.0)]
    corrected, rebuilt = (
        WindowTable(str(tmp_path / name), horizons) for name in ("a", "b")
    )
    rebuilt.rebuild(make_ticks_df(spark, on_time + late))
    corrected.rebuild(make_ticks_df(spark, on_time))
    for late_batch in (late[:1], late, late):
        corrected.correct(make_ticks_df(spark, late_batch))
    actual, expected = (
        t.read(spark).drop("punctual").toArrow() for t in (corrected, rebuilt)
    )
    assert_same_rows(actual, expected)


def test_late_tick_rewrites_only_affected_partitions_in_one_write(spark, tmp_path):
    table = WindowTable(str(tmp_path))
    table.rebuild(make_ticks_df(spark, [(600 * n, 100.0 + n) for n in range(30)]))
    files_before = list_parquet_files(tmp_path)
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=ORIGINAL_WRITE_PARQUET
    ) as write_spy:
        table.correct(make_ticks_df(spark, [(4_000, 90.0)]))
    assert len({path.parent for path in files_before}) == 6
    assert (
        len({path.parent for path in files_before ^ list_parquet_files(tmp_path)}) == 2
    )
    assert write_spy.call_count == 1


def test_interrupted_correction_requires_rebuild(spark, tmp_path):
    table = WindowTable(str(tmp_path))
    ticks = make_ticks_df(spark, [(0, 100.0)])
    failing_swap = mock.patch.object(PartitionedTable, "_swap_in", side_effect=OSError)
    with failing_swap, pytest.raises(OSError):
        table.correct(ticks)
    with pytest.raises(RuntimeError, match="rebuild"):
        table.correct(ticks)
    table.rebuild(ticks)
    table.correct(ticks)
    assert max(collect_sorted_rows(table.read(spark), "count_1h")) == (2,)


def test_single_day_backfill_rewrites_only_its_partition(spark, awkward_feed, tmp_path):
    expected = moving_stats_backfill(spark, awkward_feed, str(tmp_path)).toArrow()
    files_before = list_parquet_files(tmp_path)
    actual = moving_stats_backfill(
        spark, awkward_feed, str(tmp_path), day=datetime.date(2024, 9, 4)
    )
    assert_same_rows(actual.toArrow(), expected)
    assert {
        path.parent.name for path in files_before ^ list_parquet_files(tmp_path)
    } == {"end_date=2024-09-04"}


def test_backfill_overwrites_existing_collections(spark, awkward_feed, tmp_path):
    initial_count = zscore_history_backfill(spark, awkward_feed, str(tmp_path)).count()
    assert (
        zscore_history_backfill(spark, awkward_feed, str(tmp_path)).count()
        == initial_count
    )
    assert len(list(tmp_path.glob("collection=*"))) == 6


def test_every_message_is_either_accepted_or_quarantined(spark, awkward_feed, tmp_path):
    rejected = tick_message_quarantine(spark, awkward_feed, str(tmp_path))
    accepted = filter_valid_ticks(spark.read.parquet(str(tmp_path / "ticks")))
    processed_offsets = collect_sorted_rows(
        accepted, "msg_offset"
    ) + collect_sorted_rows(rejected, "msg_offset")
    assert sorted(processed_offsets) == collect_sorted_rows(
        read_table(spark, awkward_feed, "tick_messages"), "msg_offset"
    )


def test_higher_and_lower_are_written_to_separate_tables(spark, awkward_feed, tmp_path):
    moves = higher_lower_backfill(spark, awkward_feed, str(tmp_path))
    for direction in ("higher", "lower"):
        stored = spark.read.parquet(str(tmp_path / direction))
        assert stored.columns[3:] == [f"{direction}_window", f"{direction}_tick_id"]
        assert collect_sorted_rows(stored) == collect_sorted_rows(
            moves, *stored.columns
        )


def test_gap_fill_ticks_are_published_once(spark, awkward_feed, tmp_path):
    for _ in range(2):
        gaps = feed_gap_fill(spark, awkward_feed, str(tmp_path))
    published = filter_valid_ticks(decode_ticks(FolderTopic(str(tmp_path)).read(spark)))
    assert (
        published.count()
        == sum(count for (count,) in collect_sorted_rows(gaps, "filled_ticks"))
        > 0
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file_uri, *_ = materialize(spark.range(3)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))
