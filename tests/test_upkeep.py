"""Tests for cutover, retention and backup across crashes and reruns, and for payload profiling.

The malformed payloads are synthetic test data.
"""

import json
import random
import shutil
from collections import Counter
from unittest import mock

import pytest

from tests.compare import as_pandas, assert_same_rows, read_relation
from tests.feeds import (
    as_messages,
    timestamp_at,
    frame,
    iso_timestamp_at,
    collect_sorted_rows,
    tick_json,
    write_tables,
)
from tests.test_stores import list_parquet_files
from tests.test_streams import TICKS, TWO_HORIZONS, delete_last_commit, publish_payloads
from tickloom.plans.archive.backup import TopicBackup
from tickloom.plans.quality.schemas import payload_schema_drift, profile_payload_fields
from tickloom.plans.scoring.history import zscore_history_backfill
from tickloom.plans.stored.retention import collections_retention
from tickloom.sources.documents import ParquetDocumentStore
from tickloom.sources.store import PartitionedTable
from tickloom.sources.tables import ENVELOPE_SCHEMA, get_table_path
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.cutover import run_cutover
from tickloom.streaming.runtime import Run


def crash_during_partition_swap(partition_dir):
    """Stops a table's next swap between removing a partition and moving its successor in."""

    def crash(df):
        shutil.rmtree(partition_dir)
        raise OSError("crashed in mid-swap")

    return mock.patch.object(PartitionedTable, "_swap_in", side_effect=crash)


def test_interrupted_cutover_leaves_no_gaps_or_duplicates(spark, tmp_path):
    ticks = [
        (time, "A", 100.0 + time % 7, timestamp_at(time), timestamp_at(time))
        for time in range(0, 600, 5)
    ]
    store = ParquetDocumentStore(str(tmp_path / "store"))
    topics = [FolderTopic(str(tmp_path / name)) for name in (TICKS, "moving", "scores")]

    def run_with_archive(archived_ticks, drain=False):
        archive_path = get_table_path(
            write_tables(tmp_path / "data", price_ticks=archived_ticks), "price_ticks"
        )
        run = Run.backlog(str(tmp_path), drain)
        run_cutover(spark, archive_path, *topics, store, run, TWO_HORIZONS, prefix="z-")

    publish_payloads(
        tmp_path, TICKS, [tick_json(time, price) for time, _, price, *_ in ticks[15:80]]
    )
    with (
        mock.patch.object(FolderTopic, "publish", side_effect=OSError),
        pytest.raises(OSError),
    ):
        run_with_archive(ticks[:22])
    run_with_archive(ticks[:30])
    delete_last_commit(tmp_path / "checkpoint" / "load")
    publish_payloads(
        tmp_path,
        TICKS,
        [tick_json(time, price) for time, _, price, *_ in ticks[80:]],
        80,
    )
    run_with_archive(ticks[:50], drain=True)

    full_data_dir = write_tables(tmp_path / "whole", price_ticks=ticks)
    expected = zscore_history_backfill(
        spark, full_data_dir, horizons=TWO_HORIZONS
    ).drop("tick_id")
    assert_same_rows(
        store.read(spark).select(expected.columns).toArrow(), expected.toArrow()
    )
    assert set(collect_sorted_rows(store.read(spark), "collection")) == {
        ("z-30s",),
        ("z-1m",),
    }


def test_retention_result_is_unaffected_by_earlier_cutoffs_crashes_and_reruns(
    spark, awkward_feed, empty_feed, tmp_path
):
    expected = collections_retention(spark, awkward_feed).toArrow()
    collections_retention(
        spark, awkward_feed, str(tmp_path), cutoff=iso_timestamp_at(-12 * 3_600 - 95)
    )
    failing_swap = crash_during_partition_swap(
        tmp_path / "collection=price-zscore-5m" / "day=2024-09-03"
    )
    with failing_swap, pytest.raises(OSError):
        collections_retention(spark, awkward_feed, str(tmp_path))
    assert_same_rows(
        collections_retention(spark, awkward_feed, str(tmp_path)).toArrow(), expected
    )
    files_before = list_parquet_files(tmp_path)
    assert_same_rows(
        collections_retention(spark, empty_feed, str(tmp_path)).toArrow(), expected
    )
    assert list_parquet_files(tmp_path) == files_before


def test_backup_compacts_only_hourly_partitions_with_new_messages(spark, tmp_path):
    def run_backup(run_id, *seconds):
        messages = frame(
            spark,
            ENVELOPE_SCHEMA,
            [(second, None, " ", timestamp_at(second)) for second in seconds],
        )
        backup.copy({"tick": messages.repartition(3)}, run_id)
        return {
            file
            for hour_dir in tmp_path.glob("topic=*/hour=*")
            for file in list_parquet_files(hour_dir)
        }

    backup = TopicBackup(spark, str(tmp_path))
    unaffected_file, affected_file = sorted(run_backup(1, -5, 1, 2, 3))
    with crash_during_partition_swap(affected_file.parent), pytest.raises(OSError):
        run_backup(2, 3, 4, 5)
    files = run_backup(2, 3, 4, 5, 6, 4_000)
    assert (
        unaffected_file in files
        and len(files) == len({file.parent for file in files}) == 3
    )
    assert run_backup(3, 5, 6, 4_000) == files
    offset_runs = collect_sorted_rows(backup.read(), "msg_offset", "copied_in_run")
    assert offset_runs == [
        (-5, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 2),
        (6, 2),
        (4_000, 2),
    ]


def infer_payload_fields(payload):
    """Parse the raw payload and return its set of (field path, JSON type) pairs."""

    def walk(path, value):
        json_types = {str: "string", bool: "boolean", dict: "object", list: "array"}
        yield path, "null" if value is None else json_types.get(type(value), "number")
        for name, member in value.items() if isinstance(value, dict) else ():
            yield from walk(f"{path}.{name}", member)
        for element in value if isinstance(value, list) else ():
            yield from walk(f"{path}[]", element)

    try:
        return {
            field for member in json.loads(payload).items() for field in walk(*member)
        }
    except (ValueError, TypeError, AttributeError):
        return set()


def test_field_profile_matches_json_parser_on_fuzzed_payloads(spark):
    base_payload = r'{"a1,": -1.5e3, "b\u0041\"" : ["x:\\", 20,{"c":-Infinity},[true]], "a1,":{"":null}}'
    rng = random.Random(3)
    payloads = [base_payload, None, "[{}]", '{"long":"' + r"a\n" * 50_000 + '"}']
    for _ in range(3_000):
        position = rng.randrange(len(base_payload))
        inserted = rng.choice(["", *'"\\:,-.e05 \n{}[]'])
        payloads.append(
            base_payload[:position]
            + inserted
            + base_payload[position + rng.randint(0, 1) :]
        )
    messages = frame(spark, ENVELOPE_SCHEMA, as_messages(payloads)).selectExpr(
        "*", "msg_offset AS topic"
    )
    expected = [
        (n, *field)
        for n, payload in enumerate(payloads)
        for field in sorted(infer_payload_fields(payload))
    ]
    assert (
        collect_sorted_rows(
            profile_payload_fields(messages), "topic", "path", "json_type"
        )
        == expected
    )


def test_schema_drift_counts_all_fields_and_flags_declared_ones(spark, any_feed):
    field_counts, first_seen = Counter(), {}
    for row in read_relation(any_feed, "payloads").sort_values("logged").itertuples():
        for field in infer_payload_fields(row.msg_value):
            field_counts[row.stage, *field] += 1
            first_seen.setdefault((row.stage, *field), row.logged)
    fields = as_pandas(payload_schema_drift(spark, any_feed))
    actual = fields.set_index(["topic", "path", "json_type"])
    assert actual.message_count.to_dict() == field_counts
    assert actual.first_seen.to_dict() == first_seen
    has_warning_field = ("moving", "windows[].warning", "string") in field_counts
    declared_counts = actual.declared.groupby("topic").sum().to_dict()
    assert declared_counts == {"tick": 3, "moving": 7 + has_warning_field, "zscore": 6}
    assert actual.declared["moving", "windows[].avg_price", "number"]
    assert not actual.declared["tick", "price", "string"]
