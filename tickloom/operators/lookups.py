"""Time-range lookups from each tick to nearby ticks of the same symbol, without a self-join.

A range self-join would produce a row for every pair of ticks within a window. Instead, ticks are
shuffled once into time blocks that overlap by the window size, and any number of lookups are
evaluated against each block's sorted arrays.

Within a block, a row is on the probe side (``asks``), the build side (``serves``), or both.

A skewed block is split by ``phase``, a range of offsets within a period that divides every window.
A window therefore starts and ends in the same phase and needs only a summary of the other phases
in between. Phase boundaries are chosen to balance the load. If duplicate timestamps leave a group
skewed, its probe rows are salted across shards, and the pre-aggregated build rows are replicated
to every shard.

Spark sorts each block by time. A task processes its probe rows in batches and retains only the
build rows still within the window, so memory use does not grow with block size.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import MINUTE, SECOND, floor_div, period_index
from tickloom.operators.arrays import BUNDLE_ROWS, column_to_numpy, with_shared_timeline
from tickloom.operators.groups import (
    broadcast_if_small,
    find_skewed_groups,
    max_group_rows,
    explode_to_time_blocks,
)
from tickloom.session import ship_code_with_tasks
from tickloom.sources.scratch import materialize

LookupResult = dict[str, pa.Array | pa.ChunkedArray]

_BLOCK_KEYS = ["symbol", "block"]
_PHASE_KEYS = [*_BLOCK_KEYS, "phase"]
# Sentinels for "serves", which otherwise holds the index of the lookup a pre-aggregated row is for.
_EVERY_LOOKUP, _NO_LOOKUP = -1, -2

_WINDOWS_PER_BLOCK = 6
# Memory cost of a row within the window, including its working arrays, relative to a plain row.
_WINDOW_ROW_WEIGHT = 10
# Headroom on the minimum number of phases per block, since ticks are never spread quite evenly.
_PHASE_SLACK = 1.25
# Longer than any time span, yet can be added to or subtracted from a time twice without overflow.
_UNBOUNDED = 2**61
# Larger than the number of seconds between any two timestamps.
_LANE_KEY_STRIDE = 2**45


@dataclass(frozen=True)
class Lookup:
    """A per-tick computation over the window from ``before`` the tick to ``after`` it.

    ``answer(probe, build)`` computes ``columns`` from two tables sorted by ``clock`` and
    ``tick_id``. ``probe`` may be any subset of a block's ticks. ``build`` contains at least the
    rows in their windows, or all of the block's build rows if ``whole_block`` is set.
    ``condense`` pre-aggregates ticks to a few rows per timestamp without changing the results.

    ``outline(ticks, keys)`` summarizes each group, a contiguous time segment, as a few rows that
    give the same results for ticks outside it. It may assume that no multiple of ``period`` falls
    within the segment, whether measured from the probe tick or from the epoch.

    Summaries that can be large also need ``excerpt(summaries, series_keys, segment_keys)``. For
    each segment of a series, it selects the rows needed from the other segments and returns them
    under that segment's keys.
    """

    answer: Callable[[pa.Table, pa.Table], LookupResult]
    columns: str
    condense: Callable[[DataFrame], DataFrame]
    before: int = 0
    after: int = 0
    whole_block: bool = False
    outline: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    period: int = 0
    excerpt: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] | None = (
        None
    )


def block_length(reach: int) -> int:
    """Return a block length large enough that few ticks are replicated to adjacent blocks."""
    return max(10 * MINUTE, _WINDOWS_PER_BLOCK * reach)


def apply_lookups(
    ticks: DataFrame, *lookups: Lookup, block: int | None = None, may_crowd: bool = True
) -> DataFrame:
    """Add the columns of all lookups to each valid tick in a single shuffle.

    Pass ``may_crowd=False`` to skip the skew check when a block's duration bounds its row count.
    """
    before = max(lookup.before for lookup in lookups)
    after = max(lookup.after for lookup in lookups)
    block = block or block_length(before + after)
    exploded_df = explode_to_time_blocks(
        ticks, "event_time", block=block, before=before, after=after
    )
    df = exploded_df.withColumnRenamed("at_home", "asks").withColumn(
        "serves", F.lit(_EVERY_LOOKUP)
    )
    if not may_crowd:
        return _evaluate_lookups(df, _BLOCK_KEYS, lookups, ticks.schema)

    peak_load = _peak_tick_count(lookups, block) * _WINDOW_ROW_WEIGHT
    max_rows = max_group_rows(ticks.sparkSession)
    if all(lookup.outline and not lookup.whole_block for lookup in lookups):
        skewed_blocks = find_skewed_groups(df, _BLOCK_KEYS, size=peak_load)
        if skewed_blocks is None:
            return _evaluate_lookups(df, _BLOCK_KEYS, lookups, ticks.schema)
        phases = _plan_balanced_phases(
            df.join(skewed_blocks, _BLOCK_KEYS, "semi"), peak_load, lookups
        )
        group_keys, (df, build_dfs) = _PHASE_KEYS, _assign_phases(df, phases, lookups)
        skewed_groups = find_skewed_groups(
            phases, group_keys, also=F.sum("held") > max_rows, size=F.sum("ticks")
        )
    else:
        group_keys, build_dfs = _BLOCK_KEYS, []
        skewed_groups = find_skewed_groups(df, group_keys, also=peak_load > max_rows)

    if skewed_groups is not None:
        skewed_df = df.join(skewed_groups, group_keys, "semi")
        df = df.join(skewed_groups, group_keys, "anti").unionByName(
            _as_probe_rows(skewed_df.filter("asks"))
        )
        build_dfs += _preaggregate(skewed_df, group_keys, lookups)
    for build_df in build_dfs:
        df = df.unionByName(build_df, allowMissingColumns=True)
    return _evaluate_lookups(df, group_keys, lookups, ticks.schema, skewed_groups)


def apply_preaggregated_lookup(
    probe_df: DataFrame, build_df: DataFrame, lookup: Lookup
) -> DataFrame:
    """Evaluate a lookup against pre-aggregated rows with the same ``symbol`` and ``block``."""
    build_rows = _as_build_rows(build_df, _EVERY_LOOKUP)
    df = _as_probe_rows(probe_df).unionByName(build_rows, allowMissingColumns=True)
    return _evaluate_lookups(
        df,
        _BLOCK_KEYS,
        [lookup],
        probe_df.schema,
        find_skewed_groups(probe_df, _BLOCK_KEYS),
    )


def _window_bounds(*lookups: Lookup) -> tuple[int, int]:
    """Return the maximum lookback and lookahead of the lookups within a block."""
    if any(lookup.whole_block for lookup in lookups):
        return _UNBOUNDED, _UNBOUNDED
    return max(lookup.before for lookup in lookups), max(
        lookup.after for lookup in lookups
    )


def _peak_tick_count(lookups: Sequence[Lookup], block: int) -> Column:
    """Return an aggregate counting a block's largest time bucket. A window spans at most two."""
    num_buckets = min(block // (sum(_window_bounds(*lookups)) or 1), _WINDOWS_PER_BLOCK)
    if num_buckets < 2:
        return F.count("*")
    bucket = F.floor(
        (F.unix_micros("event_time") - F.col("block") * block) / block * num_buckets
    )
    # Rows replicated from the two adjacent blocks form one extra bucket on each side.
    return F.greatest(
        *(F.count_if(bucket == index) for index in range(-1, num_buckets + 1))
    )


def _common_period(lookups: Sequence[Lookup]) -> int:
    return math.gcd(*(lookup.period for lookup in lookups)) or max(
        *_window_bounds(*lookups), SECOND
    )


def _offset_in_period(period: int) -> Column:
    return F.pmod(F.unix_micros("event_time"), F.lit(period))


def _plan_balanced_phases(
    df: DataFrame, peak_load: Column, lookups: Sequence[Lookup]
) -> DataFrame:
    """Return each block's phases: start offset (``phase``), ``ticks`` and peak load (``held``).

    Ticks polled at a fixed interval cluster at a few offsets, so the period is split by load.
    """
    max_rows = max_group_rows(df.sparkSession)
    period = _common_period(lookups)
    # Size slots so that a slot's distinct timestamps within a window fit in a phase's headroom.
    headroom_rows = (max_rows - max_rows / _PHASE_SLACK) / _WINDOW_ROW_WEIGHT
    slot_width = max(
        int(headroom_rows * period / max(sum(_window_bounds(*lookups)), period)), 1
    )
    slot = (floor_div(_offset_in_period(period), slot_width) * slot_width).alias("slot")
    slots = df.groupBy(*_BLOCK_KEYS, slot).agg(
        F.count("*").alias("ticks"), peak_load.alias("held")
    )

    block_window = Window.partitionBy(*_BLOCK_KEYS)
    total_load = F.sum("held").over(block_window)
    preceding_load = F.sum("held").over(block_window.orderBy("slot")) - F.col("held")
    num_phases = F.ceil(F.ceil(total_load / max_rows) * _PHASE_SLACK)
    return materialize(
        slots.withColumn("number", F.floor(preceding_load * num_phases / total_load))
        .groupBy(*_BLOCK_KEYS, "number")
        .agg(
            F.min("slot").alias("phase"),
            *(F.sum(name).alias(name) for name in ("ticks", "held"))
        )
    )


def _assign_phases(
    df: DataFrame, phases: DataFrame, lookups: Sequence[Lookup]
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rows with a ``phase`` and, per lookup, the build rows needed from other phases."""
    period = _common_period(lookups)
    boundaries = phases.groupBy(*_BLOCK_KEYS).agg(
        F.sort_array(F.collect_list("phase")).alias("phases")
    )
    max_phases = boundaries.agg(F.max(F.size("phases"))).first()[0]
    boundaries = broadcast_if_small(boundaries, F.size("phases"))

    # Binary search for the last phase that starts at or before the tick's offset.
    df = df.join(boundaries, _BLOCK_KEYS, "left").withColumn("phase", F.lit(0))
    for level in reversed(range((max_phases - 1).bit_length())):
        has_started = F.get(
            "phases", F.col("phase") + (1 << level)
        ) <= _offset_in_period(period)
        df = df.withColumn(
            "phase", F.col("phase") + F.when(has_started, 1 << level).otherwise(0)
        )
    df = df.withColumn("phase", F.expr("nvl(get(phases, phase), 0)"))

    split_df = df.filter("phases IS NOT NULL").withColumn(
        "lap", period_index("event_time", period)
    )
    other_phases = F.explode(F.expr("array_remove(phases, phase)"))

    def summarize_other_phases(lookup: Lookup) -> DataFrame:
        summaries = lookup.outline(split_df, [*_PHASE_KEYS, "lap"])
        if lookup.excerpt:
            return lookup.excerpt(materialize(summaries), _BLOCK_KEYS, ["phase", "lap"])
        return summaries.join(boundaries, _BLOCK_KEYS).withColumn("phase", other_phases)

    return df.drop("phases"), [
        _as_build_rows(summarize_other_phases(lookup).drop("phases", "lap"), index)
        for index, lookup in enumerate(lookups)
    ]


def _preaggregate(
    df: DataFrame, group_keys: Sequence[str], lookups: Sequence[Lookup]
) -> list[DataFrame]:
    """Pre-aggregate build rows per lookup. Groups overlap, so each is treated as its own symbol."""
    keyed_df = df.select(
        F.struct(*group_keys).alias("symbol"), *df.drop(*group_keys).columns
    )
    return [
        _as_build_rows(agg_df.select("symbol.*", *agg_df.drop("symbol").columns), index)
        for index, agg_df in enumerate(lookup.condense(keyed_df) for lookup in lookups)
    ]


def _as_probe_rows(ticks: DataFrame) -> DataFrame:
    return ticks.withColumns({"asks": F.lit(True), "serves": F.lit(_NO_LOOKUP)})


def _as_build_rows(df: DataFrame, lookup_index: int) -> DataFrame:
    return df.withColumns({"asks": F.lit(False), "serves": F.lit(lookup_index)})


def _salt_skewed_groups(
    df: DataFrame, group_keys: Sequence[str], skewed_groups: DataFrame | None
) -> DataFrame:
    """Hash each probe row of a skewed group to one shard and replicate build rows to all shards."""
    if skewed_groups is None:
        return df.withColumn("shard", F.lit(0))
    shards_expr = (
        "IF(asks, array(int(pmod(xxhash64(tick_id), shards))), sequence(0, shards - 1))"
    )
    joined_df = df.join(skewed_groups, group_keys, "left").fillna({"shards": 1})
    return joined_df.withColumn("shard", F.explode(F.expr(shards_expr))).drop("shards")


def _evaluate_lookups(
    df: DataFrame,
    group_keys: Sequence[str],
    lookups: Sequence[Lookup],
    probe_schema: StructType,
    skewed_groups: DataFrame | None = None,
) -> DataFrame:
    lookup_fns = [lookup.answer for lookup in lookups]
    probe_cols = probe_schema.names
    keys = [*group_keys, "shard"]
    order = [name for name in ("event_time", "tick_id") if name in probe_cols]
    max_offset = max(max(lookup.before, lookup.after) for lookup in lookups)
    lookbacks, (_, lookahead) = [
        _window_bounds(lookup)[0] for lookup in lookups
    ], _window_bounds(*lookups)

    def add_lookup_columns(table: pa.Table) -> pa.Table:
        probe_rows = table.filter(table["asks"])
        result = {name: probe_rows[name] for name in probe_cols}
        for index, lookup_fn in enumerate(lookup_fns):
            is_build_row = pc.is_in(
                table["serves"], pa.array([_EVERY_LOOKUP, index], pa.int32())
            )
            result |= lookup_fn(probe_rows, table.filter(is_build_row))
        return pa.table(result)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_with_overlap(batches, lookbacks, lookahead):
            if pc.any(table["asks"]).as_py():
                projected = table.drop_columns(["lane", "turn"])
                yield from add_lookup_columns(
                    with_shared_timeline(projected, keys, order, max_offset)
                ).to_batches(BUNDLE_ROWS)

    ship_code_with_tasks()
    # Sort a probe-only row after all of its build rows so that it never has to be carried over.
    delay = F.when(F.col("serves") == _NO_LOOKUP, lookahead + SECOND).otherwise(0)
    sort_second = floor_div(F.unix_micros("event_time") + delay, SECOND)
    # Hash bucket and second pack into one key, which Spark radix-sorts. Groups may share a bucket.
    hash_bucket = F.pmod(F.xxhash64(*keys), F.lit(2**63 // _LANE_KEY_STRIDE))
    lookup_schema = StructType.fromDDL(", ".join(lookup.columns for lookup in lookups))
    return (
        _salt_skewed_groups(df, group_keys, skewed_groups)
        .repartition(*keys)
        .withColumns({"lane": hash_bucket, "turn": sort_second})
        .sortWithinPartitions(F.col("lane") * _LANE_KEY_STRIDE + F.col("turn"))
        .mapInArrow(
            process_partition, StructType(probe_schema.fields + lookup_schema.fields)
        )
    )


def _rebatch_with_overlap(
    batches: Iterator[pa.RecordBatch], lookbacks: Sequence[int], lookahead: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``lane`` and ``turn`` into tables that overlap by the window size.

    Each probe row has ``asks`` set in exactly one table, which contains all of its build rows.
    """
    # Indexed by "serves", whose two negative sentinels index from the end.
    lookback_by_lookup = np.array([*lookbacks, 0, max(lookbacks)])
    buffered, rows_needed = [], BUNDLE_ROWS
    for batch in batches:
        buffered.append(batch)
        rows_needed -= batch.num_rows
        if rows_needed > 0:
            continue
        table = pa.Table.from_batches(buffered)
        hash_buckets, times, is_probe, lookup_indices = (
            column_to_numpy(table, name)
            for name in ("lane", "event_time", "asks", "serves")
        )
        # Only the last hash bucket can continue, and its build rows are complete before the last "turn".
        in_last_bucket = hash_buckets == hash_buckets[-1]
        watermark = table["turn"][-1].as_py() * SECOND - lookahead
        is_pending = in_last_bucket & (times >= watermark)
        yield _with_probe_flag(table, is_probe & ~is_pending)

        in_window = times >= watermark - SECOND - lookback_by_lookup[lookup_indices]
        table = _with_probe_flag(table, is_probe & is_pending).filter(
            in_last_bucket & in_window & (lookup_indices != _NO_LOOKUP)
        )
        # At least a third of the next table is new, so work stays linear however much carries over.
        buffered = table.to_batches()
        rows_needed = max(BUNDLE_ROWS, table.num_rows // 2)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _with_probe_flag(table: pa.Table, is_probe: np.ndarray) -> pa.Table:
    index = table.schema.get_field_index("asks")
    return table.set_column(index, table.field(index), pa.array(is_probe))
