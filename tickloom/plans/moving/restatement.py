"""Restate stored moving statistics to include late-arriving ticks.

A corrected window stores the statistics of its on-time ticks alongside its current values. A
correction merges the on-time statistics with those of the late ticks, so it is idempotent and never
rereads on-time ticks.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import (
    HOUR,
    floor_time,
    micros_between,
    period_index,
    shift_time,
)
from tickloom.horizons import STANDARD, TICK_LATENESS, Horizons
from tickloom.operators.sliding import moving_statistics, unpivot_horizons
from tickloom.operators.summaries import MOMENTS, horizon_columns_schema
from tickloom.session import session_settings
from tickloom.sources.files import Location, ManagedFolder
from tickloom.sources.scratch import resolve_output_folder
from tickloom.sources.store import PartitionedTable
from tickloom.sources.tables import archived_ticks

_WINDOW_KEYS = ["window_end", "symbol", "end_hour"]


class WindowTable:
    """All non-empty windows, partitioned by hour. ``punctual`` is null for uncorrected windows.

    A correction writes each affected partition once and swaps it in. No backup is kept because the
    table can be rebuilt. After a crash mid-swap, further corrections fail until it is rebuilt.
    """

    def __init__(self, path: str, horizons: Horizons = STANDARD):
        stats_ddl = horizon_columns_schema(MOMENTS, horizons.labels)
        self._horizons = horizons
        self._statistics = StructType.fromDDL(stats_ddl).names
        self._table = PartitionedTable(path, ("end_hour",), rebalance=True)
        self._unfinished = f"{path}/_corrections"
        self._schema = StructType.fromDDL(
            f"symbol string, window_end timestamp, end_hour bigint, {stats_ddl},"
            f" punctual struct<{stats_ddl}>"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stored windows."""
        return self._table.read(spark, self._schema)

    def rebuild(self, on_time_ticks: DataFrame) -> None:
        """Overwrite the table with windows computed from the on-time ticks."""
        self._table.replace(self._windows(on_time_ticks))
        for correction in self._interrupted(on_time_ticks.sparkSession):
            correction.mark_complete()

    def correct(self, late_ticks: DataFrame) -> None:
        """Upsert windows containing a late tick. ``late_ticks`` must hold all late ticks so far."""
        spark = late_ticks.sparkSession
        if self._interrupted(spark):
            raise RuntimeError(
                f"a correction of {self._table.path} was interrupted; rebuild it"
            )
        end_offsets = self._horizons.slide, self._horizons.longest.duration
        slot_start = floor_time("event_time", self._horizons.slide)
        hour_bounds = (
            period_index(shift_time(slot_start, offset), HOUR) for offset in end_offsets
        )
        affected_hours = late_ticks.select(
            F.explode(F.sequence(*hour_bounds)).alias("end_hour")
        )
        stored, _ = self._table.partitions_of(affected_hours, self._schema)

        in_progress_marker = ManagedFolder(
            spark, f"{self._unfinished}/{uuid.uuid4().hex}"
        )
        # Codegen for these wide rows would exceed the JVM's method size limit for JIT compilation.
        with session_settings(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"}):
            self._table.replace_partitions(self._corrected(stored, late_ticks))
        in_progress_marker.remove()

    def _corrected(self, stored: DataFrame, late_ticks: DataFrame) -> DataFrame:
        stats_struct = F.struct(*self._statistics)
        late_windows = self._windows(late_ticks).select(
            *_WINDOW_KEYS, stats_struct.alias("late")
        )
        on_time_stats = F.coalesce("punctual", stats_struct).alias("old")
        joined = stored.select("*", on_time_stats).join(
            late_windows, _WINDOW_KEYS, "full"
        )
        merged_stats = {
            name: F.expr(f"nvl2(late, {expr}, {name})")
            for label in self._horizons.labels
            for name, expr in _merge_expressions(label).items()
        }
        on_time_snapshot = F.expr("nvl2(late, struct(old.*), punctual)")
        return joined.withColumns({**merged_stats, "punctual": on_time_snapshot}).drop(
            "old", "late"
        )

    def _windows(self, ticks: DataFrame) -> DataFrame:
        windows = moving_statistics(
            ticks, self._horizons, linger=self._horizons.longest.duration
        )
        return windows.withColumn("end_hour", period_index("window_end", HOUR))

    def _interrupted(self, spark: SparkSession) -> list[Location]:
        """List the markers of incomplete corrections that no rebuild has resolved."""
        folder = Location(spark, self._unfinished)
        return [
            folder / name
            for name in folder.names()
            if not (folder / name).is_complete()
        ]


def _merge_expressions(label: str) -> dict[str, str]:
    """Build SQL to merge one horizon's ``old`` and ``late`` statistics; either may be empty."""
    sides = ("old", "late")
    old_n, late_n = (f"nvl({side}.count_{label}, 0)" for side in sides)
    n = f"({old_n} + {late_n})"
    delta = f"(late.avg_{label} - old.avg_{label})"
    ss_within = [
        f"nvl(pow({side}.std_{label}, 2) * ({side}.count_{label} - 1), 0)"
        for side in sides
    ]
    ss_between = f"nvl(pow({delta}, 2) * {old_n} * {late_n} / {n}, 0)"
    mean = f"old.avg_{label} + {delta} * try_divide({late_n}, {n})"
    return {
        f"count_{label}": n,
        f"avg_{label}": f"coalesce({mean}, old.avg_{label}, late.avg_{label})",
        f"std_{label}": f"IF({n} > 1, sqrt(({' + '.join(ss_within)} + {ss_between}) / ({n} - 1)), NULL)",
    }


def late_tick_restatement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizons: Horizons = STANDARD,
    lateness: int = TICK_LATENESS,
) -> DataFrame:
    """Write on-time statistics, restate them with the late ticks, and return the changes."""
    ticks = archived_ticks(spark, data_dir, "received_at")
    is_late = micros_between("event_time", "received_at") > lateness
    table = WindowTable(resolve_output_folder(spark, output), horizons)
    table.rebuild(ticks.filter(~is_late))
    table.correct(ticks.filter(is_late))

    changes = unpivot_horizons(
        horizons,
        old_count="punctual.count",
        old_avg="punctual.avg",
        new_count="count",
        new_avg="avg",
        new_std="std",
    )
    return (
        table.read(spark)
        .filter("punctual IS NOT NULL")
        .select("symbol", "window_end", changes)
        .fillna({"old_count": 0})
        .filter("new_count > old_count")
    )
