"""Collapse consecutive rows with the same value into runs of any length (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, micros_between, period_index
from tickloom.operators.ordering import with_range_partitions

Aggregate = Callable[[str], Column]


def first_in_run(name: str) -> Column:
    """Return a :func:`collapse_runs` aggregate that takes the value from the run's first row."""
    return F.max_by(name, "begins")


def collapse_runs(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    max_step: int,
    aggregates: Mapping[str, Aggregate],
    keep: Column,
    may_crowd: bool = True,
) -> DataFrame:
    """Return one row per maximal run of equal ``value`` with time gaps of at most ``max_step``.

    Each run has ``run_start``, ``run_end``, ``run_length`` and the given aggregates, which must be
    able to merge their own partial results. Only runs that satisfy ``keep`` are returned. Each
    null value forms its own run.

    Runs are computed per key and hour, then the first and last run of each hour are merged with
    adjacent runs. Only these boundary runs are shuffled into a per-key group. Pass
    ``may_crowd=False`` to skip the skew check when the row count per hour is known to be bounded.
    """
    run_aggs = {"run_start": F.min, "run_end": F.max, "run_length": F.sum, **aggregates}

    def merge_adjacent_runs(
        partial_runs: DataFrame, group_keys: list[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(*order_cols)
        continues_run = (
            F.col("may_continue")
            & (F.lag(value).over(window) == F.col(value))
            & (micros_between(F.lag("run_end").over(window), "run_start") <= max_step)
        )
        flags = {
            "begins": ~F.coalesce(continues_run, F.lit(False)),
            "repeats": F.lead(value).over(window) == F.col(value),
            "is_first": F.lag("run_end").over(window).isNull(),
            "is_last": F.lead("run_start").over(window).isNull(),
        }
        # Most rows are single-row runs that fail `keep`, so drop them before the expensive steps.
        return (
            partial_runs.withColumns(flags)
            .filter(F.expr("NOT begins OR repeats OR is_first OR is_last") | keep)
            .withColumn("run", F.count_if("begins").over(window))
            .groupBy(*group_keys, "run", value)
            .agg(
                F.max("is_last").alias("is_last"),
                *(f(n).alias(n) for n, f in run_aggs.items()),
            )
        )

    hourly_df = df.withColumns(
        {"hour": period_index("event_time", HOUR), "part": F.lit(0)}
    )
    if may_crowd:
        hourly_df = with_range_partitions(hourly_df, [*keys, "hour"], order)
    single_row_runs = hourly_df.selectExpr(
        "*",
        "event_time AS run_start",
        "event_time AS run_end",
        "1L AS run_length",
        "true AS may_continue",
    )
    is_boundary_run = (F.col("run") == 1) | F.col("is_last")
    partial_runs = (
        merge_adjacent_runs(single_row_runs, [*keys, "hour", "part"], order)
        .filter(is_boundary_run | keep)
        .withColumns(
            {
                "may_continue": F.col("run") == 1,
                "enclosing_chunk": F.when(~is_boundary_run, F.struct("hour", "part")),
            }
        )
        .withColumnRenamed("run", "piece")
    )
    runs = merge_adjacent_runs(
        partial_runs, [*keys, "enclosing_chunk"], ["hour", "part", "piece"]
    )
    return runs.filter(keep).select(*keys, value, *run_aggs)
