"""Tests for the distributed operators against hand-computed values and slower Spark built-ins."""

from functools import reduce
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import as_pandas, assert_same_rows
from tests.conftest import SMALL_TASK_SETTINGS, with_settings
from tests.feeds import timestamp_at, frame, collect_sorted_rows, make_ticks_df
from tickloom.functions.times import format_interval
from tickloom.horizons import Horizons
from tickloom.operators import scan
from tickloom.operators.arrays import (
    BUNDLE_ROWS,
    apply_on_shared_timeline,
    column_to_numpy,
)
from tickloom.operators.components import find_component_roots
from tickloom.operators.correlation import find_correlated_pairs
from tickloom.operators.lookahead import (
    first_moves_lookup,
    possible_matches,
    window_seconds,
)
from tickloom.operators.lookups import Lookup, apply_lookups
from tickloom.operators.scan import StateMachine, scan_in_order
from tickloom.operators.sliding import moving_statistics, score_against_history
from tickloom.operators.trailing import trailing_windows_lookup
from tickloom.plans.stored.drift import detect_level_shifts
from tickloom.sources.tables import SCHEMAS, archived_ticks

TWO_HORIZONS = Horizons.parse(["30s", "1m"], "10s")
FIVE_TICKS = [(0, 100.0), (5, 102.0), (10, 104.0), (20, 98.0), (30, 101.0)]


def test_moving_statistics_match_hand_computed_values(spark):
    windows = moving_statistics(make_ticks_df(spark, FIVE_TICKS), TWO_HORIZONS)
    expected = [
        (10, 2, 101, 2**0.5, 2, 2**0.5),
        (20, 3, 102, 2, 3, 2),
        (30, 4, 101, (20 / 3) ** 0.5, 4, (20 / 3) ** 0.5),
        (40, 3, 101, 3, 5, 5**0.5),
        (50, 2, 99.5, 4.5**0.5, 5, 5**0.5),
        (60, 1, 101, None, 5, 5**0.5),
    ]
    actual = collect_sorted_rows(
        windows, "window_end", "count_30s", "avg_30s", "std_30s", "count_1m", "std_1m"
    )
    assert actual == list(map(pytest.approx, expected))


def test_zscore_uses_only_strictly_earlier_ticks(spark):
    ticks = make_ticks_df(spark, FIVE_TICKS)
    scores = dict(
        collect_sorted_rows(
            score_against_history(ticks, ticks, TWO_HORIZONS), "event_time", "z_30s"
        )
    )
    assert scores == pytest.approx({10: 3 / 2**0.5, 20: -2, 30: 0})


def test_wait_times_match_hand_computed_values(spark):
    moves = apply_lookups(make_ticks_df(spark, FIVE_TICKS), first_moves_lookup())
    wait_columns = [
        window_seconds(direction).alias(direction) for direction in ("higher", "lower")
    ]
    assert collect_sorted_rows(
        moves.select("event_time", *wait_columns, "lower_tick_id")
    ) == [
        (0, 5, 20, 3),
        (5, 5, 15, 3),
        (10, 20, 10, 3),
        (20, 10, 20, None),
        (30, 20, 20, None),
    ]


def test_moving_statistics_match_joined_window_aggregations(spark, awkward_feed):
    horizons = Horizons.parse(["14s", "49s", "7m"], "7s")
    ticks = archived_ticks(spark, awkward_feed)
    aggregations = [
        ticks.groupBy(
            "symbol", F.window("event_time", format_interval(h.duration), "7 seconds")
        )
        .agg(
            F.avg("price").alias(f"avg_{h.label}"),
            F.stddev("price").alias(f"std_{h.label}"),
        )
        .selectExpr("window.end AS window_end", "* EXCEPT (window)")
        for h in horizons
    ]
    joined = reduce(
        lambda left, right: left.join(right, ["symbol", "window_end"]), aggregations
    )
    windows = moving_statistics(ticks, horizons, ["avg", "std"])
    assert_same_rows(windows.toArrow(), joined.select(windows.columns).toArrow())


@pytest.mark.parametrize("on_grid", [True, False])
def test_zscores_are_invariant_to_price_scale_and_shift(spark, awkward_feed, on_grid):
    def compute_scores(price_expr):
        ticks = (
            archived_ticks(spark, awkward_feed)
            .where("price > 1")
            .withColumn("price", price_expr)
        )
        return apply_lookups(
            ticks, trailing_windows_lookup(TWO_HORIZONS, on_grid=on_grid)
        ).drop("price")

    assert_same_rows(
        compute_scores(F.col("price") * 3 + 50).toArrow(),
        compute_scores(F.col("price")).toArrow(),
    )


def test_bundles_never_split_a_group(spark):
    def count_rows_by_key(bundle):
        assert (np.diff(column_to_numpy(bundle, "clock")) >= 0).all()
        yield bundle.group_by("key").aggregate([([], "count_all")])

    df = spark.range(8 * BUNDLE_ROWS).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "id"
    )
    actual = apply_on_shared_timeline(
        df,
        count_rows_by_key,
        "key bigint, count bigint",
        keys=["key"],
        order=["id"],
        reach=9,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(df.groupBy("key").count())


def test_skewed_timestamp_is_split_into_small_groups(spark):
    def compute_group_sizes(queries, candidates):
        groups = np.concatenate(
            [column_to_numpy(queries, "group"), column_to_numpy(candidates, "group")]
        )
        return {
            "size": pa.array(np.bincount(groups)[column_to_numpy(queries, "group")])
        }

    prices = np.random.default_rng(5).random(3_000)
    ticks = make_ticks_df(
        with_settings(spark, SMALL_TASK_SETTINGS), [(0, price) for price in prices]
    )
    lookup = Lookup(compute_group_sizes, "size bigint", possible_matches)
    sizes = collect_sorted_rows(apply_lookups(ticks, lookup), "size")
    assert len(sizes) == len(prices)
    assert max(sizes) < (200,)


def test_cumulative_scan_is_exact_when_split(any_spark):
    def compute_running_total(rows, state):
        totals = state[0] + column_to_numpy(rows, "id").cumsum()
        return pa.table({"id": rows["id"], "total": totals}), (float(totals[-1]),)

    machine = StateMachine(compute_running_total, ((0.0,),), "id bigint, total double")
    df = any_spark.range(350).withColumn("key", F.lit("only"))
    totals = collect_sorted_rows(scan_in_order(df, machine, keys=["key"], order=["id"]))
    assert totals == [(n, n * (n + 1) / 2) for n in range(350)]


def test_scan_of_stable_series_in_ten_chunks_converges_within_three_passes(spark):
    scores = [*np.random.default_rng(8).normal(0, 0.6, 999), 9.0]
    rows = [
        (n, "A", timestamp_at(10 * n), "5m", score) for n, score in enumerate(scores)
    ]
    documents = frame(
        with_settings(spark, SMALL_TASK_SETTINGS), SCHEMAS["zscore_documents"], rows
    )
    with mock.patch.object(
        scan, "apply_sorted", side_effect=scan.apply_sorted
    ) as scan_spy:
        alarms = collect_sorted_rows(
            detect_level_shifts(documents), "event_time", "direction", "score_count"
        )
    assert alarms == [(9_990, "up", 1_000)]
    # One scan handles the unsplit symbols, and one links the chunks after each pass.
    assert 2 <= scan_spy.call_count <= 4


def test_long_chain_forms_one_connected_component(any_spark):
    nodes = np.random.default_rng(6).permutation(300).tolist()
    edges = [tuple(sorted(pair)) for pair in zip(nodes, nodes[1:])] + [(500, 501)]
    roots = find_component_roots(
        frame(any_spark, "low int, high int", edges).repartition(4, "low")
    )
    assert collect_sorted_rows(roots) == [
        *((node, 0) for node in range(1, 300)),
        (501, 500),
    ]


def test_correlations_match_pandas_across_tiles_and_weeks(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=(80, 1)) * rng.normal(size=14) + rng.normal(size=(80, 14))
    values[:, 0] = 0.1
    values[rng.random(values.shape) < 0.4] = np.nan
    series = pd.DataFrame(values, columns=list("ABCDEFGHIJKLMN"))
    correlations = series.drop(columns="A").corr(min_periods=25).stack()
    expected = {
        (a, b): value
        for (a, b), value in correlations.items()
        if a < b and abs(value) >= 0.3
    }

    rows = [
        (symbol, timestamp_at(n * 30_000), value)
        for (n, symbol), value in series.stack().dropna().items()
    ]
    returns = frame(
        spark, "symbol string, minute_start timestamp, log_return double", rows
    )
    pairs = as_pandas(
        find_correlated_pairs(returns, min_shared=25, min_strength=0.3, tile_size=4)
    )
    assert len(pairs) == len(expected) > 0
    actual = pairs.set_index(["symbol_a", "symbol_b"]).correlation.to_dict()
    assert actual == pytest.approx(expected)
