"""Brute-force bounds checks for jobs that are approximate or have multiple valid outputs."""

import json

import numpy as np
import pandas as pd
import pytest

from tests.compare import as_pandas, read_relation
from tests.conftest import SMALL_TASK_SETTINGS, with_settings
from tickloom.functions.times import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from tickloom.operators.neighbours import nearest_neighbours
from tickloom.plans.archive.compression import price_path_compression
from tickloom.plans.archive.replay import tick_archive_replay
from tickloom.plans.market.shapes import similar_price_shapes
from tickloom.plans.moving.quantiles import approx_moving_quantiles
from tickloom.plans.quality.lateness import approx_stage_latency
from tickloom.plans.quality.repeats import approx_distinct_prices
from tickloom.plans.stored.calibration import approx_alert_thresholds


def assert_quantile_ranks(values, row, quantiles, rank_error):
    """Assert that each quantile estimate in ``row`` is within the allowed rank error."""
    for name, quantile in quantiles.items():
        estimate = getattr(row, name)
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_moving_quantiles_are_within_rank_error(spark, any_feed):
    ticks = read_relation(any_feed, "archived_ticks")
    slide = 5 * MINUTE
    exploded = pd.concat(
        ticks.assign(end=(ticks.t // slide + n) * slide) for n in range(1, 13)
    )
    windows = {
        key: prices.to_numpy()
        for key, prices in exploded.groupby(["symbol", "end"]).price
    }
    bands = as_pandas(approx_moving_quantiles(spark, any_feed))
    assert sorted(zip(bands.symbol, bands.window_end)) == sorted(windows)
    for row in bands.itertuples():
        prices = windows[row.symbol, row.window_end]
        assert row.tick_count == len(prices)
        assert_quantile_ranks(prices, row, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, 0.01)


def test_alert_thresholds_are_within_rank_error(spark, any_feed):
    documents = read_relation(any_feed, "zscore_documents")
    scores = (
        documents[np.isfinite(documents.zscore_price)]
        .groupby("window_label")
        .zscore_price
    )
    thresholds = as_pandas(approx_alert_thresholds(spark, any_feed))
    assert (
        dict(zip(thresholds.window_label, thresholds.score_count))
        == scores.size().to_dict()
    )
    for row in thresholds.itertuples():
        abs_scores = scores.get_group(row.window_label).abs()
        assert_quantile_ranks(
            abs_scores, row, {"p95": 0.95, "p99": 0.99, "p999": 0.999}, 0.0002
        )


def test_stage_latency_is_within_rank_error(spark, any_feed):
    messages = read_relation(any_feed, "payloads").dropna(subset="t")
    buckets = messages.logged // (10 * MINUTE) * (10 * MINUTE)
    delays = ((messages.logged - messages.t) / SECOND).groupby(
        [messages.stage, buckets]
    )
    latencies = as_pandas(approx_stage_latency(spark, any_feed))
    assert len(latencies) == delays.ngroups
    for row in latencies.itertuples():
        values = delays.get_group((row.stage, row.bucket_start))
        assert (row.message_count, row.max_delay_s) == (len(values), values.max())
        assert_quantile_ranks(
            values, row, {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}, 0.002
        )


@pytest.mark.parametrize(("grain", "length"), [("hour", HOUR), ("day", DAY)])
def test_distinct_price_counts_are_within_tolerance(spark, any_feed, grain, length):
    ticks = read_relation(any_feed, "archived_ticks")
    prices = ticks.groupby(["symbol", ticks.t // length * length]).price
    estimates = as_pandas(approx_distinct_prices(spark, any_feed)).query(
        "grain == @grain"
    )
    estimates = estimates.set_index(["symbol", "period_start"]).sort_index()
    assert estimates.tick_count.to_dict() == prices.size().to_dict()
    exact = prices.nunique().to_numpy()
    assert (abs(estimates.distinct_prices - exact) <= np.maximum(0.05 * exact, 2)).all()


def test_compression_preserves_prices_within_tolerance(any_spark, awkward_feed):
    ticks = read_relation(awkward_feed, "archived_ticks").sort_values(
        ["symbol", "t", "tick_id"]
    )
    is_retained = ticks.tick_id.isin(
        as_pandas(price_path_compression(any_spark, awkward_feed)).tick_id
    )
    is_first_in_hour = ~ticks.assign(hour=ticks.t // HOUR).duplicated(
        ["symbol", "hour"]
    )
    reconstructed = ticks.price.where(is_retained).ffill()
    assert is_retained[is_first_in_hour].all()
    assert (abs(ticks.price - reconstructed) <= 0.002 * reconstructed).all()
    assert (
        abs(ticks.price / reconstructed.shift() - 1)[is_retained & ~is_first_in_hour]
        > 0.001
    ).all()


def test_replayed_messages_match_archived_ticks(spark, any_feed):
    ticks = read_relation(any_feed, "archived_ticks").sort_values(["t", "tick_id"])
    messages = as_pandas(tick_archive_replay(spark, any_feed)).sort_values(
        "replay_offset"
    )
    assert list(messages.replay_offset) == list(range(len(ticks)))
    assert list(messages.tick_id) == list(ticks.tick_id)
    times = (ticks.t // MILLISECOND).to_numpy().astype("datetime64[ms]")
    assert list(map(json.loads, messages.msg_value)) == [
        {"symbol": symbol, "price": price, "event_time": f"{time}Z"}
        for symbol, price, time in zip(ticks.symbol, ticks.price, times)
    ]


def distances_to_others(vectors):
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def test_similar_shapes_match_brute_force_search(spark, any_feed):
    ticks = read_relation(any_feed, "archived_ticks")
    segment = ticks.t // (5 * MINUTE) * (5 * MINUTE)
    slot = ticks.t // (30 * SECOND) % 10
    means = ticks.price.groupby([ticks.symbol, segment, slot.rename("slot")]).mean()
    means = means.unstack().dropna()
    means = means[means.std(axis=1) > 1e-9 * means.mean(axis=1)]
    shapes = means.sub(means.mean(axis=1), axis=0).div(means.std(axis=1), axis=0)
    distances = distances_to_others(shapes.to_numpy())

    matches = as_pandas(similar_price_shapes(spark, any_feed))
    query_idx = shapes.index.get_indexer(
        list(zip(matches.symbol, matches.segment_start))
    )
    match_idx = shapes.index.get_indexer(
        list(zip(matches.match_symbol, matches.match_start))
    )
    assert len(set(zip(query_idx, match_idx))) == len(matches) == 3 * len(shapes)
    np.testing.assert_allclose(
        matches.distance, distances[query_idx, match_idx], atol=1e-6
    )
    nearest_distances = np.sort(distances)[query_idx, matches.place - 1]
    np.testing.assert_allclose(matches.distance, nearest_distances, atol=1e-6)


def test_nearest_neighbours_are_exact_with_many_duplicates(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 4))
    vectors[:250] = vectors[0]
    session = with_settings(spark, SMALL_TASK_SETTINGS)
    points_df = session.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    actual = as_pandas(nearest_neighbours(points_df, 3)).sort_values(["id", "place"])
    expected = np.sort(distances_to_others(vectors))[:, :3]
    np.testing.assert_allclose(actual.distance, expected.ravel(), atol=1e-6)
