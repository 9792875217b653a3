"""Models agree with numpy where they are exact, and beat a constant on held-out rows elsewhere."""

import numpy as np
import pytest

from tests.compare import as_pandas, read_relation
from tests.feeds import (
    LABELS,
    MIDNIGHT_OFFSET_S,
    NOON,
    timestamp_at,
    frame,
    collect_sorted_rows,
    make_ticks_df,
)
from tickloom.functions.times import MINUTE, SECOND
from tickloom.operators import regression
from tickloom.operators.regression import fit_linear, fit_logistic
from tickloom.plans.models import score_vectors as vector_models
from tickloom.plans.models.hidden_states import hidden_volatility_regimes, label_regimes
from tickloom.plans.models.next_move import (
    classify_next_moves,
    next_move_classifier,
    predict_waits,
    wait_time_model,
)
from tickloom.plans.models.score_vectors import (
    cluster_regimes,
    score_joint_anomalies,
    joint_anomaly_scores,
    zscore_principal_components,
    zscore_regime_clusters,
)
from tickloom.plans.models.volatility import volatility_forecast

SPLIT = (int(NOON.timestamp()) + MIDNIGHT_OFFSET_S) * SECOND
TWO_SCORE_SCHEMA = "symbol string, event_time timestamp, z_a double, z_b double"


@pytest.fixture(scope="module")
def moves(medium_sample):
    columns = (
        "tick_id, t, coalesce(higher.wait / 1e6, 20) AS higher_window,"
        " coalesce(lower.wait / 1e6, 20) AS lower_window,"
        " coalesce(higher, lower) NOT NULL AS moved,"
        " lower IS NULL OR higher NOT NULL AND higher < lower AS went_higher"
    )
    return (
        read_relation(medium_sample, "archive_moves", columns)
        .set_index("tick_id")
        .sort_index()
    )


def score_vectors(data_dir):
    vectors = (
        read_relation(data_dir, "score_vectors").dropna().set_index(["symbol", "t"])
    )
    return vectors[[f"z_{label}" for label in LABELS]].sort_index()


def index_by_symbol_and_time(result):
    return as_pandas(result).set_index(result.columns[:2]).sort_index()


def test_classifier_beats_the_training_share(spark, medium_sample, moves):
    def log_loss(chance):
        return -np.log(np.where(held_out.went_higher, chance, 1 - chance)).mean()

    examples = moves[moves.moved]
    training = examples[examples.t < SPLIT]
    held_out = examples[examples.t >= SPLIT]
    scored = (
        as_pandas(next_move_classifier(spark, medium_sample))
        .set_index("tick_id")
        .sort_index()
    )
    assert scored.went_higher.to_dict() == held_out.went_higher.to_dict()
    assert scored.probability.between(0, 1, inclusive="neither").all()
    assert log_loss(scored.probability) < log_loss(training.went_higher.mean())


def test_wait_model_beats_the_training_mean(spark, medium_sample, moves):
    training = moves[moves.t < SPLIT]
    held_out = moves[moves.t >= SPLIT]
    scored = (
        as_pandas(wait_time_model(spark, medium_sample))
        .set_index("tick_id")
        .sort_index()
    )
    for direction in ("higher", "lower"):
        window = f"{direction}_window"
        predicted = scored[f"predicted_{direction}"]
        assert scored[window].to_dict() == held_out[window].to_dict()
        assert predicted.between(0, 20).all()
        constant_error = ((held_out[window] - training[window].mean()) ** 2).mean()
        assert ((held_out[window] - predicted) ** 2).mean() <= 0.95 * constant_error


@pytest.mark.parametrize(
    ("model", "estimate"),
    [(classify_next_moves, "probability"), (predict_waits, "predicted_lower")],
)
def test_estimates_ignore_simultaneous_and_later_ticks(any_spark, model, estimate):
    prices = 100 + np.random.default_rng(2).integers(-2, 3, 400).cumsum() / 10
    history = [
        (MIDNIGHT_OFFSET_S - 300 + second, price) for second, price in enumerate(prices)
    ]
    now = history[-1][0]

    def estimates(future):
        rows = collect_sorted_rows(
            model(make_ticks_df(any_spark, history + future)), "tick_id", estimate
        )
        return [value for tick_id, value in rows if tick_id < len(history)]

    assert estimates([(now, 50.0), (now + 1, 1.0)]) == pytest.approx(
        estimates([(now + 2, 900.0)])
    )


def test_regressions_recover_their_coefficients(spark):
    chance = np.random.default_rng(3)
    x = chance.normal(size=20_000)
    truth = 1 / (1 + np.exp(0.5 - 2 * x))
    columns = x, 3 - 2 * x, (chance.random(len(x)) < truth).astype(float)
    rows = frame(spark, "x double, y double, hit double", list(zip(*columns)))
    (line,) = fit_linear(rows, ["x"], ["y"])
    fitted = rows.select(
        "x", line.alias("line"), fit_logistic(rows, ["x"], "hit").alias("chance")
    )
    fitted = as_pandas(fitted).sort_values("x")
    np.testing.assert_allclose(fitted.line, 3 - 2 * fitted.x, atol=1e-3)
    np.testing.assert_allclose(fitted.chance, np.sort(truth), atol=0.02)


def test_volatility_forecast_is_the_least_squares_fit(spark, any_feed):
    examples = {}
    for symbol, ticks in read_relation(any_feed, "archived_ticks").groupby("symbol"):
        minutes, prices = (ticks.t // MINUTE).to_numpy(), ticks.price.to_numpy()
        for end in np.unique(minutes) + 1:
            spans = [(end - 1, end), (end - 5, end), (end - 60, end), (end, end + 5)]
            windows = [
                prices[(minutes >= start) & (minutes < stop)] for start, stop in spans
            ]
            if all(len(set(window)) > 1 for window in windows):
                log_vols = [
                    np.log(window.std(ddof=1) / window.mean()) for window in windows
                ]
                examples[symbol, end * MINUTE] = [1, *log_vols]
    ends = np.array([end for _, end in examples])
    values = np.array(list(examples.values()))
    training = values[ends + 5 * MINUTE <= SPLIT]
    held_out = values[ends >= SPLIT]
    weights = np.linalg.lstsq(training[:, :-1], training[:, -1])[0]

    forecast = index_by_symbol_and_time(volatility_forecast(spark, any_feed))
    assert list(forecast.index) == [key for key in examples if key[1] >= SPLIT]
    np.testing.assert_allclose(forecast.actual_log_vol, held_out[:, -1])
    np.testing.assert_allclose(forecast.predicted_log_vol, held_out[:, :-1] @ weights)


def test_regimes_are_stable_clusters(spark, medium_sample):
    vectors = score_vectors(medium_sample).clip(-5, 5)
    clustered = index_by_symbol_and_time(zscore_regime_clusters(spark, medium_sample))
    assert list(clustered.index) == list(vectors.index)
    regimes = clustered.regime.to_numpy()
    points = vectors.to_numpy()
    sizes = np.bincount(regimes)
    means = vectors.groupby(regimes).mean().to_numpy()
    assert len(sizes) == 5 and sizes.all() and (np.diff(sizes) <= 0).all()
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    np.testing.assert_allclose(
        clustered.distance, distances[np.arange(len(points)), regimes]
    )
    assert (distances.argmin(axis=1) == regimes).mean() >= 0.98
    assert (clustered.distance**2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_few_distinct_vectors_give_as_many_regimes(spark):
    rows = [("A", timestamp_at(n), float(n < 3), 9.0) for n in range(10)]
    clustered = cluster_regimes(frame(spark, TWO_SCORE_SCHEMA, rows))
    assert (
        collect_sorted_rows(clustered, "regime", "distance")
        == [(0, 0.0)] * 7 + [(1, 0.0)] * 3
    )


def test_principal_components_decompose_the_covariance(spark, any_feed):
    covariance = score_vectors(any_feed).cov().to_numpy()
    result = as_pandas(zscore_principal_components(spark, any_feed))
    axes = result.pivot(index="component", columns="window_label", values="loading")
    axes = axes[list(LABELS)].to_numpy()
    components = result.groupby("component").first()
    variances = components.component_variance.to_numpy()
    np.testing.assert_allclose(variances, np.linalg.eigvalsh(covariance)[::-1])
    np.testing.assert_allclose(components.variance_share, variances / variances.sum())
    np.testing.assert_allclose(
        axes.T * variances @ axes, covariance, atol=1e-9 * variances[0]
    )
    assert (axes.max(axis=1) == abs(axes).max(axis=1)).all()


def test_joint_anomalies_are_mahalanobis_distances(spark, any_feed):
    vectors = score_vectors(any_feed)
    training = vectors.query("t < @SPLIT")
    later = vectors.query("t >= @SPLIT")
    centred = (later - training.mean()).to_numpy()
    expected = (centred @ np.linalg.inv(training.cov()) * centred).sum(axis=1)
    scored = index_by_symbol_and_time(joint_anomaly_scores(spark, any_feed))
    assert list(scored.index) == list(later.index)
    np.testing.assert_allclose(scored.distance_sq, expected)
    assert list(scored.is_anomaly) == list(expected > 22.46)
    assert list(scored.hidden) == list(
        (expected > 22.46) & (later.abs() < 3).all(axis=1)
    )


def test_singular_covariance_gives_no_verdict(spark):
    rows = [
        ("A", timestamp_at(MIDNIGHT_OFFSET_S + n), n / 7, 3 * n / 7)
        for n in range(-9, 1)
    ]
    assert collect_sorted_rows(
        score_joint_anomalies(frame(spark, TWO_SCORE_SCHEMA, rows))
    ) == [("A", MIDNIGHT_OFFSET_S, None, None, None)]


def test_hidden_states_find_planted_turbulence(spark):
    turbulent = np.arange(600) // 60 % 3 == 1
    noise = np.random.default_rng(4).normal(size=600) * 1e-4
    series = {"STEADY": noise, "SWITCHING": noise * np.where(turbulent, 5, 1)}
    rows = [
        (name, timestamp_at(60 * n), r)
        for name, values in series.items()
        for n, r in enumerate(values)
    ]
    returns = frame(
        spark, "symbol string, minute_start timestamp, log_return double", rows
    )
    regimes = index_by_symbol_and_time(label_regimes(returns)).regime
    assert ((regimes["SWITCHING"] == "turbulent") == turbulent).mean() > 0.95
    assert (regimes["STEADY"] == "calm").all()


def test_short_series_lean_on_all_symbols_and_crashes_count_in_full(spark):
    noise = np.random.default_rng(5).normal(size=600) * 1e-4
    series = {
        "CRASH": noise * np.where(np.arange(600) >= 540, 100, 1),
        "MISPRINT": np.where(np.arange(600) == 300, 2.3, noise),
        "SHORT CALM": noise[:6] / 2,
        "SHORT JUMPY": np.append(noise[:3] / 2, [0.01, -0.02, 0.01]),
    }
    rows = [
        (name, timestamp_at(60 * n), r)
        for name, values in series.items()
        for n, r in enumerate(values)
    ]
    returns = frame(
        spark, "symbol string, minute_start timestamp, log_return double", rows
    )
    labelled = index_by_symbol_and_time(label_regimes(returns))
    chances = labelled.turbulent_probability
    volatility = labelled.regime_volatility
    assert chances["SHORT CALM"].between(0, 0.2, inclusive="neither").all()
    assert list(chances["SHORT JUMPY"] > 0.5) == [False] * 3 + [True] * 3
    assert volatility["CRASH"].iloc[[0, -1]].tolist() == pytest.approx(
        [1e-4, 1e-2], rel=0.35
    )
    assert volatility["MISPRINT"].median() == pytest.approx(1e-4, rel=0.35)


def test_fits_that_do_not_settle_say_so(spark, monkeypatch):
    rows = [("A", timestamp_at(n), np.sin(n), np.cos(3 * n)) for n in range(200)]
    vectors = frame(spark, TWO_SCORE_SCHEMA, rows)
    for module in (regression, vector_models):
        monkeypatch.setattr(module, "_MOST_PASSES", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        fit_logistic(vectors.selectExpr("z_a", "z_a > z_b AS above"), ["z_a"], "above")
    with pytest.raises(ArithmeticError, match="not settled"):
        cluster_regimes(vectors)


def test_hidden_states_label_every_minute(spark, any_feed):
    closes = read_relation(any_feed, "minute_closes")
    labelled = index_by_symbol_and_time(hidden_volatility_regimes(spark, any_feed))
    assert list(labelled.index) == sorted(zip(closes.symbol, closes.minute * MINUTE))
    assert labelled.turbulent_probability.between(0, 1).all()
