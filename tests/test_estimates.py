"""Test sketches against exact counts, and models against held-out data or synthetic ground truth."""

import math
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from tests.builders import time_at, candle, record, collect_sorted_rows, table, trade
from wickline.analytics import sketches
from wickline.analytics.similarity import similar_symbols
from wickline.models import regimes
from wickline.models.anomalies import score_candle_anomalies
from wickline.models.segments import segment_symbols
from wickline.models.volume import forecast_minute_volume, predict_volume_spikes
from wickline.plans import estimates
from wickline.scratch import materialize

INVALID_TRADES = [trade(-1, None), trade(-2, quantity=None), trade(-3, quantity=0.0)]
INVALID_CANDLES = [candle(time_at(0), "VOID", None, None, trade_count=None)]


def test_quantile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(9)
    large_sample = sorted(rng.lognormvariate(0, 2) for _ in range(30_000))
    values = {"A": large_sample, "B": [4.0], "C": [1.0, 1.0, 9.0]}
    trades = [
        trade(0, symbol, 1.0, value) for symbol in values for value in values[symbol]
    ]
    rng.shuffle(trades)
    actual = collect_sorted_rows(
        sketches.trade_size_quantiles(table(spark, "trades", trades + INVALID_TRADES))
    )
    assert [row[:2] for row in actual] == [("A", 30_000), ("B", 1), ("C", 3)]
    for symbol, count, *approx_quantiles in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), approx_quantiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                values[symbol][min_rank - 1] <= estimate <= values[symbol][max_rank - 1]
            )


def test_finds_frequent_sizes_when_cardinality_exceeds_sketch_capacity(spark):
    sizes = (
        [0.5] * 9000 + [2.0] * 400 + [3.0] * 199 + [10 + n / 7 for n in range(30_401)]
    )
    random.Random(10).shuffle(sizes)
    trades = table(
        spark, "trades", [trade(0, quantity=size) for size in sizes] + INVALID_TRADES
    ).coalesce(2)
    assert collect_sorted_rows(sketches.common_trade_sizes(trades)) == [
        ("AAA", 0.5, pytest.approx(9000, abs=200), 40_000),
        ("AAA", 2.0, pytest.approx(400, abs=200), 40_000),
    ]


def test_distinct_count_rollup_deduplicates_ids_across_hours(spark):
    records = [
        record(n, trade(n % 15_000), time_at(60 * (n // 10_000))) for n in range(20_000)
    ]
    actual = collect_sorted_rows(
        sketches.distinct_trades(
            table(spark, "trade_topic", [*records, record(-1, None)])
        )
    )
    assert [(row[0], *row[2:]) for row in actual] == [
        ("day", 20_000, pytest.approx(15_000, rel=0.05)),
        *[("hour", 10_000, pytest.approx(10_000, rel=0.05))] * 2,
        ("month", 20_000, pytest.approx(15_000, rel=0.05)),
        ("year", 20_000, pytest.approx(15_000, rel=0.05)),
    ]


def candles_from_log_returns(returns_by_symbol):
    return [
        candle(time_at(60 * hour), symbol, math.exp(log_return), open_price=1.0)
        for symbol, series in returns_by_symbol.items()
        for hour, log_return in enumerate(series)
    ]


def test_similarity_recall_is_high_out_of_sample_and_across_tiles(spark):
    rng = np.random.default_rng(11)
    returns = (
        rng.normal(size=(12, 24))[rng.integers(12, size=600)]
        + rng.normal(size=(600, 24))
    ) / 100
    candles = table(
        spark,
        "candles_1m",
        candles_from_log_returns(
            {f"{n:03}": series for n, series in enumerate(returns)}
        ),
    )
    actual = collect_sorted_rows(similar_symbols(candles, sample_size=60, tile_size=40))
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(600)
    assert [row[:2] for row in actual] == [
        (f"{n:03}", rank) for n in range(600) for rank in range(1, 6)
    ]
    assert len({(symbol, peer) for symbol, _, peer, _ in actual}) == 3000
    exact_cosines = np.array(
        [cosines[int(symbol), int(peer)] for symbol, _, peer, _ in actual]
    )
    assert [row[3] for row in actual] == pytest.approx(exact_cosines, abs=1e-9)
    assert np.mean(exact_cosines.reshape(600, 5) >= np.sort(cosines)[:, [-5]]) >= 0.9


def test_similarity_recall_is_high_when_pivot_count_exceeds_sample_size(spark):
    returns = np.random.default_rng(17).normal(size=(3000, 12)) / 100
    candles = table(
        spark,
        "candles_1m",
        candles_from_log_returns(
            {f"{n:04}": series for n, series in enumerate(returns)}
        ),
    )
    actual = np.array(
        [
            row[3]
            for row in collect_sorted_rows(similar_symbols(candles, sample_size=50))
        ]
    ).reshape(3000, 5)
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    assert (
        np.mean(actual >= np.sort(unit_vectors @ unit_vectors.T)[:, [-6]] - 1e-9)
        >= 0.96
    )


def test_similarity_returns_all_peers_for_small_input_and_excludes_flat_symbols(spark):
    returns = {"a": [0.1], "b": [0.2], "c": [0, 0.1], "d": [-0.1], "still": [0, 0]}
    result_df = similar_symbols(
        table(spark, "candles_1m", candles_from_log_returns(returns) + INVALID_CANDLES)
    )
    peers = [
        peer
        for *_, peer in collect_sorted_rows(
            result_df, "symbol", "peer_rank", "peer_symbol"
        )
    ]
    assert peers == [*"bcd", *"acd", *"abd", *"cab"]
    assert similar_symbols(table(spark, "candles_1m", INVALID_CANDLES)).count() == 0


def test_volume_forecast_beats_naive_baseline_on_held_out_candles(spark, data_root):
    predictions = estimates.forecast_minute_volume(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    error = np.log(predictions.predicted_volume / predictions.actual_volume)
    naive_error = np.log(predictions.previous_volume / predictions.actual_volume)
    assert len(predictions) > 1000 and np.isfinite(error).all()
    assert np.mean(error**2) < np.mean(naive_error**2)


def test_spike_predictions_meet_auc_threshold_on_held_out_candles(spark, data_root):
    predictions = estimates.predict_volume_spikes(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    positives = predictions.is_spike.sum()
    negatives = (~predictions.is_spike).sum()
    rank_sum = predictions.spike_probability.rank()[predictions.is_spike].sum()
    assert (
        min(positives, negatives) >= 100
        and predictions.spike_probability.between(0, 1).all()
    )
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) >= 0.7


@pytest.mark.parametrize("predict", [forecast_minute_volume, predict_volume_spikes])
def test_predictions_have_no_target_leakage_and_are_independent_of_partitioning(
    spark, predict
):
    rng = random.Random(12)
    candles = [
        candle(time_at(n), volume=rng.lognormvariate(0, 1)) for n in range(100)
    ] + INVALID_CANDLES
    predictions = []
    for partitions, volume in ((1, 0.001), (5, 1000.0)):
        df = table(
            spark, "candles_1m", [*candles, candle(time_at(100), volume=volume)]
        ).repartition(partitions)
        predictions.append(
            [row[-1] for row in collect_sorted_rows(predict(df, time_at(90)))]
        )
    assert len(predictions[0]) == 11 and predictions[0] == pytest.approx(
        predictions[1], rel=1e-12
    )


def test_predictions_are_defined_with_degenerate_training_data(spark):
    volumes = [0.0, 0.0, 4.0, 2.0]
    candles = table(
        spark,
        "candles_1m",
        [candle(time_at(n), volume=v) for n, v in enumerate(volumes)],
    )
    assert collect_sorted_rows(forecast_minute_volume(candles, time_at(2))) == [
        ("AAA", time_at(3), 2, 4, pytest.approx(4))
    ]
    spikes = collect_sorted_rows(
        predict_volume_spikes(candles, time_at(2)), "is_spike", "spike_probability"
    )
    assert spikes == [(True, pytest.approx(0))] * 2


def test_recovers_synthetic_segments_regardless_of_partitioning(spark):
    rng = random.Random(13)
    cluster_params = {
        "a": (1, 1, 1.01),
        "b": (30, 1, 1.01),
        "c": (1, 1e6, 1.01),
        "d": (1, 1, 1.5),
    }
    candles = [
        candle(
            time_at(minute),
            f"{cluster}{n}",
            volume=volume * rng.uniform(1, 2),
            high_price=high,
        )
        for cluster, (minutes, volume, high) in cluster_params.items()
        for n in range(9)
        for minute in range(minutes)
    ]
    df = table(spark, "candles_1m", candles + INVALID_CANDLES)
    actual, repartitioned = (
        collect_sorted_rows(segment_symbols(df.repartition(n)), "symbol", "segment")
        for n in (1, 5)
    )
    assert actual == repartitioned and {segment for _, segment in actual} == {
        0,
        1,
        2,
        3,
    }
    assert (
        list(Counter((symbol[0], segment) for symbol, segment in actual).values())
        == [9] * 4
    )


def test_identical_symbols_share_one_segment(spark):
    candles = table(
        spark, "candles_1m", [candle(time_at(0), "A"), candle(time_at(0), "B")]
    )
    assert collect_sorted_rows(segment_symbols(candles), "segment") == [(0,), (0,)]


def test_multivariate_outlier_has_highest_anomaly_score(spark):
    rng = random.Random(14)
    counts = [round(rng.lognormvariate(4, 1)) + 1 for _ in range(400)]
    candles = [
        candle(time_at(n), volume=count * rng.uniform(0.9, 1.1), trade_count=count)
        for n, count in enumerate(counts)
    ]
    candles += [
        candle(time_at(400), volume=150.0, trade_count=15),
        candle(time_at(401), volume=None, trade_count=55),
    ]
    scored = score_candle_anomalies(
        table(spark, "candles_1m", candles + INVALID_CANDLES)
    )
    rows = collect_sorted_rows(scored, "anomaly_score", "candle_time", "is_anomaly")
    assert len(rows) == 403 and rows[0] == (None, time_at(0), False)
    assert (
        [time for _, time, is_anomaly in rows if is_anomaly]
        == [time_at(400)]
        == [rows[-1][1]]
    )


def test_recovers_synthetic_regimes_and_transition_probabilities(spark):
    rng = random.Random(15)
    true_regimes = {}
    candles = INVALID_CANDLES + [candle(time_at(n), "FLAT") for n in range(3)]
    for symbol, scale in (("A", 0.001), ("B", 0.0001)):
        price, is_turbulent = 100.0, False
        for minute in range(4000):
            is_turbulent ^= rng.random() < (0.05 if is_turbulent else 0.01)
            price *= math.exp(rng.gauss(0, scale * (4 if is_turbulent else 1)))
            true_regimes[symbol, time_at(minute)] = (
                "turbulent" if is_turbulent else "calm"
            )
            if rng.random() > 0.05:
                candles.append(candle(time_at(minute), symbol, price))
    daily_df = materialize(
        regimes.build_daily_moves(table(spark, "candles_1m", candles))
    )
    model = regimes.fit_regimes(daily_df)
    assert (model.flare_up, model.calm_down) == pytest.approx((0.01, 0.05), rel=0.4)
    actual = collect_sorted_rows(
        regimes.assign_regimes(daily_df, model), "symbol", "candle_time", "regime"
    )
    assert len(actual) == len(candles) - len(INVALID_CANDLES)
    assert (
        np.mean(
            [
                true_regimes.get((symbol, time), "calm") == regime
                for symbol, time, regime in actual
            ]
        )
        > 0.95
    )


def test_regimes_match_single_forward_backward_pass_across_gaps_and_day_boundaries(
    spark,
):
    rng = random.Random(18)
    model = regimes.RegimeModel()
    minutes = [*range(820, 850), 853, 854, *range(2270, 2279), 2282, 6000]
    candles = [
        candle(
            time_at(n), close=math.exp(rng.gauss(0, 0.05 if 834 < n < 842 else 0.005))
        )
        for n in minutes
    ]
    daily_df = materialize(
        regimes.build_daily_moves(table(spark, "candles_1m", candles))
    )
    moves = [
        move
        for _, day_moves in collect_sorted_rows(daily_df, "day", "moves")
        for move in day_moves
    ]
    transition = np.array(
        [[1 - model.flare_up, model.flare_up], [model.calm_down, 1 - model.calm_down]]
    )
    variances = np.array([model.calm_variance, model.turbulent_variance])
    densities = [
        1 if move is None else np.exp(-0.5 * move**2 / variances) / variances**0.5
        for move in moves
    ]
    steps = [
        np.linalg.matrix_power(transition, n) * d
        for n, d in zip(np.diff(minutes, prepend=0), densities)
    ]
    joint_probs = np.array(
        [
            reduce(np.dot, steps[:n])[0] * reduce(np.dot, steps[n:], np.eye(2)).sum(1)
            for n in range(1, len(steps) + 1)
        ]
    )
    actual = collect_sorted_rows(
        regimes.assign_regimes(daily_df, model), "candle_time", "turbulent_probability"
    )
    assert [prob for _, prob in actual] == pytest.approx(
        joint_probs[:, 1] / joint_probs.sum(axis=1)
    )


def test_fit_warns_when_not_converged_within_max_iterations(spark):
    candles = table(
        spark,
        "candles_1m",
        [candle(time_at(n), str(n // 5), 1.0 + n % 3, 2.0**n) for n in range(50)],
    )
    for fit in (regimes.volatility_regimes, segment_symbols):
        with pytest.warns(RuntimeWarning, match="converged"):
            fit(candles, max_iterations=1)
