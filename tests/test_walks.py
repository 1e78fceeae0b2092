"""Compare stateful time series computations with sequential Python reference implementations."""

import random
from statistics import fmean

import pytest

from tests.builders import time_at, candle, collect_sorted_rows, table
from wickline.analytics import backtest, swings
from wickline.operators.selections import closes


def find_turning_points(symbol, points):
    is_rising, extreme, swing_no = True, points[0], 0
    for time, price in points:
        if price > extreme[1] if is_rising else price < extreme[1]:
            extreme = time, price
        elif price <= extreme[1] * 0.99 if is_rising else price >= extreme[1] * 1.01:
            swing_no += 1
            yield symbol, swing_no, "peak" if is_rising else "trough", *extreme, time
            is_rising, extreme = not is_rising, (time, price)


def test_price_swings_match_reference_near_reversal_threshold(spark):
    rng = random.Random(20)
    levels = [99.999, 100, 100.5, 101, 101.004, 101.008, 101.015, 103]
    weights = [6, 9, 9, 9, 6, 6, 1, 0.3]
    series = {
        f"S{n}": [
            (time_at(240 * step), price)
            for step, price in enumerate(rng.choices(levels, weights, k=90))
        ]
        for n in range(10, 40)
    }
    rows = [
        candle(time, symbol, price)
        for symbol, points in series.items()
        for time, price in points
    ]
    expected = [
        swing
        for symbol, points in series.items()
        for swing in find_turning_points(symbol, points)
    ]
    assert (
        collect_sorted_rows(swings.price_swings(table(spark, "candles_1m", rows)))
        == expected
    )


def test_daily_summaries_resolve_end_state_during_steady_decline(spark):
    candles_df = table(
        spark,
        "candles_1m",
        [candle(time_at(n), close=100 * 0.99995**n) for n in range(3 * 1440)],
    )
    assert (
        swings._summarize_days(closes(candles_df), swings._ReversalRule(0.99, 1.01))
        .filter("end IS NULL")
        .isEmpty()
    )
    assert collect_sorted_rows(swings.price_swings(candles_df)) == [
        ("AAA", 1, "peak", time_at(0), 100, time_at(202))
    ]


def test_blockwise_backtest_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(backtest, "_BLOCK_CANDLES", 16)
    rng, prices = random.Random(21), [0.1] * 20
    while len(prices) < 300:
        prices.append(prices[-1] * rng.uniform(0.97, 1.03))
    equity = 1.0
    peak_equity = 1.0
    max_drawdown = 0.0
    order_count = 0
    is_invested = False
    for n in range(7, 300):
        equity *= prices[n] / prices[n - 1] if is_invested else 1
        if is_invested != (
            fmean(prices[n - 2 : n]) > fmean(prices[n - 7 : n]) * (1 + 1e-9)
        ):
            equity = equity * 0.999
            order_count = order_count + 1
            is_invested = not is_invested
        peak_equity = max(peak_equity, equity)
        max_drawdown = max(max_drawdown, 1 - equity / peak_equity)
    rows = [candle(time_at(7 * n), close=price) for n, price in enumerate(prices)]
    rows += [candle(time_at(0), "B"), candle(time_at(1), close=0.0)]
    traded_result, idle_result = collect_sorted_rows(
        backtest.backtest_trend_rules(table(spark, "candles_1m", rows), [2], [7])
    )
    assert traded_result[3:] == pytest.approx(
        (order_count, equity, max_drawdown, prices[-1] / prices[0])
    )
    assert idle_result == ("B", 2, 7, 0, 1, 0, 1)
