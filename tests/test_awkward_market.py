"""Test the analytics queries on synthetic market data designed to cover edge cases.

The data includes series that cross midnight or have multi-day gaps, constant and low-volatility prices,
moves very close to the reversal threshold, tied timestamps, nulls and extreme ID values.
"""

import math
import random
from datetime import timedelta

import pytest

from tests.builders import (
    time_at,
    candle,
    add_input_file,
    record,
    collect_sorted_rows,
    table,
    trade,
)
from wickline.analytics.baseline import spike_free_baseline
from wickline.plans.snapshot import AS_OF

MIDNIGHT = AS_OF.replace(hour=0, minute=0, second=0)
QUERIES = """
    candles_from_trades fill_hourly_gaps resample_true_ohlc candle_gaps candle_integrity_audit
    trade_id_gaps off_market_trades topic_offset_audit ingest_outcomes trade_id_collisions feed_lateness
    ticker_24h top_movers_daily market_index taker_flow running_vwap largest_taker_orders volume_profile
    tick_bars intraday_seasonality spike_episodes trailing_volume_spikes market_wide_spikes
    spike_forward_returns spike_free_baseline moving_average_bands ema_macd relative_strength
    realized_volatility max_drawdown price_swings return_correlations comovement_groups fit_price_impact
""".split()


def generate_edge_case_candles(rng):
    def generate_series(symbol, minutes, prices):
        for minute, close in zip(minutes, prices, strict=False):
            typical_volumes = [rng.lognormvariate(0, 2) for _ in range(9)]
            volume = rng.choice([None, 0.0, -1.0, 3.0, 3.0, *typical_volumes])
            is_high_volume = abs(minute % 1440 - 720) > 715 or rng.choice(
                [True, False, False, None]
            )
            open_price = rng.choice([None, 100.0, 100.0, close])
            time = MIDNIGHT + timedelta(minutes=minute)
            yield candle(
                time,
                symbol,
                close,
                volume,
                open_price=open_price,
                is_high_volume=is_high_volume,
            )

    def generate_random_walk(volatility, count):
        price = 100.0
        return [
            price := price * math.exp(rng.gauss(0, volatility)) for _ in range(count)
        ]

    leader_prices = generate_random_walk(0.003, 1600)
    yield from generate_series("LEAD", range(-1500, 100), leader_prices)
    yield from generate_series(
        "TWIN",
        range(-40, 100),
        [price * rng.uniform(2, 2.001) for price in leader_prices[1460:]],
    )
    yield from generate_series("FLAT", range(-40, 40), [100.0] * 80)
    yield from generate_series(
        "CALM", range(-90_000, 0, 240), generate_random_walk(0.002, 375)
    )
    near_threshold = [
        100.0,
        100.005,
        100.5,
        101.0,
        101.004,
        101.008,
        101.012,
        99.995,
        99.99,
    ]
    yield from generate_series(
        "EDGE", range(-150_000, 0, 300), rng.choices(near_threshold, k=500)
    )
    dirty_prices = [
        rng.choice([price] * 6 + [None, 0.0, -1.0])
        for price in generate_random_walk(0.01, 150)
    ]
    yield from generate_series(
        "月 holed", sorted(rng.sample(range(-100, 100), 150)), dirty_prices
    )
    yield from generate_series("ONE", [0], [7.0])
    yield from generate_series("NONE", [-5000, 0], [None, None])


def generate_edge_case_trades(rng):
    ids = [-(2**62), -1, 0, 2**62, *rng.sample(range(2**20 - 500, 2**20 + 500), 900)]
    timestamps = [None, AS_OF, AS_OF - timedelta(days=1), *[MIDNIGHT] * 100]
    timestamps += [
        MIDNIGHT + timedelta(seconds=20 * step)
        for step in (*range(-60, 60), *range(470, 490))
    ]
    for trade_id in ids:
        symbol = rng.choice(["LEAD"] * 6 + ["FLAT", "月 holed", "lead", None])
        price = rng.choice(
            [None, 0.0, -3.0, 95.0, 105.0, *(rng.uniform(80, 120) for _ in range(15))]
        )
        quantity = rng.choice([None, 0.0, -1.0, 0.5, 1.0, 1.0, 2.0, 4.0, 64.0])
        time = rng.choice(timestamps)
        is_sell = rng.choice([True, False, None])
        yield trade(trade_id, symbol, price, quantity, time, is_sell)


def generate_edge_case_records(rng):
    for partition in (0, 7):
        offsets = [
            -65,
            -64,
            -1,
            63,
            64,
            127,
            2**40,
            *rng.sample(range(2**20 - 150, 2**20 + 150), 200),
        ]
        for offset in offsets:
            appended_at = MIDNIGHT + timedelta(minutes=rng.randrange(-90, 90, 9))
            delay = timedelta(minutes=rng.choice([-1, 0, 1, 2, 7 * 1440, 8 * 1440]))
            trade_id = rng.choice(
                [5, 5, 0, rng.randrange(100), 2**20 + rng.randrange(99)]
            )
            payload = trade(
                trade_id, rng.choice(["LEAD", "B"]), time=appended_at - delay
            )
            value = rng.choice([None, *[payload] * 9])
            yield from [record(offset, value, appended_at, partition)] * rng.choice(
                [1, 1, 1, 3]
            )


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("market")
    rng = random.Random(4)
    add_input_file(data_dir, "candles_1m", generate_edge_case_candles(rng))
    add_input_file(data_dir, "trades", generate_edge_case_trades(rng))
    add_input_file(data_dir, "trade_topic", generate_edge_case_records(rng))
    add_input_file(data_dir, "symbols", [{"symbol": "LEAD", "display_name": "Leader"}])
    add_input_file(
        data_dir,
        "watchlist",
        [{"symbol": s, "feed": "history"} for s in ("LEAD", "LEAD", "FLAT", "ABSENT")],
    )
    return data_dir


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_clipping_continues_across_iteration_batches_and_keeps_boundary_values(spark):
    volumes = {
        "DEEP": [1.0] * 30 + [10.0**power for power in range(1, 9)],
        "ON LIMIT": [0.1] * 9 + [0.7],
        "OFFSET": [1e9 + 0.001 * (n % 2) for n in range(40)] + [1e9 + 1],
    }
    rows = [
        candle(time_at(n), symbol, volume=v)
        for symbol, values in volumes.items()
        for n, v in enumerate(values)
    ]
    result_df = spike_free_baseline(table(spark, "candles_1m", rows), stretch=5)
    assert collect_sorted_rows(
        result_df, "symbol", "kept_count", "round_count", "spike_count"
    ) == [
        ("DEEP", 30, 8, 8),
        ("OFFSET", 40, 1, 0),
        ("ON LIMIT", 10, 0, 1),
    ]
