import pytest

from tests.builders import (
    TRADES_IN_ARRIVAL_ORDER,
    HISTORY_CANDLES,
    MORNING_CANDLES,
    MORNING_TRADES,
    time_at,
    candle,
    create_candles_df,
    record,
    collect_sorted_rows,
    table,
    trade,
)
from wickline.operators import candles, rollups
from wickline.operators.keyed import insert_if_absent
from wickline.operators.messages import filter_accepted, decode_records
from wickline.operators.symbols import filter_symbols
from wickline.schemas import TOPIC_ARRIVAL_ORDER


@pytest.mark.parametrize("partitions", [1, 5])
def test_candles_are_independent_of_row_order_and_partitioning(spark, partitions):
    trades = table(spark, "trades", reversed(MORNING_TRADES)).repartition(partitions)
    assert collect_sorted_rows(candles.candles_from_trades(trades)) == MORNING_CANDLES


def test_null_prices_propagate_and_price_change_spans_multi_day_gaps(spark):
    trades = [
        trade(1, price=10.0),
        trade(2, price=None, time=time_at(days=3)),
        trade(3, price=30.0, quantity=None, time=time_at(days=4)),
        trade(4, price=15.0, time=time_at(days=9)),
        trade(5, symbol=None),
        trade(6, time=None),
    ]
    candles_df = candles.candles_from_trades(table(spark, "trades", trades))
    assert collect_sorted_rows(
        candles_df,
        "candle_time",
        "open_price",
        "vwap",
        "price_change_pct",
        "is_high_volume",
    ) == [
        (time_at(), 10, 10, 0, False),
        (time_at(days=3), None, None, None, False),
        (time_at(days=4), 30, None, 0, False),
        (time_at(days=9), 15, 15, -50, False),
    ]


@pytest.mark.parametrize(
    ("key", "count"), [(["trade_id"], 10), (["symbol", "trade_id"], 11)]
)
def test_first_write_wins(spark, key, count):
    incoming_df = table(
        spark,
        "trade_topic",
        [record(n, row) for n, row in enumerate(TRADES_IN_ARRIVAL_ORDER)],
    )
    existing_df = table(spark, "trades", TRADES_IN_ARRIVAL_ORDER[:1])
    inserted_df = insert_if_absent(
        existing_df,
        filter_accepted(decode_records(incoming_df)),
        key,
        TOPIC_ARRIVAL_ORDER,
    )
    prices = collect_sorted_rows(inserted_df, "trade_id", "price")
    assert len(prices) == count and prices[0] == (2, 104)


def test_merge_preserves_only_existing_open_price_and_propagates_nulls(spark):
    null_open_row = (time_at(60), "AAA", None, 1, 1, 1, 1, 1, 91, 0, 0, True)
    existing_df = create_candles_df(spark, [*HISTORY_CANDLES, null_open_row])
    merged = collect_sorted_rows(
        candles.merge_candles(existing_df, create_candles_df(spark, MORNING_CANDLES))
    )
    assert merged == [
        *HISTORY_CANDLES[:2],
        (time_at(0), "AAA", 96, 104, 98, 102, 5, 4, 101.6, 6, 0, False),
        *MORNING_CANDLES[1:-1],
        (time_at(60), "AAA", None, 90, 90, 90, 0, 1, None, 0, 7.1429, False),
    ]


def test_reflag_uses_strict_threshold_and_marks_null_flags_as_changed(spark):
    existing_rows = [
        *(
            candle(time_at(n), volume=volume)
            for n, volume in enumerate([1.0, 1.0, 4.0])
        ),
        *(
            candle(time_at(n), "B", volume=volume)
            for n, volume in enumerate([1.0, 1.0, 4.1])
        ),
        candle(time_at(0), "C", volume=None, is_high_volume=None),
    ]
    changed_df = candles.reflag_high_volume(
        table(spark, "candles_1m", existing_rows)
    ).filter("was_changed")
    actual = collect_sorted_rows(changed_df, "symbol", "total_volume", "is_high_volume")
    assert actual == [("B", 4.1, True), ("C", None, False)]


def test_hourly_rollup_uses_averages_instead_of_true_ohlc(spark):
    hourly = collect_sorted_rows(
        rollups.hourly_candles(create_candles_df(spark, MORNING_CANDLES))
    )
    assert [row[:2] for row in hourly] == [
        (time_at(0), "AAA"),
        (time_at(0), "CCC"),
        (time_at(60), "AAA"),
    ]
    expected = (95.666667, 105, 84, 97, 27, 7, 96.533333, 6, -5.686267, True, 3)
    assert hourly[0][2:] == pytest.approx(expected)
    assert hourly[2][2:] == (90, 90, 90, 90, 0, 1, None, 0, 7.1429, False, 1)


def test_total_volume_is_preserved_at_every_grain_and_interval(spark):
    candles_df = create_candles_df(spark, MORNING_CANDLES)
    by_grain = rollups.candles_by_grain(rollups.hourly_candles(candles_df)).groupBy(
        "grain"
    )
    by_interval = rollups.resample_true_ohlc(candles_df, [2, 7, 60]).groupBy(
        "interval_minutes"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(by_grain.sum("total_volume", "trade_count"))
    ] == [(33, 11)] * 4
    assert [
        row[1:]
        for row in collect_sorted_rows(by_interval.sum("total_volume", "trade_count"))
    ] == [(33, 11)] * 3


def test_watchlist_filter_ignores_case_but_not_whitespace(spark):
    trades = [
        trade(n, symbol) for n, symbol in enumerate(["äaa", "ÄAA", "ÄAA ", None, "BBB"])
    ]
    watchlist = table(spark, "watchlist", [{"symbol": "äaa", "feed": "live"}] * 2)
    assert collect_sorted_rows(
        filter_symbols(table(spark, "trades", trades), watchlist), "trade_id"
    ) == [(0,), (1,)]
