"""Tests for planning, fetching and parsing kline backfills. All exchange responses are synthetic."""

import io
import json
import time

import pytest

from tests.builders import (
    HISTORY_CANDLES,
    HISTORY_PAGES,
    time_at,
    kline,
    page,
    collect_sorted_rows,
    table,
)
from wickline.functions.clock import epoch_ms
from wickline.operators import klines


def create_downloads_df(spark, pages):
    return klines.read_downloads(table(spark, "kline_pages", pages))


def test_backfill_pages_cover_range_without_gaps_or_overlaps(spark):
    symbols_df = table(spark, "symbols", [{"symbol": "AAA"}])
    plan_df = klines.plan_backfill(
        symbols_df, time_at(0, 20), time_at(25, 20), page_rows=10
    )
    boundaries = [epoch_ms(time_at(minutes, 20)) for minutes in (0, 10, 20, 25)]
    assert collect_sorted_rows(plan_df, "page_no", "start_ms", "end_ms") == [
        (n, *boundaries[n : n + 2]) for n in range(3)
    ]
    assert (
        klines.plan_backfill(symbols_df, time_at(0), time_at(20), page_rows=10).count()
        == 2
    )
    with pytest.raises(ValueError):
        klines.plan_backfill(symbols_df, time_at(0), time_at(0))


def test_price_change_spans_pages_and_download_stops_on_error(spark):
    candles_df = klines.candles_from_klines(create_downloads_df(spark, HISTORY_PAGES))
    assert collect_sorted_rows(candles_df) == [
        (*row[:-1], False) for row in HISTORY_CANDLES
    ]


def test_skips_malformed_klines_and_keeps_last_valid_duplicate(spark):
    valid = kline(time_at(0), 1, 1, 1, 1, 1, 1)
    malformed = [
        None,
        5,
        {},
        valid[:5],
        [str(valid[0]), *valid[1:]],
        [*valid[:8], 1.0],
        [valid[0], "n/a", *valid[2:]],
    ]
    pages = [
        page(9, [valid], page_no=0),
        page(2, [kline(time_at(0), 2, 2, 2, 2, 2, 2), *malformed], page_no=1),
    ]
    downloads_df = create_downloads_df(spark, pages)
    assert collect_sorted_rows(
        klines.candles_from_klines(downloads_df), "close_price"
    ) == [(2,)]
    rejected_rows = collect_sorted_rows(
        klines.filter_malformed_klines(downloads_df), "kline_no", "malformed_text"
    )
    assert [kline_no for kline_no, _ in rejected_rows] == list(
        range(1, 8)
    ) and rejected_rows[1] == (2, "5")


def test_download_report_includes_stop_reason(spark):
    valid_body = [kline(time_at(0), 1, 1, 1, 1, 1, 1)]
    terminal_bodies = {"empty": " [ ] ", "error": {"code": -42}, "odd": {"code": "x"}}
    terminal_bodies |= {"cut": "[[1,", "tail": "[1] x", "null": None}
    pages = [page(0, valid_body, "whole"), page(1, valid_body, "whole", page_no=0)]
    for n, (symbol, body) in enumerate(terminal_bodies.items(), start=1):
        pages += [
            page(10 * n, body, symbol, page_no=0),
            page(10 * n + 1, valid_body, symbol, page_no=1),
        ]
    assert collect_sorted_rows(
        klines.build_download_report(create_downloads_df(spark, pages))
    ) == [
        ("cut", 0, 1, "unreadable", None, 0, 1000, 0),
        ("empty", 0, 1, "empty", None, 0, 1000, 0),
        ("error", 0, 1, "api_error", -42, 0, 1000, 0),
        ("null", 0, 1, "unreadable", None, 0, 1000, 0),
        ("odd", 0, 1, "api_error", None, 0, 1000, 0),
        ("tail", 0, 1, "unreadable", None, 0, 1000, 0),
        ("whole", 2, 0, "none", None, 1, epoch_ms(time_at(0)) + 1, 2),
    ]
