"""Tests for concurrent writers on one store, and for writes that skip unchanged files."""

import os
import time
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.builders import time_at, candle, page, collect_sorted_rows, table, trade
from wickline.jobs.refresh import run_refresh
from wickline.sources import lease
from wickline.sources.store import MarketStore
from wickline.sources.table import Table


def candle_files(tmp_path):
    return set((tmp_path / "store/candles_1m").rglob("*.parquet"))


def test_concurrent_append_during_retention_delete_is_not_lost(
    spark, store, monkeypatch
):
    store.trades.append(table(spark, "trades", [trade(1), trade(2, time=time_at(5))]))
    # Use a separate catalog database to simulate another process.
    other_writer = MarketStore(
        spark, store.root.uri, database=f"{store.database}_other", writable=True
    ).trades
    batch = table(
        spark, "trades", [trade(3, time=time_at(6)), trade(4, time=time_at(days=1))]
    )
    original_publish = Table._publish
    append_futures = []

    def publish_after_append_attempt(*args):
        append_futures.append(pool.submit(other_writer.append, batch))
        assert wait(append_futures, timeout=2).not_done
        original_publish(*args)

    monkeypatch.setattr(Table, "_publish", publish_after_append_attempt)
    with ThreadPoolExecutor(1) as pool:
        assert store.trades.delete_before(time_at(1)) == 1
    assert append_futures[0].result() == 2 and collect_sorted_rows(
        store.trades.read(), "trade_id"
    ) == [(2,), (3,), (4,)]


def test_orphaned_lease_blocks_writes_until_it_expires(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(lease, "MAX_WAIT_SECONDS", 0.5)
    lease_file = tmp_path / "store/_leases/trades/claim-dead"
    batch = table(spark, "trades", [trade(1)])
    lease_file.parent.mkdir(parents=True)
    lease_file.touch()
    with pytest.raises(TimeoutError, match="another writer"):
        store.trades.append(batch)
    os.utime(lease_file, (time.time() - lease.LAPSE_SECONDS - 2,) * 2)
    assert store.trades.append(batch) == 1


def test_lease_is_renewed_while_held_but_stalled_holder_cannot_write(
    spark, store, monkeypatch
):
    monkeypatch.setattr(lease, "LAPSE_SECONDS", 3)
    monkeypatch.setattr(lease, "MAX_WAIT_SECONDS", 4)
    with store.trades.exclusive():
        with pytest.raises(TimeoutError), lease.Lease(
            store.root / "_leases/trades"
        ).held():
            pass
        monkeypatch.setattr(lease, "monotonic", lambda: time.monotonic() + 10)
        with pytest.raises(TimeoutError, match="lapsed"):
            store.trades.append(table(spark, "trades", [trade(1)]))
    assert store.trades.is_blank()


def test_upsert_rewrites_only_the_file_with_the_changed_candle(spark, store, tmp_path):
    day_candles = [candle(time_at(60 * hour)) for hour in range(-10, 14)]
    store.candles.append(table(spark, "candles_1m", day_candles))
    original_files = candle_files(tmp_path)
    assert (
        store.upsert_candles(
            table(
                spark,
                "candles_1m",
                [*day_candles[1:], candle(time_at(-600), close=2.0)],
            )
        )
        == 24
    )
    assert (len(original_files), len(original_files & candle_files(tmp_path))) == (4, 3)
    assert [
        close
        for _, close in collect_sorted_rows(
            store.candles.read(), "candle_time", "close_price"
        )
    ] == [2] + [1] * 23


def test_batch_id_ranges_are_pushed_down_to_scan(spark, store):
    store.trades.append(
        table(spark, "trades", [trade(n) for n in (5, 500_000, 1_000_001)])
    )
    new_trades = store.trades.absent(
        table(spark, "trades", [trade(n) for n in (5, 6, 1_000_000, 1_000_001)])
    )
    assert "Or(And(GreaterThanOrEqual(trade_id,5),LessThanOrEqual(trade_id,6))" in str(
        new_trades._jdf.queryExecution()
    )
    assert collect_sorted_rows(new_trades, "trade_id") == [(6,), (1_000_000,)]
