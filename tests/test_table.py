from pathlib import Path

import pytest

from tests.builders import time_at, candle, record, collect_sorted_rows, table, trade
from tests.faults import write_uncommitted_file, stopped_at
from wickline import scratch
from wickline.operators import keyed
from wickline.sources.store import MarketStore
from wickline.sources.table import Table
from wickline.sources.topic import FolderTopic

WEEK_TRADES = [trade(day, time=time_at(days=day)) for day in range(4)] + [
    trade(9, time=None)
]


def list_day_partitions(tmp_path):
    return sorted(
        partition_dir.name
        for partition_dir in (tmp_path / "store/trades").glob("day=*")
    )


@pytest.mark.parametrize("broadcast_limit", [1000, 0], ids=["broadcast", "shuffled"])
def test_insert_absent_deduplicates_across_partitions(
    spark, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", broadcast_limit)
    store.trades.append(table(spark, "trades", WEEK_TRADES))
    batch_df = table(
        spark,
        "trades",
        [trade(3, price=2.0), trade(9, price=2.0), *[trade(5, price=2.0)] * 2],
    )
    assert [store.trades.insert_absent(batch_df) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(store.trades.read().filter("price = 2"), "trade_id") == [
        (5,)
    ]


def test_delete_before_is_exclusive_drops_expired_partitions_and_preserves_later_ones(
    spark, store, tmp_path
):
    store.trades.append(
        table(
            spark,
            "trades",
            [*WEEK_TRADES, trade(8, time=time_at(days=2, seconds=-0.001))],
        )
    )
    original_files = sorted((tmp_path / "store/trades/day=2024-01-11").iterdir())
    assert [store.trades.delete_before(time_at(days=2)) for _ in range(2)] == [3, 0]
    assert collect_sorted_rows(store.trades.read(), "trade_id") == [(2,), (3,), (9,)]
    assert list_day_partitions(tmp_path)[:2] == ["day=2024-01-10", "day=2024-01-11"]
    assert store.trades.delete_before(time_at(1, days=2)) == 1
    assert list_day_partitions(tmp_path)[0] == "day=2024-01-11"
    assert (
        sorted((tmp_path / "store/trades/day=2024-01-11").iterdir()) == original_files
    )


def test_overwrite_interrupted_after_partition_drop_is_recovered_once(
    spark, store, tmp_path
):
    store.trades.append(table(spark, "trades", [trade(1), trade(2, time=time_at(5))]))

    def drop_partition_then_fail(trades_table, _):
        trades_table._empty(["day=2024-01-08"])
        return True

    with stopped_at(Table, "_publish", drop_partition_then_fail):
        store.trades.delete_before(time_at(1))
    assert list_day_partitions(tmp_path) == []

    read_only_store = MarketStore(spark, store.root.uri)
    with pytest.raises(PermissionError):
        read_only_store.trades.delete_before(time_at(1))
    assert list_day_partitions(tmp_path) == []

    reopened_store = MarketStore(
        spark, store.root.uri, database=f"{store.database}_again", writable=True
    )
    assert collect_sorted_rows(reopened_store.trades.read(), "trade_id") == [(2,)]
    reopened_store.trades.append(table(spark, "trades", [trade(3, time=time_at(6))]))
    next_writer = MarketStore(spark, store.root.uri, writable=True)
    assert collect_sorted_rows(next_writer.trades.read(), "trade_id") == [(2,), (3,)]


def test_uncommitted_files_do_not_cause_duplicates(spark, store, tmp_path):
    write_uncommitted_file(
        tmp_path / "store/trades", "trades", WEEK_TRADES[:1], "day=2024-01-08"
    )
    store.trades.insert_absent(table(spark, "trades", WEEK_TRADES))
    assert store.trades.read().count() == len(WEEK_TRADES)

    topic = FolderTopic(str(tmp_path / "topic"))
    records = [record(0, trade(1)), record(1, trade(2))]
    write_uncommitted_file(tmp_path / "topic", "trade_topic", records[:1])
    topic.publish(table(spark, "trade_topic", records))
    assert topic.read(spark).count() == 2


def test_range_read_is_half_open_and_prunes_partitions(spark, store, tmp_path):
    store.trades.append(table(spark, "trades", WEEK_TRADES))
    # Deliberately corrupt the files so the test fails if their partitions are read.
    for day in ("2024-01-08", "2024-01-11"):
        for file in (tmp_path / f"store/trades/day={day}").glob("*.parquet"):
            file.write_bytes(b"not parquet")
    assert collect_sorted_rows(
        store.trades.read(time_at(days=1), time_at(days=2)), "trade_id"
    ) == [(1,)]


def test_compaction_produces_one_file_and_preserves_rows(spark, store, tmp_path):
    for trade_id in range(3):
        store.trades.append(table(spark, "trades", [trade(trade_id)]))
    store.trades.compact(["2024-01-08"])
    assert len(list((tmp_path / "store").rglob("*.parquet"))) == 1
    assert collect_sorted_rows(store.trades.read(), "trade_id") == [(0,), (1,), (2,)]


def test_hourly_view_month_filter_prunes_partitions(spark, store, tmp_path):
    store.candles.append(
        table(spark, "candles_1m", [candle(time_at(0)), candle(time_at(days=-30))])
    )
    store.publish_hourly_view()
    # Deliberately corrupt this file so the test fails if its partition is read.
    next((tmp_path / "store/candles_1m/day=2023-12-09").rglob("*.parquet")).write_bytes(
        b"not parquet"
    )
    assert collect_sorted_rows(
        store.hourly_view().filter("month_start = '2024-01-01'"), "candle_time"
    ) == [(time_at(0),)]


def test_hourly_view_is_sorted_and_reflects_upserts(spark, tmp_path):
    store = MarketStore(spark, str(tmp_path / "it's a 100% odd name"), writable=True)
    store.publish_hourly_view()
    assert store.hourly_view().count() == 0
    store.upsert_candles(
        table(spark, "candles_1m", [candle(time_at(days=1)), candle(time_at(0))])
    )
    store.upsert_candles(
        table(
            spark,
            "candles_1m",
            [candle(time_at(0), close=5.0), candle(time_at(days=-30))],
        )
    )
    rows = store.hourly_view().toArrow().to_pylist()
    assert [
        (row["candle_time"], row["open_price"], row["close_price"]) for row in rows
    ] == [
        (time_at(days=-30), 1, 1),
        (time_at(0), 1, 5),
        (time_at(days=1), 1, 1),
    ]
    assert [
        str(rows[0][f"{unit}_start"].date()) for unit in ("day", "month", "year")
    ] == [
        "2023-12-09",
        "2023-12-01",
        "2023-01-01",
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.glob("*/*"))
    with scratch.scratch_scope():
        assert scratch.materialize(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.glob("*/*")) - initial_paths) == 1
    assert set(checkpoint_dir.glob("*/*")) == initial_paths
