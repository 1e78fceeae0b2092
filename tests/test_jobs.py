import json
from dataclasses import replace

import pytest

from tests.builders import (
    TRADES_IN_ARRIVAL_ORDER,
    HISTORY_PAGES,
    MORNING_CANDLES,
    time_at,
    frame,
    add_input_file,
    page,
    record,
    collect_sorted_rows,
    table,
    trade,
)
from tests.faults import stopped_at, is_writing_to
from wickline import cli
from wickline.jobs import cycle
from wickline.jobs.refresh import consume_and_refresh, run_refresh
from wickline.jobs.setup import REJECTED_LISTINGS, init_store
from wickline.jobs.trades import load_backlog, replay_trades
from wickline.sources.database import SETTINGS_PREFIX, Database
from wickline.sources.landed import stream_landed
from wickline.sources.store import TRADE_ID_SYMBOL_KEY, MarketStore
from wickline.sources.table import Table
from wickline.sources.topic import FolderTopic, KafkaTopic, open_topic

# One week after the sample morning data, so the retention cutoff falls 20 seconds into its first minute.
WEEK_LATER = time_at(0, 20, days=7)
REFRESHED_CANDLES = [
    (time_at(0), "AAA", 104, 104, 98, 102, 4, 3, 102, 6, 0, False),
    MORNING_CANDLES[2],
    (time_at(1), "CCC", 0, 0, 0, 0, 1, 1, 0, 0, 0, False),
    *MORNING_CANDLES[4:],
]


def test_init_store_preserves_existing_symbols_and_quarantines_invalid_listings(
    spark, store
):
    assert init_store(store) == {"listings_rejected": 0, "symbols_added": 10}
    listings = [("BTCUSDT", "Renamed"), ("N", "x" * 51), ("N", None), ("N", "Late")]
    listings += [(None, "a"), ("😀" * 21, "b")]
    rows = [
        {"listing_id": n, "symbol": s, "display_name": name}
        for n, (s, name) in enumerate(listings)
    ]
    assert (
        init_store(store, table(spark, "symbol_listings", rows))["symbols_added"] == 1
    )
    names = dict(collect_sorted_rows(store.symbols.read(), "symbol", "display_name"))
    assert (len(names), names["BTCUSDT"], names["N"]) == (11, "Bitcoin", None)
    assert collect_sorted_rows(
        store.table(REJECTED_LISTINGS).read(), "listing_id", "reason"
    ) == [
        (1, "name_too_long"),
        (4, "missing_symbol"),
        (5, "symbol_too_long"),
    ]


def test_scheduled_runs_defer_future_records_and_preserve_open_price(
    spark, store, tmp_path
):
    records = [
        record(0, trade(2, price=2.0, time=time_at(0, 30)), time_at(1)),
        record(1, trade(1, price=1.0, time=time_at(0, 10)), time_at(6)),
        record(2, trade(3, price=9.0, time=time_at(0, 50)), time_at(20)),
    ]
    topic_stream = stream_landed(
        spark, "trade_topic", add_input_file(tmp_path, "trade_topic", records)
    )
    added_counts = [
        consume_and_refresh(store, topic_stream, time_at(minute))["trades_added"]
        for minute in (1, 10, 10)
    ]
    assert added_counts == [1, 1, 0]
    assert collect_sorted_rows(
        store.candles.read(), "open_price", "low_price", "high_price"
    ) == [(2, 1, 2)]


def test_replay_rebuilds_store_keyed_by_trade_id_and_symbol(spark, tmp_path):
    trades_df = table(
        spark, "trades", [trade(1, "AAA"), trade(1, "BBB"), trade(2, "AAA")]
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    replay_trades(trades_df.filter("symbol = 'AAA'"), topic)
    replay_trades(trades_df, topic)
    assert topic.read(spark).count() == 3
    store = MarketStore(
        spark, str(tmp_path / "store"), trade_key=TRADE_ID_SYMBOL_KEY, writable=True
    )
    assert collect_sorted_rows(
        load_backlog(store, topic.read(spark))
    ) == collect_sorted_rows(trades_df)
    assert collect_sorted_rows(load_backlog(store, topic.read(spark))) == []
    assert collect_sorted_rows(store.trades.read()) == collect_sorted_rows(trades_df)


def test_cli_cycle_resumes_from_failed_step(spark, tmp_path, capsys):
    pages_dir = add_input_file(tmp_path, "kline_pages", HISTORY_PAGES)
    frames_dir = add_input_file(
        tmp_path,
        "trade_frames",
        [frame(n, row) for n, row in enumerate([*TRADES_IN_ARRIVAL_ORDER, "ping"])],
    )
    store_args = ["--store", str(tmp_path / "store")]
    command = [
        "cycle",
        *store_args,
        "--pages",
        pages_dir,
        "--frames",
        frames_dir,
        "--as-of",
        WEEK_LATER.isoformat(),
    ]
    with stopped_at(Table, "append", is_writing_to("trades")):
        cli.main(command)
    cli.main(command)
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "trades_added": 11,
        "records_rejected": 0,
        "trades_expired": 2,
        "candles_expired": 3,
        "candles_upserted": 6,
    }
    store = MarketStore(spark, store_args[1])
    assert collect_sorted_rows(store.candles.read()) == REFRESHED_CANDLES
    assert cycle.run_market_cycle(store, None, None, None, WEEK_LATER) == {}

    output_dir = str(tmp_path / "found")
    cli.main(
        [
            "scan",
            *store_args,
            "--symbols",
            "CCC",
            "--end",
            time_at(2).isoformat(),
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir), "trade_id") == [(21,)]


def test_records_keep_original_offsets_despite_broker_reordering_and_redelivery(
    spark, tmp_path
):
    """Parquet replaces the Kafka connector, so only the columns passed to and from it are checked."""
    producer_topic, consumer_topic = (
        KafkaTopic(
            "broker.invalid:1",
            "trades",
            {"path": str(tmp_path / name)},
            connector="parquet",
        )
        for name in ("sent", "delivered")
    )
    records_df = table(
        spark, "trade_topic", [record(7, trade(1)), record(-4, trade(2))]
    )
    for _ in range(2):
        producer_topic.publish(records_df)
    messages_df = spark.read.parquet(producer_topic.options["path"])
    assert messages_df.columns == ["key", "value", "headers"]
    broker_metadata = [
        "3 AS partition",
        "9L AS offset",
        f"TIMESTAMP '{time_at(0)}' AS timestamp",
    ]
    messages_df.selectExpr("*", *broker_metadata).write.parquet(
        consumer_topic.options["path"]
    )
    assert collect_sorted_rows(
        consumer_topic.read(spark).distinct()
    ) == collect_sorted_rows(records_df)
    assert {
        row[:3]
        for row in collect_sorted_rows(
            replace(consumer_topic, broker_positions=True).read(spark)
        )
    } == {(3, 9, time_at(0))}


def test_connection_settings_and_credentials_are_read_from_spark_conf(spark):
    session = spark.newSession()
    assert Database.from_settings(session) is None
    # The addresses and password are dummy test values.
    session.conf.set(f"{SETTINGS_PREFIX}url", "jdbc:postgresql://db.invalid/market")
    session.conf.set(f"{SETTINGS_PREFIX}password", "made-up")
    session.conf.set("spark.wickline.topic.minPartitions", "64")
    database = Database.from_settings(session)
    assert database.options["password"] == "made-up" and "made-up" not in repr(database)
    expected_topic = KafkaTopic(
        "a.invalid:1,b.invalid:2", "trades", {"minPartitions": "64"}
    )
    assert (
        open_topic(session, "kafka://a.invalid:1,b.invalid:2/trades") == expected_topic
    )
    assert open_topic(session, "/some/folder") == FolderTopic("/some/folder")
    with pytest.raises(ValueError):
        open_topic(session, "kafka://a.invalid:1")
