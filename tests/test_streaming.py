"""Tests for streaming jobs across micro-batches, including restarts and failures between writes."""

import random
import time
from datetime import timedelta

import pytest

from tests.builders import (
    TRADES_IN_ARRIVAL_ORDER,
    MORNING_CANDLES,
    MORNING_TRADES,
    time_at,
    candle,
    frame,
    frame_text,
    add_input_file,
    record,
    collect_sorted_rows,
    table,
    trade,
)
from tests.comparison import assert_same_table, run_sql, get_reference_sql
from tests.faults import stopped_at, is_writing_to
from wickline.functions.clock import DAY, MINUTE
from wickline.operators.candles import candles_from_trades
from wickline.operators.messages import filter_accepted, decode_records
from wickline.sources.landed import stream_frame_lines, stream_landed
from wickline.sources.table import Table
from wickline.sources.topic import FolderTopic
from wickline.streaming import (
    aggregates,
    alerts,
    candles,
    closed_bars,
    dedup,
    delivery,
    ingest,
    sessions,
)
from wickline.streaming.runner import RunLimits, run_stream

FRAMES = [
    frame(n, row)
    for n, row in enumerate(
        [*TRADES_IN_ARRIVAL_ORDER[:2], "ping", *TRADES_IN_ARRIVAL_ORDER[2:]]
    )
]
# Minutes from the test data's start time to the first midnight.
MIDNIGHT = 14 * 60


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that adds a file to the named input and returns that input's streaming DataFrame."""
    return lambda input_name, rows: stream_landed(
        spark, input_name, add_input_file(tmp_path, input_name, rows)
    )


def assert_matches_reference_sql(df, query_name, data_dir):
    assert_same_table(
        df.toArrow(),
        run_sql(get_reference_sql(query_name), data_dir).select(df.columns),
    )


def test_ingest_keeps_first_occurrence_across_failure_and_restart(spark, store, arrive):
    ingest.ingest_frames(arrive("trade_frames", FRAMES[:2]), store)
    frame_stream = arrive("trade_frames", reversed(FRAMES[2:]))
    with stopped_at(Table, "append", is_writing_to("trades")):
        ingest.ingest_frames(frame_stream, store)
    assert ingest.ingest_frames(frame_stream, store)["trades_added"] == 9
    assert collect_sorted_rows(store.trades.read()) == collect_sorted_rows(
        table(spark, "trades", MORNING_TRADES)
    )
    rejected_df = store.table(ingest.REJECTED_FRAMES).read()
    assert collect_sorted_rows(rejected_df, "reason", "frame_text") == [
        ("not_json", "ping")
    ]


def test_deduplication_ignores_stored_and_incoming_trades_before_cutoff(
    spark, store, arrive
):
    store.trades.append(
        table(spark, "trades", [trade(1, time=time_at(-1)), trade(3, time=None)])
    )
    incoming_trades = [
        trade(1, price=5.0),
        trade(2, time=time_at(-1)),
        trade(2, price=5.0),
        trade(3, price=5.0),
    ]
    ingest.ingest_frames(
        arrive("trade_frames", list(map(frame, range(4), incoming_trades))),
        store,
        cutoff=lambda: time_at(0),
    )
    assert collect_sorted_rows(
        store.trades.read(start=time_at(0)), "trade_id", "price"
    ) == [(1, 5), (2, 5)]


def test_producer_publishes_valid_frames_exactly_once(spark, store, arrive, tmp_path):
    frame_stream = arrive("trade_frames", FRAMES)
    topic = FolderTopic(str(tmp_path / "topic"))
    counts = ingest.publish_trades(
        frame_stream, topic, store, RunLimits(max_messages=3)
    )
    assert counts == {"frames_published": 3, "frames_rejected": 1}
    original_publish = FolderTopic.publish

    def publish_then_fail(*args):
        original_publish(*args)
        return True

    with stopped_at(FolderTopic, "publish", publish_then_fail):
        ingest.publish_trades(frame_stream, topic, store)
    assert ingest.publish_trades(frame_stream, topic, store)["frames_published"] == 10
    keys = collect_sorted_rows(topic.read(spark), "topic_offset", "record_key")
    assert [key.decode() for _, key in keys] == [
        row["symbol"] for row in TRADES_IN_ARRIVAL_ORDER
    ]


def test_producer_preserves_line_order_and_filters_by_watchlist(spark, store, tmp_path):
    feed_path = tmp_path / "feed.jsonl"
    feed_path.write_text(
        "".join(
            f"{line}\r\n"
            for line in ["ping", *map(frame_text, TRADES_IN_ARRIVAL_ORDER)]
        )
    )
    frame_stream = stream_frame_lines(spark, str(feed_path))
    topic = FolderTopic(str(tmp_path / "topic"))
    watchlist_df = table(spark, "watchlist", [{"symbol": "aaa", "feed": "live"}])
    counts = ingest.publish_trades(frame_stream, topic, store, symbols=watchlist_df)
    assert counts == {"frames_published": 9, "frames_rejected": 1}
    ingest.consume_trades(topic.stream(spark), store)
    assert collect_sorted_rows(store.trades.read()) == collect_sorted_rows(
        table(spark, "trades", TRADES_IN_ARRIVAL_ORDER[:8])
    )


def test_bounded_runs_resume_within_and_across_batches(store, arrive):
    # Many synthetic malformed records come first, so the earliest rows contain no valid trades.
    malformed_records = [record(offset, b"junk") for offset in range(-12, 0)]
    records = [record(offset, trade(offset // 2)) for offset in range(7)]
    limits = RunLimits(max_messages=3, max_seconds=300)
    ingest.consume_bounded(
        arrive("trade_topic", malformed_records + records[:4] + records[1:3]),
        store,
        limits,
    )
    topic_stream = arrive("trade_topic", records[4:])
    assert [
        ingest.consume_bounded(topic_stream, store, limits)["records_taken"]
        for _ in range(2)
    ] == [3, 1]
    consumed_rows = collect_sorted_rows(
        store.table(ingest.CONSUMED_RECORDS).read(),
        "run_no",
        "message_no",
        "topic_offset",
    )
    assert consumed_rows == [
        (offset // 3 + 1, offset % 3 + 1, offset) for offset in range(7)
    ]
    assert (
        store.trades.read().count(),
        store.table(ingest.REJECTED_RECORDS).read().count(),
    ) == (4, 12)


def test_run_on_idle_topic_stops_at_time_limit(spark, store, tmp_path):
    start_time = time.monotonic()
    idle_stream = FolderTopic(str(tmp_path / "topic")).stream(spark)
    assert (
        ingest.consume_trades(
            idle_stream, store, RunLimits(follow=True, max_seconds=1)
        )["trades_added"]
        == 0
    )
    assert 1 <= time.monotonic() - start_time < 30 and not spark.streams.active


def test_run_completes_in_flight_batch_before_stopping_at_time_limit(
    spark, store, tmp_path, monkeypatch
):
    input_dir = [add_input_file(tmp_path, "trades", [trade(n)]) for n in range(2)][0]
    stream = stream_landed(spark, "trades", input_dir, files_per_batch=1)
    processed_batch_ids = []
    monkeypatch.setattr(
        "wickline.streaming.runner.monotonic", lambda: 301 * len(processed_batch_ids)
    )

    def process_slow_batch(batch_df, batch_id):
        processed_batch_ids.append(batch_id)
        time.sleep(1.5)
        return {"batches": 1}

    checkpoint = store.checkpoint("slow")
    assert run_stream(
        stream, process_slow_batch, checkpoint, RunLimits(max_seconds=300)
    ) == {"batches": 1}
    run_stream(stream, process_slow_batch, checkpoint)
    assert processed_batch_ids == [0, 1]


def test_late_trade_updates_candle_except_open_price_after_failure(store, arrive):
    incoming_trades = [
        *TRADES_IN_ARRIVAL_ORDER[1:],
        trade(1, time=time_at(days=-9)),
        TRADES_IN_ARRIVAL_ORDER[0],
    ]
    records = [record(n, row) for n, row in enumerate(incoming_trades)]
    candles.maintain_candles(
        arrive("trade_topic", records[:5]), store, as_of=time_at(200)
    )
    topic_stream = arrive("trade_topic", records[5:])
    with stopped_at(Table, "upsert", is_writing_to("trade_bars")):
        candles.maintain_candles(topic_stream, store, as_of=time_at(200))
    candles.maintain_candles(topic_stream, store, as_of=time_at(200))
    expected_first_candle = (time_at(0), "AAA", 104, *MORNING_CANDLES[0][3:])
    assert collect_sorted_rows(store.candles.read()) == [
        expected_first_candle,
        *MORNING_CANDLES[1:],
    ]


def test_late_trade_recomputes_only_hours_with_affected_price_change_or_flags(
    store, arrive
):
    hourly_trades = [
        trade(n, price=1.0 + n, quantity=2.1 if n == 9 else 1.0, time=time_at(60 * n))
        for n in range(40)
    ]
    candles.maintain_candles(
        arrive("trade_topic", list(map(record, range(40), hourly_trades))),
        store,
        as_of=time_at(days=2),
    )
    assert store.candles.read().filter("is_high_volume").count() == 1
    late_stream = arrive(
        "trade_topic",
        [record(50, trade(50, price=7.0, quantity=9.0, time=time_at(60 * 20 + 1)))],
    )
    assert (
        candles.maintain_candles(late_stream, store, as_of=time_at(days=2))[
            "candles_upserted"
        ]
        == 4
    )
    assert collect_sorted_rows(store.candles.read()) == collect_sorted_rows(
        candles_from_trades(store.trades.read())
    )


def test_hourly_rollup_has_no_stale_rows_after_failure(spark, store, arrive, tmp_path):
    existing_candles = [candle(time_at(minute)) for minute in (0, 1, 70, 2000)]
    add_input_file(tmp_path, "candles_1m", existing_candles)
    store.candles.append(table(spark, "candles_1m", existing_candles))
    update_stream = arrive(
        "candle_updates", [candle(time_at(m), close=2.0, update_id=m) for m in (1, 130)]
    )
    with stopped_at(Table, "read_periods"):
        candles.maintain_hourly_rollup(update_stream, store)
    update_stream = arrive(
        "candle_updates", [candle(time_at(130), close=3.0, update_id=200)]
    )
    candles.maintain_hourly_rollup(update_stream, store)
    assert_matches_reference_sql(
        store.table(candles.HOURLY_ROLLUP).read(), "stream_hourly_rollup", tmp_path
    )


def test_deduplication_accepts_id_again_after_previous_trade_expires(
    store, arrive, tmp_path
):
    rng = random.Random(5)
    records = []
    for n in range(80):
        trade_row = trade(
            rng.randrange(6), time=time_at(days=n // 4 - rng.choice([0, 0, 2, 9]))
        )
        records.append(record(n, trade_row, time_at(days=n // 4)))
    dedup.suppress_replays(arrive("trade_topic", records[:42] + records[:3]), store)
    dedup.suppress_replays(arrive("trade_topic", records[36:]), store)
    deduplicated_df = store.table(dedup.DEDUPLICATED_TRADES).read()
    assert_matches_reference_sql(
        deduplicated_df.drop("appended_at"), "stream_dedup", tmp_path
    )


def test_deduplication_handles_repeated_id_expiry_across_chunks(spark, tmp_path):
    rng = random.Random(16)
    ages = [7 * DAY + rng.choice([-3, -1, 0, 0, 1]) * MINUTE for _ in range(120)]
    records = [
        record(n, trade(1, time=time_at(n // 2) - age), time_at(n // 2))
        for n, age in enumerate(ages)
    ]
    add_input_file(tmp_path, "trade_topic", records)
    trades_df = filter_accepted(decode_records(table(spark, "trade_topic", records)))
    deduplicated_df = dedup.deduplicate_records(trades_df, 7 * DAY, stretch=40)
    assert_matches_reference_sql(
        deduplicated_df.drop("appended_at"), "stream_dedup", tmp_path
    )


def test_closed_bars_exclude_open_minutes_and_are_idempotent_on_replay(
    store, arrive, tmp_path
):
    rng = random.Random(6)
    records = []
    for n in range(120):
        trade_row = trade(
            rng.randrange(40),
            price=n,
            time=time_at(n // 3 - rng.choice([0, 5, 11, 12])),
        )
        records.append(record(n, trade_row, time_at(n // 3)))
    closed_bars.emit_closed_bars(arrive("trade_topic", records[:50]), store)
    initial_bars = collect_sorted_rows(store.table(closed_bars.CLOSED_BARS).read())
    topic_stream = arrive(
        "trade_topic", [*records[45:], record(999, None, time_at(44))]
    )
    with stopped_at(Table, "replace", is_writing_to("first_open_minute")):
        closed_bars.emit_closed_bars(topic_stream, store)
    closed_bars.emit_closed_bars(topic_stream, store)
    bars_df = store.table(closed_bars.CLOSED_BARS).read()
    assert initial_bars and set(initial_bars) < set(collect_sorted_rows(bars_df))
    assert_matches_reference_sql(bars_df, "stream_closed_bars", tmp_path)
    late_rows = collect_sorted_rows(
        store.table(closed_bars.LATE_RECORDS).read(),
        "topic_offset",
        "appended_at",
        "trade_time",
    )
    assert len(late_rows) == len(set(late_rows)) and {
        appended_at - trade_time for _, appended_at, trade_time in late_rows
    } == {12 * MINUTE}


def test_delivery_check_matches_frames_to_records_when_either_stream_lags(
    store, arrive, tmp_path
):
    rng = random.Random(7)
    frames, records = (
        [
            build_message(n, trade(rng.randrange(4), rng.choice("AB")), time_at(n))
            for n in range(90)
        ]
        for build_message in (frame, record)
    )
    delivery.check_delivery(
        arrive("trade_frames", frames[:40]), arrive("trade_topic", records[:15]), store
    )
    streams = arrive("trade_frames", frames[40:45]), arrive(
        "trade_topic", records[12:70]
    )
    with stopped_at(Table, "insert_absent", is_writing_to("seen_records")):
        delivery.check_delivery(*streams, store)
    delivery.check_delivery(
        arrive("trade_frames", frames[45:]),
        arrive("trade_topic", records[70:85]),
        store,
    )
    assert_matches_reference_sql(
        delivery.build_delivery_report(store), "stream_delivery_check", tmp_path
    )


@pytest.mark.parametrize(
    ("job", "spec", "query"),
    [
        (aggregates.maintain_minute_bars, aggregates.MINUTE_BARS, "stream_minute_bars"),
        (
            aggregates.maintain_sliding_vwap,
            aggregates.SLIDING_VWAP,
            "stream_sliding_vwap",
        ),
        (
            aggregates.maintain_quote_board,
            aggregates.QUOTE_BOARD,
            "stream_latest_price",
        ),
        (alerts.maintain_spike_alerts, alerts.SPIKE_ALERTS, "stream_spike_alerts"),
        (sessions.maintain_sessions, sessions.SESSIONS, "stream_feed_sessions"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_job_matches_reference_sql_with_out_of_order_trades_after_failure(
    store, arrive, tmp_path, job, spec, query
):
    rng = random.Random(8)
    trades = [
        trade(
            n,
            rng.choice("AAB"),
            rng.uniform(1, 9),
            rng.choice([None, 1, 2, 16]),
            time_at(minute),
        )
        for n, minute in enumerate(
            rng.choices(range(MIDNIGHT - 100, MIDNIGHT + 100), k=240)
        )
    ]
    add_input_file(tmp_path, "symbols", [])
    job(
        arrive("trades", [*trades[:120], trade(500, "C"), trade(501, time=None)]), store
    )
    stream = arrive("trades", trades[120:])
    with stopped_at(Table, "_publish", is_writing_to(spec.name)):
        job(stream, store)
    job(stream, store)
    assert_matches_reference_sql(
        store.table(spec).read().drop(*aggregates.STATE_COLUMNS), query, tmp_path
    )
    assert any(tmp_path.glob("store/_checkpoints/*/state")) == (
        job is aggregates.maintain_quote_board
    )


def test_batch_replayed_after_write_is_not_double_counted(store, arrive):
    original_upsert = Table.upsert
    for batch in (
        [trade(2, price=2.0)],
        [
            trade(1, price=5.0),
            trade(3, price=8.0),
            trade(4, price=1.0, time=time_at(1)),
        ],
    ):
        stream = arrive("trades", batch)
        with stopped_at(Table, "upsert", lambda *args: original_upsert(*args) > 0):
            aggregates.maintain_minute_bars(stream, store)
        aggregates.maintain_minute_bars(stream, store)
    bars_df = store.table(aggregates.MINUTE_BARS).read()
    assert collect_sorted_rows(
        bars_df, "trade_count", "open_price", "close_price", "vwap"
    ) == [(1, 1, 1, 1), (3, 5, 8, 5)]


def test_lost_checkpoint_raises_instead_of_double_counting(store, arrive, monkeypatch):
    stream = arrive("trades", [trade(1)])
    aggregates.maintain_minute_bars(stream, store)
    monkeypatch.setattr(
        store, "checkpoint", lambda job: store.root / f"_elsewhere/{job}"
    )
    with pytest.raises(ValueError, match="counted twice"):
        aggregates.maintain_minute_bars(stream, store)


@pytest.mark.parametrize("job", [dedup.suppress_replays, sessions.maintain_sessions])
def test_batch_prunes_unaffected_day_partitions(store, arrive, tmp_path, job):
    for day in (0, 20):
        trade_row = trade(1, time=time_at(days=day))
        topic_stream = arrive(
            "trade_topic", [record(day, trade_row, time_at(days=day))]
        )
        trade_stream = arrive("trades", [trade_row])
        assert list(
            job(
                topic_stream if job is dedup.suppress_replays else trade_stream, store
            ).values()
        ) == [1]
        # Deliberately corrupt the files so the test fails if their partition is read.
        for file in tmp_path.glob("store/*/day=2024-01-08/**/*.parquet"):
            file.write_bytes(b"not parquet")


def test_late_trade_retracts_only_alert(store, arrive):
    baseline_trades = [trade(minute, time=time_at(minute)) for minute in range(5)]
    alerts.maintain_spike_alerts(
        arrive("trades", [*baseline_trades, trade(9, quantity=3.0, time=time_at(60))]),
        store,
    )
    assert collect_sorted_rows(store.table(alerts.SPIKE_ALERTS).read()) == [
        ("AAA", time_at(60), 3, 1, 5)
    ]
    alerts.maintain_spike_alerts(arrive("trades", [trade(10, quantity=2.5)]), store)
    assert collect_sorted_rows(store.table(alerts.SPIKE_ALERTS).read()) == []


def test_drops_trades_older_than_watermark(store, arrive):
    for batch in (
        [trade(1), trade(2, time=time_at(60))],
        [trade(3), trade(4, time=time_at(55))],
    ):
        aggregates.maintain_minute_bars(
            arrive("trades", batch), store, lateness=timedelta(minutes=10)
        )
    counts = collect_sorted_rows(
        store.table(aggregates.MINUTE_BARS).read(), "candle_time", "trade_count"
    )
    assert counts == [(time_at(0), 1), (time_at(55), 1), (time_at(60), 1)]
