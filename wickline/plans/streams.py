"""Streaming jobs that process all available input and return their output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.symbols import enrich_symbols
from wickline.plans.snapshot import AS_OF, Snapshot
from wickline.streaming import (
    aggregates,
    alerts,
    candles,
    closed_bars,
    dedup,
    delivery,
    sessions,
)


def stream_candles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Incrementally update analytical minute candles from the topic, including late trades."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    candles.maintain_candles(snapshot.stream("trade_topic"), store, as_of=as_of)
    return store.candles.read()


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly rollup table as minute candles change."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store("candles_1m")
    candles.maintain_hourly_rollup(snapshot.stream("candle_updates"), store)
    return store.table(candles.HOURLY_ROLLUP).read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topic records, dropping replays while the original trade is within the retention period."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    dedup.suppress_replays(snapshot.stream("trade_topic"), store)
    return store.table(dedup.DEDUPLICATED_TRADES).read().drop("appended_at")


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute bar once, ten minutes after its window ends, excluding trades that arrive later."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    closed_bars.emit_closed_bars(snapshot.stream("trade_topic"), store)
    return store.table(closed_bars.CLOSED_BARS).read()


def stream_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed frame's trade reached the topic within ten minutes, and when."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    delivery.check_delivery(
        snapshot.stream("trade_frames"), snapshot.stream("trade_topic"), store
    )
    return delivery.build_delivery_report(store)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into one-minute event-time bars, including all late trades."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    aggregates.maintain_minute_bars(snapshot.stream("trades"), store)
    return store.table(aggregates.MINUTE_BARS).read().drop(*aggregates.STATE_COLUMNS)


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's VWAP and volume over five-minute windows that slide every minute."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    aggregates.maintain_sliding_vwap(snapshot.stream("trades"), store)
    return store.table(aggregates.SLIDING_VWAP).read().drop(*aggregates.STATE_COLUMNS)


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's latest trade and enrich it with the display name."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    aggregates.maintain_quote_board(snapshot.stream("trades"), store)
    return enrich_symbols(
        store.table(aggregates.QUOTE_BOARD).read(), snapshot["symbols"], "display_name"
    )


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts when a symbol's minute volume exceeds twice its mean over the preceding hour."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    alerts.maintain_spike_alerts(snapshot.stream("trades"), store)
    return store.table(alerts.SPIKE_ALERTS).read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades, starting a new session after a gap of more than five minutes."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    sessions.maintain_sessions(snapshot.stream("trades"), store)
    return store.table(sessions.SESSIONS).read()
