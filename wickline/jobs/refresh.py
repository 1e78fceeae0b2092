"""Scheduled refresh job that updates the dashboard data and enforces retention."""

from datetime import datetime

from pyspark.sql import DataFrame

from wickline.functions.clock import RETENTION_DAYS, lookback_cutoff
from wickline.jobs.metrics import record_counts, run_id_for
from wickline.operators.candles import candles_from_trades
from wickline.sources.store import MarketStore
from wickline.streaming.ingest import consume_trades
from wickline.streaming.runner import RunLimits


def run_refresh(
    store: MarketStore,
    as_of: datetime,
    days: int = RETENTION_DAYS,
    run_id: str | None = None,
) -> dict[str, int]:
    """Expire old trades and candles, rebuild candles from the remaining trades and republish the hourly view.

    Expiry runs first with the same cutoff for both tables, so the candle for the cutoff minute is
    deleted and then rebuilt from its remaining trades. Only partitions with new or changed candles are
    written. A consumer may append trades concurrently.
    """
    cutoff = lookback_cutoff(as_of, days)
    counts = {
        "trades_expired": store.trades.delete_before(cutoff),
        "candles_expired": store.candles.delete_before(cutoff),
    }
    counts["candles_upserted"] = store.upsert_candles(
        candles_from_trades(store.trades.read(start=cutoff))
    )
    store.publish_hourly_view()
    return record_counts(store, "refresh", counts, run_id or run_id_for(as_of))


def consume_and_refresh(
    store: MarketStore, records: DataFrame, as_of: datetime, days: int = RETENTION_DAYS
) -> dict[str, int]:
    """Run one incremental cycle: store the trades that reached the topic by ``as_of``, then refresh.

    ``records`` is a streaming DataFrame over the topic. The store checkpoints the read position between runs.
    """
    consume_counts = consume_trades(records, store, RunLimits(until=as_of))
    record_counts(store, "consume", consume_counts, run_id_for(as_of))
    return consume_counts | run_refresh(store, as_of, days)
