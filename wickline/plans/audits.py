"""Data quality audits for the trade topic, stored trades and candles."""

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import feed_audits, store_audits
from wickline.plans.snapshot import Snapshot


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered topic records by hour, partition and ingestion outcome."""
    snapshot = Snapshot(spark, data_dir)
    return feed_audits.ingest_outcomes(snapshot["trade_topic"], snapshot["trades"])


def trade_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that are silently dropped because another symbol already uses their trade ID."""
    snapshot = Snapshot(spark, data_dir)
    return feed_audits.trade_id_collisions(snapshot["trade_topic"], snapshot["trades"])


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, redeliveries and share of records for each topic partition."""
    return feed_audits.topic_offset_audit(Snapshot(spark, data_dir)["trade_topic"])


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival latency and out-of-order metrics for each symbol's trades."""
    return feed_audits.feed_lateness(Snapshot(spark, data_dir)["trade_topic"])


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trades missing from the store using gaps in each symbol's ID sequence."""
    return store_audits.trade_id_gaps(Snapshot(spark, data_dir)["trades"])


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's minute candles and count the requests needed to backfill them."""
    return store_audits.candle_gaps(Snapshot(spark, data_dir)["candles_1m"])


def candle_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored candles that fail integrity checks, such as an open outside the low-high range."""
    return store_audits.candle_integrity_audit(Snapshot(spark, data_dir)["candles_1m"])


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price deviates more than 5% from the last completed candle's close."""
    snapshot = Snapshot(spark, data_dir)
    return store_audits.off_market_trades(snapshot["trades"], snapshot["candles_1m"])


def reconcile_live_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored trades against the exchange's klines by symbol and minute."""
    snapshot = Snapshot(spark, data_dir)
    return store_audits.reconcile_live_backfill(
        snapshot["trades"], snapshot.downloads()
    )
