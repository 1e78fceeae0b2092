"""Queries that build, update and roll up minute candles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.clock import lookback_cutoff
from wickline.jobs.candles import (
    HOURLY_ARCHIVE,
    apply_updates,
    archive_and_expire,
    reflag_store,
)
from wickline.operators import candles, rollups
from wickline.operators.summaries import with_symbol_summary
from wickline.operators.symbols import enrich_symbols
from wickline.plans.snapshot import AS_OF, Snapshot
from wickline.schemas import CANDLE_KEY


def candles_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all trades into minute candles with VWAP, range, change and a volume spike flag."""
    return candles.candles_from_trades(Snapshot(spark, data_dir)["trades"])


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all trades into minute bars, omitting measures that depend on other minutes."""
    return candles.minute_bars(Snapshot(spark, data_dir)["trades"])


def with_symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute bars with the previous close and mean volume used for price change and spike flags."""
    return candles.with_symbol_history(minute_bars(spark, data_dir))


def mean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean volume over its stored candles."""
    return candles.mean_volume(Snapshot(spark, data_dir)["candles_1m"])


def merge_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored candles with those built from all trades, as a dry run of the upsert."""
    stored_df = Snapshot(spark, data_dir)["candles_1m"]
    return candles.merge_candles(stored_df, candles_from_trades(spark, data_dir))


def upsert_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending updates into the candle table and return the updated table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store("candles_1m")
    apply_updates(store, snapshot["candle_updates"])
    return store.candles.read()


def reflag_high_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stored spike flags and return each candle's flag, baseline and change indicator."""
    store = Snapshot(spark, data_dir).working_store("candles_1m")
    changes_df = reflag_store(store).select(*CANDLE_KEY, "was_changed")
    stored_df = store.candles.read()
    with_baseline_df = with_symbol_summary(stored_df, candles.mean_volume(stored_df))
    reflagged_df = with_baseline_df.join(changes_df, list(CANDLE_KEY), "left").fillna(
        {"was_changed": False}
    )
    return reflagged_df.select(
        *CANDLE_KEY, "total_volume", "mean_volume", "is_high_volume", "was_changed"
    )


def expire_candles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Delete candles starting more than seven days before ``as_of`` and return the remaining rows."""
    store = Snapshot(spark, data_dir).working_store("candles_1m")
    store.candles.delete_before(lookback_cutoff(as_of))
    return store.candles.read()


def archive_expired_candles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive hourly rollups of expired candles, delete those candles and return the archive."""
    store = Snapshot(spark, data_dir).working_store("candles_1m")
    archive_and_expire(store, lookback_cutoff(as_of))
    return store.table(HOURLY_ARCHIVE).read()


def publish_hourly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's hourly view over the stored candles and return its rows."""
    store = Snapshot(spark, data_dir).working_store("candles_1m")
    store.publish_hourly_view()
    return store.hourly_view()


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored candles by symbol and hour using the dashboard's aggregations, with minute counts."""
    return rollups.hourly_candles(Snapshot(spark, data_dir)["candles_1m"])


def candles_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly candles by hour, day, month and year, adding each symbol's name and icon."""
    rollup_df = rollups.candles_by_grain(hourly_candles(spark, data_dir)).drop(
        "hour_count"
    )
    return enrich_symbols(rollup_df, Snapshot(spark, data_dir)["symbols"])


def resample_true_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to 5, 15, 60, 240 and 1440-minute OHLC bars using the first open and last close."""
    return rollups.resample_true_ohlc(Snapshot(spark, data_dir)["candles_1m"])


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous hourly series per symbol, forward-filling the close for missing hours."""
    return rollups.fill_hourly_gaps(Snapshot(spark, data_dir)["candles_1m"])
