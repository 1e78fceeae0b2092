"""Queries for sketch-based approximations and machine learning models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import similarity, sketches
from wickline.models import anomalies, price_impact, regimes, segments, volume
from wickline.plans.snapshot import Snapshot

# Default train/test split: train on data before this timestamp and predict from it onward.
TRAINING_END = datetime(2025, 1, 1, tzinfo=UTC)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value quantiles per symbol for setting large-trade thresholds."""
    return sketches.trade_size_quantiles(Snapshot(spark, data_dir)["trades"])


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the replay rate from topic record and distinct trade counts per hour, day, month and year."""
    return sketches.distinct_trades(Snapshot(spark, data_dir)["trade_topic"])


def approx_common_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's most frequent trade quantities, an indicator of automated trading."""
    return sketches.common_trade_sizes(Snapshot(spark, data_dir)["trades"])


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbors by hourly returns."""
    return similarity.similar_symbols(Snapshot(spark, data_dir)["candles_1m"])


def fit_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of one-minute returns on taker flow imbalance for each symbol."""
    return price_impact.fit_price_impact(Snapshot(spark, data_dir)["trades"])


def segment_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all symbols into four segments by activity, turnover and price range."""
    return segments.segment_symbols(Snapshot(spark, data_dir)["candles_1m"])


def score_candle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score minute candles for anomalies against their symbol's typical volume, trades and price moves."""
    return anomalies.score_candle_anomalies(Snapshot(spark, data_dir)["candles_1m"])


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each symbol's minute candles to a fitted low- or high-volatility regime."""
    return regimes.volatility_regimes(Snapshot(spark, data_dir)["candles_1m"])


def forecast_minute_volume(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Forecast each symbol's next-minute volume and return predictions alongside actual values."""
    return volume.forecast_minute_volume(Snapshot(spark, data_dir)["candles_1m"], split)


def predict_volume_spikes(
    spark: SparkSession, data_dir: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Predict each symbol's next-minute volume spike probability and return it with the actual label."""
    return volume.predict_volume_spikes(Snapshot(spark, data_dir)["candles_1m"], split)
