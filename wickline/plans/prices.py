"""Price series queries: technical indicators, risk metrics and cross-symbol correlations."""

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import backtest, comovement, indicators, swings
from wickline.plans.snapshot import Snapshot


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-candle moving average plus and minus two standard deviations."""
    return indicators.moving_average_bands(Snapshot(spark, data_dir)["candles_1m"])


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD over each symbol's full history."""
    return indicators.ema_macd(Snapshot(spark, data_dir)["candles_1m"])


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-candle relative strength index (RSI), which indicates overbought and oversold minutes."""
    return indicators.relative_strength(Snapshot(spark, data_dir)["candles_1m"])


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility, worst return and tail return from minute returns."""
    return indicators.realized_volatility(Snapshot(spark, data_dir)["candles_1m"])


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery time."""
    return indicators.max_drawdown(Snapshot(spark, data_dir)["candles_1m"])


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's peaks and troughs, confirmed by a 1% reversal."""
    return swings.price_swings(Snapshot(spark, data_dir)["candles_1m"])


def backtest_trend_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine moving-average crossover rules per symbol, net of fees, against buy-and-hold."""
    return backtest.backtest_trend_rules(Snapshot(spark, data_dir)["candles_1m"])


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's return correlation and beta against each major pair."""
    snapshot = Snapshot(spark, data_dir)
    return comovement.return_correlations(
        snapshot["candles_1m"], snapshot.major_pairs()
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components linked by strong correlations with the major pairs."""
    snapshot = Snapshot(spark, data_dir)
    return comovement.comovement_groups(snapshot["candles_1m"], snapshot.major_pairs())
