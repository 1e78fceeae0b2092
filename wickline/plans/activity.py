"""Trading activity: the market overview, order flow and volume spikes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import baseline, market, order_flow, spikes
from wickline.operators.symbols import enrich_symbols
from wickline.plans.snapshot import AS_OF, Snapshot


def ticker_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each symbol's price, change, range, volume and share of turnover over the last 24 hours."""
    snapshot = Snapshot(spark, data_dir)
    ticker = market.ticker_24h(snapshot["trades"], as_of)
    return enrich_symbols(ticker, snapshot["symbols"], "display_name")


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and losers."""
    snapshot = Snapshot(spark, data_dir)
    movers = market.top_movers_daily(snapshot["candles_1m"])
    return enrich_symbols(movers, snapshot["symbols"], "display_name")


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly turnover-weighted market index, with counts of advancing and declining symbols."""
    return market.market_index(Snapshot(spark, data_dir)["candles_1m"])


def taker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly taker buy and sell flow, with the imbalance and its running total per symbol."""
    return order_flow.taker_flow(Snapshot(spark, data_dir)["trades"])


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the day's cumulative volume and VWAP, the standard price benchmark."""
    return order_flow.running_vwap(Snapshot(spark, data_dir)["trades"])


def largest_taker_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's ten largest taker orders, reconstructed from their fills."""
    return order_flow.largest_taker_orders(Snapshot(spark, data_dir)["trades"])


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily volume by price level, and its most traded level."""
    return order_flow.volume_profile(Snapshot(spark, data_dir)["trades"])


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars of 100 trades each, so that busy periods get more bars."""
    return order_flow.tick_bars(Snapshot(spark, data_dir)["trades"])


def intraday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's typical minute volume and spike rate by hour of day."""
    return spikes.intraday_seasonality(Snapshot(spark, data_dir)["candles_1m"])


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive high-volume minutes, with their duration, volume and price change."""
    return spikes.spike_episodes(Snapshot(spark, data_dir)["candles_1m"])


def trailing_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume spikes against a trailing 24-hour baseline, avoiding look-ahead bias."""
    return spikes.trailing_volume_spikes(Snapshot(spark, data_dir)["candles_1m"])


def market_wide_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes in which many symbols spiked at once, with the top symbol by turnover."""
    return spikes.market_wide_spikes(Snapshot(spark, data_dir)["candles_1m"])


def spike_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1, 5, 15 and 60-minute forward returns for flagged and unflagged minutes."""
    return spikes.spike_forward_returns(Snapshot(spark, data_dir)["candles_1m"])


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's mean volume after iteratively removing outliers until none remain."""
    return baseline.spike_free_baseline(Snapshot(spark, data_dir)["candles_1m"])
