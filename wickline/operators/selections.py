"""Common input filters for trades and candles. All are pushed down to the scan."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.functions.clock import as_utc


def filter_with_symbol_and_time(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null symbol and trade time."""
    return trades.filter(col("symbol").isNotNull() & col("trade_time").isNotNull())


def filter_positive(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows where all of ``columns`` are greater than zero."""
    for name in columns:
        df = df.filter(col(name) > 0)
    return df


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null symbol and trade time, and a positive price and quantity."""
    return filter_positive(filter_with_symbol_and_time(trades), "price", "quantity")


def closes(candles: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the series of positive closing prices, along with any ``extra_cols``."""
    return filter_positive(candles, "close_price").select(
        "symbol", "candle_time", "close_price", *extra_cols
    )


def retained(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    """Return rows whose ``time_col`` is null or at or after the retention cutoff."""
    return df.filter(col(time_col).isNull() | (col(time_col) >= as_utc(cutoff)))
