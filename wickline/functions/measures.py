"""Candle measures: aggregates over trades and expressions derived from bars."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    try_divide,
    unix_micros,
    when,
)

from wickline.functions.numbers import round_decimal

# A minute is a spike when its volume exceeds this multiple of the symbol's mean volume.
SPIKE_FACTOR = 2.0
# Decimal places for VWAP computed from trades and for percent changes.
VWAP_SCALE = 2
CHANGE_SCALE = 4

Rounding = Callable[[Column, int], Column]


def trade_sort_key() -> Column:
    """Encode (trade_time, trade_id) as a single decimal sort key, valid for any 64-bit id.

    ``min_by`` on a struct makes Spark sort the whole input; on a decimal it uses a hash
    aggregate, which is about twice as fast.
    """
    id_range = lit(str(2**64)).cast("decimal(20,0)")
    return unix_micros("trade_time").cast("decimal(19,0)") * id_range + col("trade_id")


def turnover() -> Column:
    """Return a group's traded value: the sum of price times quantity."""
    return F.sum(col("price") * col("quantity"))


def vwap(scale: int | None = None) -> Column:
    """Return a group's volume-weighted average price, optionally rounded; null if its volume is zero."""
    average_price = try_divide(turnover(), F.sum("quantity"))
    return average_price if scale is None else round_decimal(average_price, scale)


def ohlcv(order: Column | None = None) -> list[Column]:
    """Return the OHLCV and trade count aggregates, aliased to the candle column names.

    Open and close are the prices of the first and last trade by ``order``, even if null. The
    default order is trade time, with the trade id as tiebreaker.
    """
    order = trade_sort_key() if order is None else order
    return [
        min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", order).alias("close_price"),
        F.sum("quantity").alias("total_volume"),
        count("*").alias("trade_count"),
    ]


def price_range() -> Column:
    """Return a bar's high minus its low."""
    return col("high_price") - col("low_price")


def ohlc4() -> Column:
    """Return the mean of a bar's OHLC prices, used to approximate VWAP when trades are unavailable."""
    return (
        col("open_price") + col("close_price") + col("high_price") + col("low_price")
    ) / 4


def percent_change(value: Column, base: Column) -> Column:
    """Return the unrounded percent change from ``base``; null unless ``base`` is positive."""
    return when(base > 0, (value - base) / base * 100)


def price_change_pct(
    close: Column, previous_close: Column, rounding: Rounding = round_decimal
) -> Column:
    """Return the rounded percent change from the previous close; 0 unless that close is positive."""
    change_pct = rounding(percent_change(close, previous_close), CHANGE_SCALE)
    return when(previous_close > 0, change_pct).otherwise(0.0)


def is_high_volume(
    volume: Column, mean_volume: Column, factor: float = SPIKE_FACTOR
) -> Column:
    """Return whether ``volume`` is strictly greater than ``factor`` times ``mean_volume``; never null."""
    return coalesce(volume > mean_volume * factor, lit(False))
