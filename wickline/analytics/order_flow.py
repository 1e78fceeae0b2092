"""Order flow and volume analytics over individual trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, desc, floor, lit, log, when

from wickline.functions import measures
from wickline.functions.clock import MINUTE, time_bucket
from wickline.operators.keyed import top_per_group
from wickline.operators.selections import (
    filter_with_symbol_and_time,
    filter_positive,
    filter_priced_trades,
)
from wickline.operators.series import HOUR_SLICES, TRADE_SLICES, Series, Sum

# Price levels per unit of log price, which makes each about 0.1 percent wide.
_LEVELS_PER_LOG = 1000
# Relative tolerance for ties with the maximum volume, so summation order doesn't affect the result.
_PEAK_TOLERANCE = 1e-9


def filter_known_side(trades: DataFrame) -> DataFrame:
    """Keep trades whose taker side (buy or sell) is known."""
    return trades.filter(col("is_buyer_maker").isNotNull())


def taker_volumes() -> list[Column]:
    """Return the ``buy_volume`` and ``sell_volume`` aggregates. If the buyer is the maker, the taker sold."""
    is_taker_sell = col("is_buyer_maker")
    return [
        F.sum(when(is_taker_sell, 0.0).otherwise(col("quantity"))).alias("buy_volume"),
        F.sum(when(is_taker_sell, col("quantity")).otherwise(0.0)).alias("sell_volume"),
    ]


def imbalance() -> Column:
    """Return net taker buy volume as a fraction of total volume, from -1 to 1."""
    return (col("buy_volume") - col("sell_volume")) / (
        col("buy_volume") + col("sell_volume")
    )


def taker_flow(trades: DataFrame) -> DataFrame:
    """Compute each symbol's hourly taker buy and sell volumes, imbalance and cumulative volume delta."""
    hourly_volumes = (
        filter_known_side(
            filter_positive(filter_with_symbol_and_time(trades), "quantity")
        )
        .groupBy("symbol", time_bucket("trade_time", "hour").alias("hour_start"))
        .agg(*taker_volumes())
    )
    delta = col("buy_volume") - col("sell_volume")
    prefix_sums = Series.by_time("hour_start", slices=HOUR_SLICES).scan(
        hourly_volumes, delta_before=Sum(delta)
    )
    return prefix_sums.select(
        *hourly_volumes.columns,
        imbalance().alias("imbalance"),
        (col("delta_before") + delta).alias("cumulative_delta"),
    )


def running_vwap(trades: DataFrame) -> DataFrame:
    """Compute running volume and VWAP per symbol and day, up to and including each trade."""
    quantity = col("quantity")
    notional = col("price") * col("quantity")
    daily_series = Series.by_time(
        "trade_time", "trade_id", slices=[MINUTE], keys=["symbol", "day"]
    )
    prefix_sums = daily_series.scan(
        filter_priced_trades(trades).withColumn(
            "day", time_bucket("trade_time", "day")
        ),
        volume_before=Sum(quantity),
        value_before=Sum(notional),
    )
    running_volume = col("volume_before") + quantity
    return prefix_sums.select(
        "trade_id",
        "symbol",
        "trade_time",
        "price",
        running_volume.alias("running_volume"),
        ((col("value_before") + notional) / running_volume).alias("running_vwap"),
    )


def largest_taker_orders(trades: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each symbol's top taker orders by turnover. Fills with the same timestamp and side form one order."""
    side = when(col("is_buyer_maker"), "sell").otherwise("buy").alias("side")
    orders = (
        filter_known_side(filter_priced_trades(trades))
        .groupBy("symbol", "trade_time", side)
        .agg(
            F.min("trade_id").alias("first_trade_id"),
            count("*").alias("fill_count"),
            F.sum("quantity").alias("total_volume"),
            measures.turnover().alias("turnover"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
    )
    top_orders = top_per_group(
        orders, ["symbol"], [desc("turnover"), "first_trade_id"], top_k, "order_rank"
    )
    return top_orders.select("symbol", "order_rank", *orders.columns[1:])


def volume_profile(trades: DataFrame) -> DataFrame:
    """Aggregate volume by symbol, day and logarithmic price level, and flag the day's highest-volume level."""
    level_volumes = (
        filter_priced_trades(trades)
        .groupBy(
            "symbol",
            time_bucket("trade_time", "day").alias("day_start"),
            floor(log("price") * _LEVELS_PER_LOG).alias("price_level"),
        )
        .agg(count("*").alias("trade_count"), F.sum("quantity").alias("total_volume"))
    )
    day_window = Window.partitionBy("symbol", "day_start")
    volume = col("total_volume")
    level = col("price_level")
    is_max_volume = volume >= col("greatest") * (1 - _PEAK_TOLERANCE)
    return (
        level_volumes.withColumns(
            {
                "volume_share": volume / F.sum(volume).over(day_window),
                "greatest": F.max(volume).over(day_window),
            }
        )
        .withColumn(
            "is_peak", level == F.min(when(is_max_volume, level)).over(day_window)
        )
        .drop("greatest")
    )


def tick_bars(trades: DataFrame, trades_per_bar: int = 100) -> DataFrame:
    """Build OHLCV bars with a fixed number of trades. Only a symbol's last bar may be partial."""
    numbered_trades = Series.by_time(
        "trade_time", "trade_id", slices=TRADE_SLICES
    ).numbered(filter_priced_trades(trades))
    bar_no = call_function("div", col("row_no"), lit(trades_per_bar)).alias("bar_no")
    return numbered_trades.groupBy("symbol", bar_no).agg(
        F.min("trade_time").alias("start_time"),
        F.max("trade_time").alias("end_time"),
        *measures.ohlcv(order=col("row_no")),
        measures.vwap().alias("vwap"),
    )
