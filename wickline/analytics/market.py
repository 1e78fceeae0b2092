"""Market-wide reports: the 24-hour ticker, daily top movers and a market index."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    first,
    lit,
    log1p,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from wickline.functions import measures
from wickline.functions.clock import DAY, as_utc, time_bucket
from wickline.operators.keyed import top_per_group
from wickline.operators.selections import filter_positive, filter_priced_trades
from wickline.operators.series import HOUR_SLICES, Series, Sum, with_nearby_minutes
from wickline.operators.summaries import with_share
from wickline.scratch import materialize


def ticker_24h(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize each symbol's prices, change, volume and share of turnover in the 24 hours up to ``as_of``."""
    end_time = as_utc(as_of)
    change_pct = measures.percent_change(col("close_price"), col("open_price"))
    ticker = (
        filter_priced_trades(trades)
        .filter((col("trade_time") > end_time - DAY) & (col("trade_time") <= end_time))
        .groupBy("symbol")
        .agg(*measures.ohlcv(), measures.turnover().alias("turnover"))
        .select(
            "symbol",
            "open_price",
            "high_price",
            "low_price",
            col("close_price").alias("last_price"),
            change_pct.alias("change_pct"),
            "trade_count",
            "total_volume",
            "turnover",
        )
    )
    return with_share(ticker, "turnover", "turnover_share")


def get_period_open_close(candles: DataFrame, unit: str) -> DataFrame:
    """Return the first open and last close per symbol and period, using candles where both are positive."""
    return (
        filter_positive(candles, "open_price", "close_price")
        .groupBy("symbol", time_bucket("candle_time", unit).alias("period_start"))
        .agg(
            min_by("open_price", "candle_time").alias("open_price"),
            max_by("close_price", "candle_time").alias("close_price"),
        )
    )


def top_movers_daily(candles: DataFrame, top_k: int = 5) -> DataFrame:
    """Rank each day's biggest gainers (``up``) and losers (``down``), from first open to last close."""
    change_pct = col("change_pct")
    daily_changes = (
        get_period_open_close(candles, "day")
        .withColumnRenamed("period_start", "day_start")
        .withColumn(
            "change_pct", measures.percent_change(col("close_price"), col("open_price"))
        )
        .filter(change_pct != 0)
        .withColumn("direction", when(change_pct > 0, "up").otherwise("down"))
    )
    group_keys = ["day_start", "direction"]
    top_movers = top_per_group(
        daily_changes,
        group_keys,
        [F.abs(change_pct).desc(), "symbol"],
        top_k,
        "mover_rank",
    )
    return top_movers.select(
        *group_keys, "mover_rank", "symbol", "open_price", "close_price", "change_pct"
    )


def market_index(candles: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute an hourly chain-linked index, weighting each symbol's return by its previous hour's turnover."""
    close = col("close_price")
    hourly_bars = (
        filter_positive(candles, "close_price", "total_volume")
        .groupBy("symbol", time_bucket("candle_time", "hour").alias("hour_start"))
        .agg(
            max_by(close, "candle_time").alias("close_price"),
            F.sum(close * col("total_volume")).alias("turnover"),
        )
    )
    previous_hour_spec = {"before": (first(struct(close, "turnover")), -60, -60)}
    constituents = with_nearby_minutes(
        hourly_bars, previous_hour_spec, "hour_start", HOUR_SLICES
    ).dropna(subset="before")
    previous_close = col("before.close_price")
    weight = col("before.turnover")
    index_returns = constituents.groupBy("hour_start").agg(
        count("*").alias("member_count"),
        count_if(close > previous_close).alias("rising_count"),
        count_if(close < previous_close).alias("falling_count"),
        try_divide(F.sum((close / previous_close - 1) * weight), F.sum(weight)).alias(
            "index_return"
        ),
    )
    log_return = coalesce(log1p("index_return"), lit(float("-inf")))
    cumulative_returns = Series.by_time("hour_start", slices=HOUR_SLICES, keys=[]).scan(
        materialize(index_returns), growth_before=Sum(log_return)
    )
    index_level = base_level * exp(col("growth_before") + log_return)
    return cumulative_returns.select(
        *index_returns.columns, index_level.alias("index_level")
    )
