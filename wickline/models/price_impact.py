"""Price impact of taker order flow imbalance within a minute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, log

from wickline.analytics.order_flow import imbalance, filter_known_side, taker_volumes
from wickline.functions.clock import time_bucket
from wickline.functions.measures import ohlcv
from wickline.functions.numbers import correlation, slope
from wickline.operators.selections import filter_priced_trades

_BASIS_POINTS = 10_000


def fit_price_impact(trades: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Fit a least-squares regression per symbol of minute log returns, in basis points, on imbalance.

    Each minute with at least two trades is an observation. The fit uses aggregated moments, so all symbols
    are fitted at once without collecting their observations.
    """
    return_bps = _BASIS_POINTS * log(col("close_price") / col("open_price"))
    observations = (
        filter_known_side(filter_priced_trades(trades))
        .groupBy("symbol", time_bucket("trade_time", "minute"))
        .agg(*ohlcv(), *taker_volumes())
        .filter(col("trade_count") >= 2)
        .select("symbol", imbalance().alias("x"), return_bps.alias("y"))
    )
    return (
        observations.groupBy("symbol")
        .agg(
            count("*").alias("minute_count"),
            slope("y", "x").alias("slope"),
            (avg("y") - slope("y", "x") * avg("x")).alias("intercept"),
            (correlation("y", "x") ** 2).alias("r_squared"),
        )
        .filter(col("minute_count") >= min_minutes)
    )
