"""Technical indicators and risk metrics over each symbol's positive close prices."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    log,
    max_by,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
    when,
)

from wickline.functions.clock import time_bucket
from wickline.operators.selections import closes
from wickline.operators.series import (
    Max,
    Previous,
    Series,
    Sum,
    with_decayed_sums,
    with_nearby_minutes,
    with_bounded_windows,
)
from wickline.operators.summaries import with_symbol_summary

_ROWS_PER_SLICE = 4096


def minute_returns(candles: DataFrame) -> DataFrame:
    """Compute ``log_return`` for each candle whose symbol has a candle exactly one minute earlier."""
    closes_with_previous = with_nearby_minutes(
        closes(candles), {"earlier": (first("close_price"), -1, -1)}
    )
    log_return = log(col("close_price") / col("earlier")).alias("log_return")
    return closes_with_previous.filter(col("earlier").isNotNull()).select(
        "symbol", "candle_time", log_return
    )


def moving_average_bands(
    candles: DataFrame, span: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands: the mean of the last ``span`` closes +/- ``num_stddevs`` standard deviations."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(1 - span, 0)
        return {
            "mean": avg("close_price").over(trailing_window),
            "deviation": stddev_pop("close_price").over(trailing_window),
        }

    numbered_closes = Series.of_candles().numbered(closes(candles))
    rolling_stats = with_bounded_windows(
        numbered_closes,
        col("row_no"),
        build_rolling_stats,
        width=_ROWS_PER_SLICE,
        behind=span - 1,
    )
    mean = when(col("row_no") >= span - 1, col("mean"))
    return rolling_stats.select(
        "symbol",
        "candle_time",
        "close_price",
        mean.alias("moving_average"),
        (mean + num_stddevs * col("deviation")).alias("upper_band"),
        (mean - num_stddevs * col("deviation")).alias("lower_band"),
    )


def ema_macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, MACD and its signal line over each symbol's full history.

    The signal line is an EMA of a difference of EMAs. By partial fractions, it is a fixed linear
    combination of EMAs of the close, so one pass gives all four columns.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError("the three spans must differ")
    close = col("close_price")
    decays = {span: 1 - 2 / (span + 1) for span in (fast, slow, signal)}
    closes_with_emas = with_decayed_sums(
        Series.of_candles().numbered(closes(candles)),
        **{
            f"ema_{span}": (
                when(col("row_no") == 0, close).otherwise(close * (1 - decay)),
                decay,
            )
            for span, decay in decays.items()
        },
    )
    ema = {span: col(f"ema_{span}") for span in decays}

    def compute_signal_term(span: int) -> Column:
        weight = (1 - decays[signal]) * decays[span] / (decays[span] - decays[signal])
        return weight * (ema[span] - ema[signal])

    return closes_with_emas.select(
        "symbol",
        "candle_time",
        ema[fast],
        ema[slow],
        (ema[fast] - ema[slow]).alias("macd"),
        (compute_signal_term(fast) - compute_signal_term(slow)).alias("macd_signal"),
    )


def relative_strength(candles: DataFrame, span: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (0 to 100); null until ``span`` price changes are available."""
    row_no, decay = col("row_no"), 1 - 1 / span
    numbered_closes = Series.of_candles().scan(
        closes(candles), row_no=Sum(lit(1)), previous=Previous(col("close_price"))
    )
    change = col("close_price") - col("previous")
    # Upweight the initial changes to cancel their decay, which seeds the average with a simple mean.
    weight = F.pow(lit(decay), least(row_no - span, lit(0))) / span
    smoothed_changes = with_decayed_sums(
        numbered_closes,
        gain=(greatest(change, lit(0.0)) * weight, decay),
        loss=(greatest(-change, lit(0.0)) * weight, decay),
    )
    gain_share = coalesce(try_divide("gain", col("gain") + col("loss")), lit(0.5))
    return smoothed_changes.select(
        "symbol", "candle_time", when(row_no >= span, 100 * gain_share).alias("rsi")
    )


def realized_volatility(candles: DataFrame, num_quantiles: int = 20) -> DataFrame:
    """Compute each symbol's daily volatility, worst minute return and ``1 / num_quantiles`` return quantile."""
    log_return = col("log_return")
    day_window = Window.partitionBy("symbol", "day_start")
    is_tail_quantile = row_number().over(day_window.orderBy(log_return)) == ceil(
        count("*").over(day_window) / num_quantiles
    )
    return (
        minute_returns(candles)
        .withColumn("day_start", time_bucket("candle_time", "day"))
        .withColumn("tail", when(is_tail_quantile, log_return))
        .groupBy("symbol", "day_start")
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.min(log_return).alias("worst_return"),
            F.max("tail").alias("tail_return"),
        )
    )


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and the time it first recovered to the preceding peak."""
    close = col("close_price")
    time = col("candle_time")
    earliest_tiebreaker = -unix_micros(time)
    close_prices = closes(candles)
    peak_candidate = struct(close, earliest_tiebreaker.alias("earliness"), time)
    peak = greatest("peak_before", peak_candidate)
    drawdown = (peak["close_price"] - close) / peak["close_price"] * 100
    drawdown_details = struct(
        drawdown.alias("drawdown_pct"),
        peak["candle_time"].alias("peak_time"),
        peak["close_price"].alias("peak_price"),
        time.alias("trough_time"),
        close.alias("trough_price"),
    )
    max_drawdowns = (
        Series.of_candles()
        .scan(close_prices, peak_before=Max(peak_candidate))
        .groupBy("symbol")
        .agg(
            max_by(drawdown_details, struct(drawdown, earliest_tiebreaker)).alias(
                "fall"
            )
        )
        .select("symbol", "fall.*")
    )
    has_recovered = (time > col("trough_time")) & (close >= col("peak_price"))
    return (
        with_symbol_summary(close_prices, max_drawdowns)
        .groupBy(*max_drawdowns.columns)
        .agg(F.min(when(has_recovered, time)).alias("recovery_time"))
    )
