"""Data quality audits for stored trades and candles: gaps, invalid candles and bad ticks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from wickline.functions.clock import DAY, HOUR, MINUTE, micros, shift, time_bucket
from wickline.functions.measures import percent_change
from wickline.functions.numbers import floor_to
from wickline.operators.candles import minute_bars
from wickline.operators.keyed import last_by
from wickline.operators.klines import (
    KLINE_ARRIVAL_ORDER,
    PAGE_ROWS,
    filter_usable_klines,
)
from wickline.operators.selections import closes
from wickline.operators.series import Previous, Series, with_bounded_windows
from wickline.operators.summaries import with_symbol_summary

_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Return the gaps in each symbol's trade id sequence, with the trades on either side."""
    trade_ids = trades.filter(col("symbol").isNotNull()).select(
        "symbol", "trade_id", "trade_time"
    )
    with_previous = Series.by_number("trade_id").scan(
        trade_ids,
        after_id=Previous(col("trade_id")),
        after_time=Previous(col("trade_time")),
    )
    return with_previous.select(
        "symbol",
        "after_id",
        col("trade_id").alias("before_id"),
        (col("trade_id") - col("after_id") - 1).alias("missing_count"),
        "after_time",
        col("trade_time").alias("before_time"),
    ).filter(col("missing_count") > 0)


def candle_gaps(candles: DataFrame, page_size: int = PAGE_ROWS) -> DataFrame:
    """Return the gaps in each symbol's candles and the number of requests needed to backfill each."""
    with_previous = Series.of_candles().scan(
        candles, previous=Previous(col("candle_time"))
    )
    gap_micros = unix_micros("gap_end") - unix_micros("gap_start")
    return (
        with_previous.select(
            "symbol",
            shift("previous", MINUTE).alias("gap_start"),
            col("candle_time").alias("gap_end"),
        )
        .withColumn(
            "missing_minutes", call_function("div", gap_micros, lit(micros(MINUTE)))
        )
        .filter(col("missing_minutes") > 0)
        .withColumn("request_count", ceil(col("missing_minutes") / page_size))
    )


def candle_integrity_audit(candles: DataFrame) -> DataFrame:
    """Return one row per candle and violated rule. Valid candles produce no rows."""

    def is_outside_range(name: str) -> Column:
        return ~col(name).between(col("low_price"), col("high_price"))

    required_columns = (*_PRICE_COLUMNS, "total_volume", "trade_count")
    rules = {
        "missing_value": greatest(*(col(name).isNull() for name in required_columns)),
        "high_below_low": col("high_price") < col("low_price"),
        "open_outside_range": is_outside_range("open_price"),
        "close_outside_range": is_outside_range("close_price"),
        "vwap_outside_range": is_outside_range("vwap"),
        "non_positive_price": least(*_PRICE_COLUMNS) <= 0,
        "negative_volume": col("total_volume") < 0,
    }
    violations = array(
        *(when(is_violated, rule_name) for rule_name, is_violated in rules.items())
    )
    checked = candles.select(
        "candle_time", "symbol", explode(violations).alias("problem")
    )
    return checked.filter(col("problem").isNotNull())


def off_market_trades(
    trades: DataFrame,
    candles: DataFrame,
    limit_pct: float = 5.0,
    max_age: timedelta = HOUR,
) -> DataFrame:
    """Return trades priced more than ``limit_pct`` from the last completed candle within ``max_age``.

    The as-of join is implemented as an equi-join: each candle is exploded over the minutes in which it
    is the latest, so trades are never sorted and each matches about one candle.
    """
    start_micros = unix_micros("candle_time")
    with_next_start = with_bounded_windows(
        closes(candles),
        start_micros,
        lambda window: {"next_start": lead(start_micros).over(window)},
        width=micros(DAY),
        ahead=micros(max_age),
    )
    minute = micros(MINUTE)
    minute_buckets = sequence(
        floor_to(col("since"), minute), floor_to(col("until"), minute), lit(minute)
    )
    reference_candles = with_next_start.select(
        "symbol",
        col("candle_time").alias("reference_time"),
        col("close_price").alias("reference_close"),
        (start_micros + minute).alias("since"),
        least(col("next_start") + minute - 1, start_micros + micros(max_age)).alias(
            "until"
        ),
    ).withColumn("minute", explode(minute_buckets))
    trade_micros = unix_micros("trade_time")
    deviation = percent_change(col("price"), col("reference_close"))
    return (
        trades.withColumn("minute", floor_to(trade_micros, minute))
        .join(reference_candles, ["symbol", "minute"])
        .filter(
            trade_micros.between(col("since"), col("until"))
            & (F.abs(deviation) > limit_pct)
        )
        .select(
            "trade_id",
            "symbol",
            "trade_time",
            "price",
            "reference_time",
            "reference_close",
            deviation.alias("deviation_pct"),
        )
    )


def reconcile_live_backfill(trades: DataFrame, downloads: DataFrame) -> DataFrame:
    """Reconcile stored trades with the exchange's klines, per minute of the time range the klines cover.

    A ``partial`` minute is one whose rebuilt candle would overwrite a more complete one.
    """
    join_keys = ["symbol", "candle_time"]
    live_bars = minute_bars(trades).select(
        *join_keys,
        col("trade_count").alias("live_count"),
        col("total_volume").alias("live_volume"),
    )
    klines = filter_usable_klines(downloads).select(
        "symbol",
        time_bucket("candle_time", "minute").alias("candle_time"),
        col("trade_count").alias("kline_count"),
        col("total_volume").alias("kline_volume"),
        *KLINE_ARRIVAL_ORDER,
    )
    kline_ranges = klines.groupBy("symbol").agg(
        F.min("candle_time").alias("first"), F.max("candle_time").alias("last")
    )
    live_count = col("live_count")
    kline_count = col("kline_count")
    status = (
        when(kline_count.isNull(), "live_only")
        .when(live_count.isNull(), "kline_only")
        .when(live_count < kline_count, "partial")
        .when(live_count == kline_count, "equal")
        .otherwise("excess")
    )
    bars_in_range = with_symbol_summary(live_bars, kline_ranges).filter(
        "candle_time BETWEEN first AND last"
    )
    return bars_in_range.join(
        last_by(klines, join_keys, KLINE_ARRIVAL_ORDER), join_keys, "full_outer"
    ).select(
        *join_keys,
        live_count,
        kline_count,
        "live_volume",
        "kline_volume",
        status.alias("status"),
    )
