"""Roll up minute candles to coarser grains for the dashboard and charts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from wickline.functions.clock import HOUR, MINUTE, micros, time_bucket
from wickline.operators.series import HOUR_SLICES, LastKnown, Previous, Series

# The dashboard's aggregate function for each measure. These are not true OHLC bars: open and close
# are simple means, VWAP is unweighted and the range is the largest minute range. See resample_true_ohlc.
ROLLUP_RULES = {
    "open_price": "avg",
    "high_price": "max",
    "low_price": "min",
    "close_price": "avg",
    "total_volume": "sum",
    "trade_count": "sum",
    "vwap": "avg",
    "price_range": "max",
    "price_change_pct": "avg",
    "is_high_volume": "bool_or",
}
GRAINS = ("hour", "day", "month", "year")
CHART_INTERVALS = (5, 15, 60, 240, 1440)


def hourly_candles(candles: DataFrame) -> DataFrame:
    """Aggregate candles by symbol and hour using ``ROLLUP_RULES``, and add ``minute_count``."""
    hour = time_bucket("candle_time", "hour").alias("candle_time")
    return candles.groupBy(hour, "symbol").agg(
        *_rollup_aggregates(), count("*").alias("minute_count")
    )


def hourly_view_query(table: str) -> str:
    """Return the SQL for the dashboard view: an hourly rollup of a stored candle table, oldest first.

    Day, month and year are derived from the table's partition column, so a dashboard filter on any
    of them benefits from partition pruning.
    """
    aggregates_sql = ", ".join(
        f"{agg_func}({name}) AS {name}" for name, agg_func in ROLLUP_RULES.items()
    )
    return f"""
        SELECT
            timestamp_micros(unix_micros(candle_time) - pmod(unix_micros(candle_time), {micros(HOUR)}))
                AS candle_time,
            timestamp_seconds(86400L * unix_date(day)) AS day_start,
            timestamp_seconds(86400L * unix_date(trunc(day, 'month'))) AS month_start,
            timestamp_seconds(86400L * unix_date(trunc(day, 'year'))) AS year_start,
            symbol,
            {aggregates_sql}
        FROM {table}
        GROUP BY ALL
        ORDER BY 1, symbol
    """


def explode_by_grain(
    df: DataFrame, time_col: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Emit each row once per ``grain``, with ``time_col`` truncated to that grain as ``period_start``."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            time_bucket(time_col, grain).alias("period_start"),
        )
        for grain in grains
    ]
    return df.select("*", inline(array(*periods)))


def candles_by_grain(hourly: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Roll up hourly rows to each of the dashboard's time grains, and add ``hour_count``."""
    periods = explode_by_grain(hourly, "candle_time", grains)
    return periods.groupBy("grain", "period_start", "symbol").agg(
        *_rollup_aggregates(), count("*").alias("hour_count")
    )


def resample_true_ohlc(
    candles: DataFrame, intervals: Sequence[int] = CHART_INTERVALS
) -> DataFrame:
    """Resample to OHLC bars at each interval (in minutes): first open, last close and volume-weighted VWAP.

    Candles are pre-aggregated at the intervals' greatest common divisor, so fewer rows are exploded.
    """
    weight = when(
        col("vwap").isNotNull() & (col("total_volume") > 0), col("total_volume")
    )
    weighted_candles = candles.withColumns(
        {
            "weight": weight,
            "weighted_vwap": weight * col("vwap"),
            "minute_count": lit(1),
        }
    )
    aggregates = [
        min_by("open_price", _time_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", _time_if_not_null("close_price")).alias("close_price"),
        *(
            F.sum(name).alias(name)
            for name in (
                "total_volume",
                "trade_count",
                "weighted_vwap",
                "weight",
                "minute_count",
            )
        ),
    ]
    base_bucket = time_bucket("candle_time", math.gcd(*intervals) * MINUTE).alias(
        "candle_time"
    )
    bar_keys = [
        struct(
            lit(interval).alias("interval_minutes"),
            time_bucket("candle_time", interval * MINUTE).alias("bar_time"),
        )
        for interval in intervals
    ]
    return (
        weighted_candles.groupBy(base_bucket, "symbol")
        .agg(*aggregates)
        .select("*", inline(array(*bar_keys)))
        .groupBy("interval_minutes", "bar_time", "symbol")
        .agg(*aggregates)
        .withColumn("weighted_vwap", try_divide("weighted_vwap", "weight"))
        .withColumnRenamed("weighted_vwap", "vwap")
        .drop("weight")
    )


def fill_hourly_gaps(candles: DataFrame) -> DataFrame:
    """Return one row per hour from each symbol's first candle to its last, forward-filling the close."""
    hourly = candles.groupBy(
        "symbol", time_bucket("candle_time", "hour").alias("hour")
    ).agg(
        max_by("close_price", _time_if_not_null("close_price")).alias("close"),
        F.sum("total_volume").alias("volume"),
    )
    lagged = Series.by_time("hour", slices=HOUR_SLICES).scan(
        hourly, hour_before=Previous(col("hour")), close_before=LastKnown(col("close"))
    )
    hour_us = unix_micros("hour")
    fill_start_us = coalesce(unix_micros("hour_before") + micros(HOUR), hour_us)
    has_candles = col("start") == hour_us
    return lagged.withColumn(
        "start", explode(sequence(fill_start_us, hour_us, lit(micros(HOUR))))
    ).select(
        "symbol",
        timestamp_micros("start").alias("hour_start"),
        coalesce(when(has_candles, col("close")), "close_before").alias("close_price"),
        coalesce(when(has_candles, col("volume")), lit(0.0)).alias("total_volume"),
        (~has_candles).alias("is_filled"),
    )


def _rollup_aggregates() -> list[Column]:
    return [
        call_function(agg_func, name).alias(name)
        for name, agg_func in ROLLUP_RULES.items()
    ]


def _time_if_not_null(col_name: str) -> Column:
    return when(col(col_name).isNotNull(), col("candle_time"))
