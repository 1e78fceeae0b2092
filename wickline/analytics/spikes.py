"""Volume spike analytics: timing, duration and forward returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    isnan,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    try_divide,
    unix_micros,
    when,
)

from wickline.functions.clock import DAY, HOUR, MINUTE, micros
from wickline.functions.measures import is_high_volume, percent_change
from wickline.operators.selections import closes
from wickline.operators.series import (
    Series,
    Sum,
    Total,
    merge_runs,
    with_nearby_minutes,
    with_trailing_volume,
)

FORWARD_HORIZONS = (1, 5, 15, 60)


def trailing_volume_spikes(candles: DataFrame) -> DataFrame:
    """Flag volume spikes against a trailing 24-hour baseline to avoid look-ahead bias."""
    volumes = with_trailing_volume(
        candles.select("symbol", "candle_time", "total_volume"), DAY
    )
    return volumes.withColumn(
        "is_spike", is_high_volume(col("total_volume"), col("baseline_volume"))
    )


def spike_episodes(candles: DataFrame) -> DataFrame:
    """Merge consecutive high-volume minutes into episodes with their duration, volume and price change."""
    spike_candles = candles.filter("is_high_volume").withColumns(
        {
            "start_time": col("candle_time"),
            "end_time": col("candle_time"),
            "minute_count": lit(1),
            "peak_volume": col("total_volume"),
        }
    )
    episodes = merge_runs(
        spike_candles,
        MINUTE,
        F.sum("minute_count").alias("minute_count"),
        F.sum("total_volume").alias("total_volume"),
        F.max("peak_volume").alias("peak_volume"),
        min_by("open_price", "start_time").alias("open_price"),
        max_by("close_price", "end_time").alias("close_price"),
    )
    change_pct = percent_change(col("close_price"), col("open_price"))
    return episodes.withColumn("change_pct", change_pct).drop(
        "open_price", "close_price"
    )


def market_wide_spikes(
    candles: DataFrame, min_count: int = 3, min_share: float = 0.25
) -> DataFrame:
    """Return the minutes in which many symbols spiked at once, with the top spiking symbol by turnover."""
    turnover = col("close_price") * col("total_volume")
    # Sort keys for descending turnover, so min() picks the highest. NaN sorts first and null last.
    turnover_desc = turnover.isNull(), ~isnan(turnover), -turnover
    rank_key = struct(*turnover_desc, "symbol", turnover.alias("turnover"))
    spike_share = col("spike_count") / col("symbol_count")
    return (
        candles.groupBy("candle_time")
        .agg(
            count("*").alias("symbol_count"),
            count_if("is_high_volume").alias("spike_count"),
            F.min(when(col("is_high_volume"), rank_key)).alias("leader"),
        )
        .filter((col("spike_count") >= min_count) & (spike_share >= min_share))
        .select(
            "candle_time",
            "symbol_count",
            "spike_count",
            spike_share.alias("spike_share"),
            col("leader.symbol").alias("lead_symbol"),
            col("leader.turnover").alias("lead_turnover"),
        )
    )


def spike_forward_returns(
    candles: DataFrame, horizons: Sequence[int] = FORWARD_HORIZONS
) -> DataFrame:
    """Compare the forward returns of spike and non-spike candles at exact horizons, given in minutes."""
    forward_closes = {
        str(minutes): (first("close_price"), minutes, minutes) for minutes in horizons
    }
    price_pairs = (
        with_nearby_minutes(closes(candles, "is_high_volume"), forward_closes)
        .unpivot(
            ["symbol", "is_high_volume", "close_price"],
            list(forward_closes),
            "horizon",
            "later",
        )
        .filter(col("later").isNotNull())
    )
    return_pct = percent_change(col("later"), col("close_price"))
    return price_pairs.groupBy(
        "symbol",
        col("horizon").cast("int").alias("horizon_minutes"),
        coalesce("is_high_volume", lit(False)).alias("is_high_volume"),
    ).agg(
        count("*").alias("pair_count"),
        avg(return_pct).alias("mean_return_pct"),
        avg(F.abs(return_pct)).alias("mean_abs_return_pct"),
        avg((return_pct > 0).cast("double")).alias("up_share"),
    )


def intraday_seasonality(candles: DataFrame) -> DataFrame:
    """Compute mean and exact median minute volume and the spike rate per symbol and hour of day.

    The median is computed by ranking distinct volumes, which avoids buffering all of a group's values.
    """
    volume = col("total_volume")
    frequency = col("copies")
    micros_since_midnight = pmod(unix_micros("candle_time"), lit(micros(DAY)))
    volume_counts = (
        candles.filter(volume >= 0)
        .groupBy(
            "symbol",
            (micros_since_midnight / micros(HOUR)).cast("int").alias("hour_of_day"),
            volume,
        )
        .agg(count("*").alias("copies"), count_if("is_high_volume").alias("spikes"))
    )
    ranked = Series.by_amount("total_volume", keys=["symbol", "hour_of_day"]).scan(
        volume_counts, below=Sum(frequency), size=Total(frequency)
    )
    count_above = col("size") - col("below") - frequency
    is_median = (2 * col("below") <= col("size")) & (2 * count_above <= col("size"))
    hourly_stats = ranked.groupBy("symbol", "hour_of_day").agg(
        F.sum(frequency).alias("candle_count"),
        F.sum(volume * frequency).alias("volume"),
        avg(when(is_median, volume)).alias("median_volume"),
        F.sum("spikes").alias("spikes"),
    )
    symbol_window = Window.partitionBy("symbol")
    hourly_mean = col("volume") / col("candle_count")
    overall_mean = F.sum("volume").over(symbol_window) / F.sum("candle_count").over(
        symbol_window
    )
    return hourly_stats.select(
        "symbol",
        "hour_of_day",
        "candle_count",
        hourly_mean.alias("mean_volume"),
        "median_volume",
        try_divide(hourly_mean, overall_mean).alias("relative_volume"),
        (col("spikes") / col("candle_count")).alias("spike_share"),
    )
