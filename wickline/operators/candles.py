"""Minute candles: built from trades, merged with stored ones and flagged for volume spikes."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnull,
    max_by,
    min_by,
    struct,
    try_divide,
)

from wickline.functions import measures
from wickline.functions.clock import time_bucket
from wickline.operators.keyed import find_new_or_changed
from wickline.operators.selections import filter_with_symbol_and_time
from wickline.operators.series import Previous, Series, Total
from wickline.operators.summaries import with_symbol_summary
from wickline.schemas import CANDLE_KEY, CANDLES

# The measures that a later write replaces. The open stays as it was first stored.
UPDATABLE_MEASURES = tuple(
    name for name in CANDLES.names if name not in (*CANDLE_KEY, "open_price")
)


def candles_from_trades(
    trades: DataFrame, vwap_scale: int = measures.VWAP_SCALE
) -> DataFrame:
    """One analytical candle per symbol and traded minute. Minutes without trades give no row."""
    return with_change_and_spike_flag(
        with_symbol_history(minute_bars(trades, vwap_scale))
    ).select(CANDLES.names)


def minute_bars(trades: DataFrame, vwap_scale: int = measures.VWAP_SCALE) -> DataFrame:
    """The part of each candle that depends on its own minute alone."""
    return (
        filter_with_symbol_and_time(trades)
        .groupBy(time_bucket("trade_time", "minute").alias("candle_time"), "symbol")
        .agg(*measures.ohlcv(), measures.vwap(vwap_scale).alias("vwap"))
        .withColumn("price_range", measures.price_range())
    )


def with_change_and_spike_flag(
    bars: DataFrame, factor: float = measures.SPIKE_FACTOR
) -> DataFrame:
    """Add to minute bars their change from ``prev_close`` and their spike flag against ``mean_volume``."""
    change = measures.price_change_pct(col("close_price"), col("prev_close"))
    spike = measures.is_high_volume(col("total_volume"), col("mean_volume"), factor)
    return bars.withColumns({"price_change_pct": change, "is_high_volume": spike})


def with_symbol_history(bars: DataFrame) -> DataFrame:
    """Add ``prev_close``, across gaps, and ``mean_volume``, over all of the symbol's bars."""
    volume = col("total_volume")
    # Carrying the whole previous bar makes both sides of the scan need the same columns, so they
    # share the shuffle that built the bars and the trades are read once.
    scanned = Series.of_candles().scan(
        bars,
        previous=Previous(struct(*bars.columns)),
        volume_sum=Total(volume),
        volume_count=Total(volume.isNotNull().cast("long")),
    )
    return scanned.select(
        *bars.columns,
        col("previous.close_price").alias("prev_close"),
        try_divide("volume_sum", "volume_count").alias("mean_volume"),
    )


def mean_volume(candles: DataFrame) -> DataFrame:
    """Each symbol's mean candle volume, skipping nulls."""
    return candles.groupBy("symbol").agg(avg("total_volume").alias("mean_volume"))


def reflag_high_volume(
    candles: DataFrame, factor: float = measures.SPIKE_FACTOR
) -> DataFrame:
    """Flag every candle anew against its symbol's ``mean_volume``; ``was_changed`` marks flips."""
    spike = measures.is_high_volume(col("total_volume"), col("mean_volume"), factor)
    return with_symbol_summary(candles, mean_volume(candles)).withColumns(
        {
            "is_high_volume": spike,
            "was_changed": ~spike.eqNullSafe(col("is_high_volume")),
        }
    )


def has_candle_key() -> Column:
    """Whether a row says which candle it is about."""
    return col("candle_time").isNotNull() & col("symbol").isNotNull()


def collapse_updates(updates: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """One write per key with the effect of all its updates: the first open, the last of the rest.

    A write notes its ``first_update`` and ``last_update``, so ``earlier`` ones merge with updates of any id.
    """
    writes = updates.filter(has_candle_key()).select(
        *CANDLES.names,
        col("update_id").alias("first_update"),
        col("update_id").alias("last_update"),
    )
    return (
        (writes if earlier is None else writes.unionByName(earlier))
        .groupBy(*CANDLE_KEY)
        .agg(
            min_by("open_price", "first_update").alias("open_price"),
            *(max_by(name, "last_update").alias(name) for name in UPDATABLE_MEASURES),
            F.min("first_update").alias("first_update"),
            F.max("last_update").alias("last_update"),
        )
    )


def merge_candles(
    stored: DataFrame,
    incoming: DataFrame,
    revised: Sequence[str] = UPDATABLE_MEASURES,
    mark: str | None = None,
) -> DataFrame:
    """Upsert: a known candle takes the ``revised`` incoming measures, nulls too. By default it keeps only its open.

    Measures are replaced, never added up, so merging the same candles again changes nothing. ``mark`` names a
    further column that tells whether the merge added or changed the candle.
    """
    names = ("open_price", *UPDATABLE_MEASURES)
    values = struct(*names)
    both = stored.select(*CANDLE_KEY, values.alias("old")).join(
        incoming.select(*CANDLE_KEY, values.alias("new")),
        list(CANDLE_KEY),
        "full_outer",
    )
    first = coalesce("old", "new")
    latest = coalesce("new", "old")
    merged = [
        (latest if name in revised else first)[name].alias(name) for name in names
    ]
    if mark:
        changes = (~first[name].eqNullSafe(latest[name]) for name in revised)
        merged.append(reduce(or_, changes, isnull("old")).alias(mark))
    return both.select(*CANDLE_KEY, *merged)


def revisions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The incoming candles that a merge would add or that would change a stored one."""
    return find_new_or_changed(stored, incoming, CANDLE_KEY, UPDATABLE_MEASURES)
