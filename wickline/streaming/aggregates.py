"""Streaming aggregations of trades. By default, trades are accepted no matter how late they arrive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, try_divide
from pyspark.sql.types import DecimalType

from wickline.functions import measures
from wickline.functions.clock import MINUTE, shift
from wickline.functions.numbers import round_decimal
from wickline.operators.selections import (
    filter_with_symbol_and_time,
    filter_positive,
    filter_priced_trades,
)
from wickline.schemas import BARS, CANDLE_KEY, DOUBLE, LONG, STRING, TIMESTAMP, schema
from wickline.sources.store import MarketStore
from wickline.sources.table import MUTABLE_PARTITION_HOURS, TableSpec
from wickline.streaming.runner import NO_LIMITS, RunLimits, run_stream
from wickline.streaming.windows import (
    Measure,
    WindowAggregation,
    count_and_volume_measures,
)

# Internal state columns, stored only so that aggregates can be updated incrementally.
STATE_COLUMNS = ("turnover", "first_trade", "last_trade", "batch_id")

MINUTE_BARS = TableSpec(
    "minute_bars",
    schema(
        BARS,
        turnover=DOUBLE,
        first_trade=DecimalType(38),
        last_trade=DecimalType(38),
        batch_id=LONG,
    ),
    CANDLE_KEY,
    time="candle_time",
    hours=MUTABLE_PARTITION_HOURS,
)
QUOTE_BOARD = TableSpec(
    "quote_board",
    schema(
        symbol=STRING,
        last_trade_id=LONG,
        last_trade_time=TIMESTAMP,
        last_price=DOUBLE,
        trade_count=LONG,
    ),
    key=("symbol",),
)
SLIDING_VWAP = TableSpec(
    "sliding_vwap",
    schema(
        symbol=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        trade_count=LONG,
        total_volume=DOUBLE,
        vwap=DOUBLE,
        turnover=DOUBLE,
        batch_id=LONG,
    ),
    key=("window_start", "symbol"),
    time="window_start",
    hours=MUTABLE_PARTITION_HOURS,
)


def maintain_minute_bars(
    trades: DataFrame,
    store: MarketStore,
    limits: RunLimits = NO_LIMITS,
    lateness: timedelta | None = None,
) -> dict[str, int]:
    """Incrementally update ``minute_bars``. Unlike in the candle table, late trades can change the open price."""
    price = col("price")
    sort_key = measures.trade_sort_key()
    bar_measures = _trade_measures() | {
        "open_price": Measure(price, lambda name: min_by(name, "first_trade")),
        "high_price": Measure(price, F.max),
        "low_price": Measure(price, F.min),
        "close_price": Measure(price, lambda name: max_by(name, "last_trade")),
        "first_trade": Measure(sort_key, F.min),
        "last_trade": Measure(sort_key, F.max),
    }
    derived = {
        "vwap": round_decimal(_vwap(), measures.VWAP_SCALE),
        "price_range": measures.price_range(),
    }
    return WindowAggregation(
        MINUTE_BARS, bar_measures, MINUTE, derived=derived
    ).maintain(filter_with_symbol_and_time(trades), store, limits, lateness)


def maintain_sliding_vwap(
    trades: DataFrame,
    store: MarketStore,
    limits: RunLimits = NO_LIMITS,
    lateness: timedelta | None = None,
    length: timedelta = 5 * MINUTE,
) -> dict[str, int]:
    """Incrementally update ``sliding_vwap``, using windows of ``length`` with a one-minute slide."""
    derived = {"window_end": shift("window_start", length), "vwap": _vwap()}
    aggregation = WindowAggregation(
        SLIDING_VWAP, _trade_measures(), length, slide=MINUTE, derived=derived
    )
    return aggregation.maintain(filter_priced_trades(trades), store, limits, lateness)


def maintain_quote_board(
    trades: DataFrame, store: MarketStore, limits: RunLimits = NO_LIMITS
) -> dict[str, int]:
    """Upsert each symbol's latest trade into ``quote_board``. An older trade that arrives late never replaces it.

    Spark's state store holds one entry per symbol.
    """
    quotes_table = store.table(QUOTE_BOARD)
    sort_key = measures.trade_sort_key()
    quotes = (
        filter_positive(filter_with_symbol_and_time(trades), "price")
        .groupBy("symbol")
        .agg(
            max_by("trade_id", sort_key).alias("last_trade_id"),
            F.max("trade_time").alias("last_trade_time"),
            max_by("price", sort_key).alias("last_price"),
            count("*").alias("trade_count"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> dict[str, int]:
        return {"rows_upserted": quotes_table.upsert(batch_df)}

    return run_stream(
        quotes, process_batch, store.checkpoint(QUOTE_BOARD.name), limits, "update"
    )


def _trade_measures() -> dict[str, Measure]:
    return count_and_volume_measures() | {
        "turnover": Measure(col("price") * col("quantity"))
    }


def _vwap() -> Column:
    return try_divide("turnover", "total_volume")
