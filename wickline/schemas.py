"""Explicit schemas for the inputs and core tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRADES = schema(
    trade_id=LONG,
    symbol=STRING,
    price=DOUBLE,
    quantity=DOUBLE,
    trade_time=TIMESTAMP,
    is_buyer_maker=BOOLEAN,
)
TRADE_FRAMES = schema(frame_id=LONG, received_at=TIMESTAMP, frame_text=STRING)
TOPIC_POSITION = schema(topic_partition=LONG, topic_offset=LONG, appended_at=TIMESTAMP)
TRADE_TOPIC = schema(TOPIC_POSITION, record_key=BINARY, record_value=BINARY)
KLINE_PAGES = schema(
    page_id=LONG, symbol=STRING, page_no=INT, start_ms=LONG, body=STRING
)
HISTORY_REPLIES = schema(
    reply_id=LONG, symbol=STRING, start_ms=LONG, latency_ms=LONG, body=STRING
)
DOWNLOAD_REPORT = schema(
    symbol=STRING,
    pages_used=LONG,
    pages_ignored=LONG,
    stop_reason=STRING,
    error_code=LONG,
    minute_count=LONG,
    resume_ms=LONG,
    klines_fetched=LONG,
)

OHLCV = schema(
    candle_time=TIMESTAMP,
    symbol=STRING,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    total_volume=DOUBLE,
    trade_count=LONG,
)
BARS = schema(OHLCV, vwap=DOUBLE, price_range=DOUBLE)
CANDLES = schema(BARS, price_change_pct=DOUBLE, is_high_volume=BOOLEAN)
CANDLE_UPDATES = schema(schema(update_id=LONG), CANDLES)

SYMBOLS = schema(symbol=STRING, display_name=STRING, icon_url=STRING)
SYMBOL_LISTINGS = schema(listing_id=LONG, symbol=STRING, display_name=STRING)
WATCHLIST = schema(symbol=STRING, feed=STRING)

CANDLE_KEY = ("candle_time", "symbol")

# Message arrival order, which determines the record kept when deduplicating trades.
FRAME_ARRIVAL_ORDER = ("received_at", "frame_id")
TOPIC_ARRIVAL_ORDER = ("appended_at", "topic_partition", "topic_offset")

# Maximum symbol and display name lengths, in characters.
MAX_SYMBOL_LENGTH = 20
MAX_NAME_LENGTH = 50
