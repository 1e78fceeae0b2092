"""Test data builders. All symbols, prices and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wickline import schemas
from wickline.functions.clock import epoch_ms
from wickline.sources.landed import INPUT_SCHEMAS

START = datetime(2024, 1, 8, 10, tzinfo=UTC)


def time_at(minutes=0, seconds=0, days=0):
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def trade(trade_id, symbol="AAA", price=1.0, quantity=1.0, time=START, sold=False):
    return dict(
        zip(
            schemas.TRADES.names,
            (trade_id, symbol, price, quantity, time, sold),
            strict=True,
        )
    )


def candle(time, symbol="AAA", close=1.0, volume=1.0, **overrides):
    prices = dict.fromkeys(
        ("open_price", "high_price", "low_price", "close_price", "vwap"), close
    )
    metrics = {
        "trade_count": 1,
        "price_range": 0.0,
        "price_change_pct": 0.0,
        "is_high_volume": False,
    }
    return (
        {"candle_time": time, "symbol": symbol, "total_volume": volume}
        | prices
        | metrics
        | overrides
    )


def frame_text(row):
    payload = {
        "e": "trade",
        "E": epoch_ms(row["trade_time"]),
        "s": row["symbol"],
        "t": row["trade_id"],
        "p": str(row["price"]),
        "q": str(row["quantity"]),
        "T": epoch_ms(row["trade_time"]),
        "m": row["is_buyer_maker"],
        "M": True,
    }
    return json.dumps(
        {"stream": "x@trade", "data": payload},
        separators=(",", ":"),
        ensure_ascii=False,
    )


def frame(frame_id, row, received=None):
    """Build a frame from a trade dict or raw text."""
    text = frame_text(row) if isinstance(row, dict) else row
    return {
        "frame_id": frame_id,
        "received_at": received or time_at(120, frame_id),
        "frame_text": text,
    }


def record(offset, row, appended=None, partition=0):
    """Build a topic record from a trade dict or raw bytes."""
    if isinstance(row, dict):
        row = json.dumps(row | {"trade_time": epoch_ms(row["trade_time"])}).encode()
    position = {"topic_partition": partition, "topic_offset": offset}
    return position | {
        "appended_at": appended or time_at(120, offset),
        "record_value": row,
    }


def kline(time, open_, high, low, close, volume, trade_count):
    return [
        epoch_ms(time),
        *map(str, (open_, high, low, close, volume)),
        0,
        "0",
        trade_count,
    ]


def page(page_id, body, symbol="AAA", page_no=None):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    page_number = page_id if page_no is None else page_no
    return {
        "page_id": page_id,
        "symbol": symbol,
        "page_no": page_number,
        "start_ms": 1000 + page_number,
        "body": text,
    }


def table(spark, table_name, rows):
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def add_input_file(snapshot_dir, table_name, rows):
    """Append a Parquet file to an input table in ``snapshot_dir`` and return the table's directory path."""
    table_dir = snapshot_dir / f"{table_name}.parquet"
    write_input_file(
        table_dir / f"{len(list(table_dir.glob('*'))):04}.parquet", table_name, rows
    )
    return str(table_dir)


def write_input_file(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples with timezone-aware timestamps, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(x is not None, x) for x in row],
    )


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


# One morning's trades in arrival order. Covers out-of-order events, a timestamp tie, a gap, zero volume,
# a duplicate ID, an ID shared by two symbols, a rounding tie and a zero close price.
TRADES_IN_ARRIVAL_ORDER = [
    trade(1, "AAA", 100.0, 1.0, time_at(0, 5)),
    trade(3, "AAA", 102.0, 1.0, time_at(0, 59.999)),
    trade(2, "AAA", 104.0, 2.0, time_at(0, 20)),
    trade(4, "AAA", 98.0, 1.0, time_at(0, 40), sold=True),
    trade(5, "AAA", 103.0, 1.0, time_at(1), sold=True),
    trade(6, "AAA", 105.0, 1.0, time_at(1)),
    trade(7, "AAA", 84.0, 20.0, time_at(5, 30), sold=True),
    trade(8, "AAA", 90.0, 0.0, time_at(60)),
    trade(2, "AAA", 999.0, 9.0, time_at(0, 20)),
    trade(7, "BBB", 50.0, 1.0, time_at(0, 10), sold=True),
    trade(20, "CCC", 0.125, 1.0, time_at(0, 1)),
    trade(21, "CCC", 0.0, 1.0, time_at(1, 1), sold=True),
    trade(22, "CCC", 0.0625, 4.0, time_at(2, 1)),
]
MORNING_TRADES = TRADES_IN_ARRIVAL_ORDER[:8] + TRADES_IN_ARRIVAL_ORDER[10:]
MORNING_CANDLES = [
    (time_at(0), "AAA", 100, 104, 98, 102, 5, 4, 101.6, 6, 0, False),
    (time_at(0), "CCC", 0.125, 0.125, 0.125, 0.125, 1, 1, 0.13, 0, 0, False),
    (time_at(1), "AAA", 103, 105, 103, 105, 2, 2, 104, 2, 2.9412, False),
    (time_at(1), "CCC", 0, 0, 0, 0, 1, 1, 0, 0, -100, False),
    (time_at(2), "CCC", 0.0625, 0.0625, 0.0625, 0.0625, 4, 1, 0.06, 0, 0, False),
    (time_at(5), "AAA", 84, 84, 84, 84, 20, 1, 84, 0, -20, True),
    (time_at(60), "AAA", 90, 90, 90, 90, 0, 1, None, 0, 7.1429, False),
]

# Paginated download whose third page is a synthetic error response, so the fourth page is ignored.
HISTORY_PAGES = [
    page(
        0,
        [
            kline(time_at(-2), 90, 96, 88, 95, 1, 10),
            kline(time_at(-1), 95, 97, 94, 96, 2, 20),
        ],
    ),
    page(1, [kline(time_at(0), 96, 110, 95, 108, 30, 300)]),
    page(2, {"code": -1, "msg": "error"}),
    page(3, [kline(time_at(2), 1, 1, 1, 1, 1, 1)]),
]
HISTORY_CANDLES = [
    (time_at(-2), "AAA", 90, 96, 88, 95, 1, 10, 92.25, 8, 0, False),
    (time_at(-1), "AAA", 95, 97, 94, 96, 2, 20, 95.5, 3, 1.0526, False),
    (time_at(0), "AAA", 96, 110, 95, 108, 30, 300, 102.25, 15, 12.5, True),
]


def create_candles_df(spark, rows):
    """Create a candles DataFrame from tuples containing all twelve columns."""
    return table(
        spark,
        "candles_1m",
        [dict(zip(schemas.CANDLES.names, row, strict=True)) for row in rows],
    )
