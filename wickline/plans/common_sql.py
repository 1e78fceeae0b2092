"""Shared fragments and builders for the DuckDB reference SQL. Sessions must use the UTC time zone."""

AS_OF_SQL = "TIMESTAMPTZ '2025-01-04 12:30:20+00'"
CUTOFF_SQL = "TIMESTAMPTZ '2024-12-28 12:30:20+00'"

TRADE_COLUMNS = "trade_id, symbol, price, quantity, trade_time, is_buyer_maker"
TOPIC_ORDER = "appended_at, topic_partition, topic_offset"
HAS_SYMBOL_AND_TIME = "symbol IS NOT NULL AND trade_time IS NOT NULL"
IS_PRICED_TRADE = f"{HAS_SYMBOL_AND_TIME} AND price > 0 AND quantity > 0"

OHLCV_MEASURES = """
    first(price ORDER BY trade_time, trade_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY trade_time, trade_id) AS close_price,
    sum(quantity) AS total_volume, count(*) AS trade_count
"""

ROLLUP_MEASURES = """
    avg(open_price) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    avg(close_price) AS close_price, sum(total_volume) AS total_volume,
    sum(trade_count)::BIGINT AS trade_count, avg(vwap) AS vwap, max(price_range) AS price_range,
    avg(price_change_pct) AS price_change_pct, bool_or(is_high_volume) AS is_high_volume
"""


def json_integer(expr: str) -> str:
    return f"if(json_type({expr}) IN ('BIGINT', 'UBIGINT'), try_cast({expr} ->> '$' AS BIGINT), NULL)"


def _json_number(expr: str) -> str:
    text = f"({expr} ->> '$')"
    is_number = rf"regexp_full_match({text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')"
    return f"if({is_number} AND isfinite(try_cast({text} AS DOUBLE)), try_cast({text} AS DOUBLE), NULL)"


def _json_instant(expr: str) -> str:
    millis = json_integer(expr)
    return f"epoch_ms(if({millis} BETWEEN 0 AND 253402300799999, {millis}, NULL))::TIMESTAMPTZ"


def _decode_trades_sql(messages: str, json_keys: str) -> str:
    """Build SQL that adds six typed columns parsed from the JSON ``trade``; invalid values become null."""
    id_, symbol, price, quantity, time, maker = (
        f"(trade -> '$.{key}')" for key in json_keys.split()
    )
    return f"""
        SELECT *, {json_integer(id_)} AS trade_id,
            if(json_type({symbol}) = 'VARCHAR' AND length({symbol} ->> '$') <= 20,
               {symbol} ->> '$', NULL) AS symbol,
            {_json_number(price)} AS price, {_json_number(quantity)} AS quantity,
            {_json_instant(time)} AS trade_time,
            if(json_type({maker}) = 'BOOLEAN', ({maker} ->> '$') = 'true', NULL) AS is_buyer_maker
        FROM ({messages})
    """


def round_sql(expr: str, scale: int) -> str:
    return f"round(({expr})::DECIMAL(38, 9), {scale})::DOUBLE"


def bars_sql(trades: str) -> str:
    return f"""
        SELECT date_trunc('minute', trade_time) AS candle_time, symbol, {OHLCV_MEASURES},
            {round_sql("sum(price * quantity) / nullif(sum(quantity), 0)", 2)} AS vwap,
            max(price) - min(price) AS price_range
        FROM ({trades}) WHERE {HAS_SYMBOL_AND_TIME} GROUP BY ALL
    """


def with_history_sql(bars: str) -> str:
    return f"""
        SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY candle_time) AS prev_close,
            avg(total_volume) OVER (PARTITION BY symbol) AS mean_volume
        FROM ({bars})
    """


def build_candles_sql(trades: str) -> str:
    change_pct = round_sql("(close_price - prev_close) / prev_close * 100", 4)
    return f"""
        SELECT * EXCLUDE (prev_close, mean_volume), if(prev_close > 0, {change_pct}, 0) AS price_change_pct,
            coalesce(total_volume > 2 * mean_volume, false) AS is_high_volume
        FROM ({with_history_sql(bars_sql(trades))})
    """


def apply_writes_sql(writes: str) -> str:
    """Build SQL to upsert ``writes`` in ``write_no`` order, updating all but each candle's open price."""
    return f"""
        SELECT * EXCLUDE (write_no) REPLACE (first_value(open_price) OVER by_key AS open_price)
        FROM ({writes})
        WINDOW by_key AS (PARTITION BY candle_time, symbol ORDER BY write_no)
        QUALIFY lead(write_no) OVER by_key IS NULL
    """


def upsert_sql(target: str, source: str) -> str:
    return apply_writes_sql(
        f"SELECT *, 0 AS write_no FROM ({target}) UNION ALL SELECT *, 1 FROM ({source})"
    )


def hourly_rollup_sql(candles: str) -> str:
    return f"""
        SELECT date_trunc('hour', candle_time) AS candle_time, symbol, {ROLLUP_MEASURES},
            count(*) AS minute_count
        FROM ({candles}) GROUP BY 1, 2
    """


def hourly_view_sql(candles: str) -> str:
    return f"""
        SELECT candle_time, date_trunc('day', candle_time) AS day_start,
            date_trunc('month', candle_time) AS month_start,
            date_trunc('year', candle_time) AS year_start, * EXCLUDE (candle_time, minute_count)
        FROM ({hourly_rollup_sql(candles)})
    """


def first_per_key_sql(key: str, source: str, order_by: str = TOPIC_ORDER) -> str:
    return f"FROM ({source}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


_IS_WELL_FORMED = " AND ".join(
    f"{name} IS NOT NULL" for name in TRADE_COLUMNS.split(", ")
)

DECODED_FRAMES_SQL = _decode_trades_sql(
    """
    SELECT *, if(json_exists(whole, '$.data'), whole -> '$.data', whole) AS trade
    FROM (SELECT *, try_cast(frame_text AS JSON) AS whole FROM trade_frames)
    """,
    "t s p q T m",
)

FRAME_TRADES_SQL = f"""
    SELECT frame_id, received_at, {TRADE_COLUMNS} FROM ({DECODED_FRAMES_SQL}) WHERE {_IS_WELL_FORMED}
"""

DECODED_RECORDS_SQL = _decode_trades_sql(
    "SELECT *, try_cast(try(decode(record_value)) AS JSON) AS trade FROM trade_topic",
    TRADE_COLUMNS.replace(",", ""),
)

TOPIC_TRADES_SQL = f"""
    SELECT topic_partition, topic_offset, appended_at, {TRADE_COLUMNS}
    FROM ({DECODED_RECORDS_SQL}) WHERE {_IS_WELL_FORMED}
"""

JUDGED_PAGES_SQL = """
    WITH parsed AS (SELECT *, try_cast(body AS JSON) AS answer FROM kline_pages),
    classed AS (
        SELECT *, CASE WHEN json_type(answer) = 'OBJECT' THEN 'api_error'
                       WHEN json_type(answer) IS DISTINCT FROM 'ARRAY' THEN 'unreadable'
                       WHEN json_array_length(answer) = 0 THEN 'empty' END AS fault
        FROM parsed
    )
    SELECT *, count(fault) OVER (PARTITION BY symbol ORDER BY page_no, page_id) = 0 AS is_used
    FROM classed
"""

USABLE_KLINES_SQL = f"""
    WITH items AS (
        SELECT symbol, page_no, page_id, unnest(json_extract(answer, '$[*]')) AS kline,
            unnest(range(json_array_length(answer)::BIGINT))::INT AS kline_no
        FROM ({JUDGED_PAGES_SQL}) WHERE is_used
    ),
    typed AS (
        SELECT {_json_instant("(kline -> 0)")} AS candle_time, symbol,
            {_json_number("(kline -> 1)")} AS open_price, {_json_number("(kline -> 2)")} AS high_price,
            {_json_number("(kline -> 3)")} AS low_price, {_json_number("(kline -> 4)")} AS close_price,
            {_json_number("(kline -> 5)")} AS total_volume, {json_integer("(kline -> 8)")} AS trade_count,
            page_no, page_id, kline_no
        FROM items
    )
    FROM typed WHERE COLUMNS(*) IS NOT NULL
"""
