"""DuckDB SQL reference queries for the final output tables of the streaming jobs."""

from wickline.plans.candles_sql import MINUTE_BARS_SQL, UPSERT_CANDLES_SQL
from wickline.plans.common_sql import (
    CUTOFF_SQL,
    FRAME_TRADES_SQL,
    OHLCV_MEASURES,
    HAS_SYMBOL_AND_TIME,
    IS_PRICED_TRADE,
    TOPIC_ORDER,
    TOPIC_TRADES_SQL,
    TRADE_COLUMNS,
    build_candles_sql,
    first_per_key_sql,
    hourly_rollup_sql,
)

# A stored open price is never updated, so open_price only matches if the topic is read in a single batch.
STREAM_CANDLES_SQL = build_candles_sql(
    first_per_key_sql(
        "trade_id", f"FROM ({TOPIC_TRADES_SQL}) WHERE trade_time >= {CUTOFF_SQL}"
    )
)

STREAM_HOURLY_ROLLUP_SQL = (
    f"SELECT * EXCLUDE (minute_count) FROM ({hourly_rollup_sql(UPSERT_CANDLES_SQL)})"
)

STREAM_MINUTE_BARS_SQL = MINUTE_BARS_SQL

STREAM_DEDUP_SQL = f"""
    WITH RECURSIVE records AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY {TOPIC_ORDER}) AS copy_no
        FROM (SELECT DISTINCT * FROM ({TOPIC_TRADES_SQL}))
    ),
    walk AS (
        SELECT trade_id, copy_no, true AS passes, trade_time AS last_passed FROM records WHERE copy_no = 1
        UNION ALL
        SELECT r.trade_id, r.copy_no, last_passed < appended_at - INTERVAL 7 DAYS,
            if(last_passed < appended_at - INTERVAL 7 DAYS, trade_time, last_passed)
        FROM walk JOIN records r ON r.trade_id = walk.trade_id AND r.copy_no = walk.copy_no + 1
    )
    SELECT topic_partition, topic_offset, {TRADE_COLUMNS}
    FROM records JOIN walk USING (trade_id, copy_no) WHERE passes
"""

STREAM_CLOSED_BARS_SQL = f"""
    WITH timed AS (
        SELECT *, date_trunc('minute', trade_time) AS candle_time,
            candle_time + INTERVAL 11 MINUTES AS deadline
        FROM ({TOPIC_TRADES_SQL})
    )
    SELECT candle_time, symbol, {OHLCV_MEASURES}
    FROM ({first_per_key_sql("symbol, candle_time, trade_id", "FROM timed WHERE appended_at <= deadline")})
    WHERE deadline < (SELECT max(appended_at) FROM trade_topic)
    GROUP BY ALL
"""

STREAM_DELIVERY_CHECK_SQL = f"""
    SELECT frame_id, f.trade_id, f.symbol, min(appended_at) AS published_at,
        count(appended_at) > 0 AS is_delivered
    FROM ({FRAME_TRADES_SQL}) f LEFT JOIN ({TOPIC_TRADES_SQL}) r
      ON r.trade_id = f.trade_id AND r.symbol = f.symbol
     AND appended_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTES
    GROUP BY ALL
"""

STREAM_SLIDING_VWAP_SQL = f"""
    WITH fanned AS (
        SELECT *, date_trunc('minute', trade_time) - to_minutes(unnest(range(5))) AS window_start
        FROM trades WHERE {IS_PRICED_TRADE}
    )
    SELECT symbol, window_start, window_start + INTERVAL 5 MINUTES AS window_end,
        count(*) AS trade_count, sum(quantity) AS total_volume,
        sum(price * quantity) / sum(quantity) AS vwap
    FROM fanned GROUP BY ALL
"""

STREAM_LATEST_PRICE_SQL = f"""
    SELECT symbol, display_name, trade_id AS last_trade_id, trade_time AS last_trade_time,
        price AS last_price, count(*) OVER (PARTITION BY symbol) AS trade_count
    FROM trades LEFT JOIN symbols USING (symbol) WHERE {HAS_SYMBOL_AND_TIME} AND price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_time DESC, trade_id DESC) = 1
"""

STREAM_SPIKE_ALERTS_SQL = f"""
    WITH volumes AS (
        SELECT symbol, date_trunc('minute', trade_time) AS candle_time, sum(quantity) AS total_volume
        FROM trades WHERE {HAS_SYMBOL_AND_TIME} AND quantity > 0 GROUP BY ALL
    )
    SELECT *, avg(total_volume) OVER hour_before AS baseline_volume,
        count(*) OVER hour_before AS baseline_minutes
    FROM volumes
    WINDOW hour_before AS (PARTITION BY symbol ORDER BY candle_time
        RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
    QUALIFY baseline_minutes >= 5 AND total_volume > 2 * baseline_volume
"""

STREAM_FEED_SESSIONS_SQL = f"""
    WITH paused AS (
        SELECT *, trade_time > lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time, trade_id)
            + INTERVAL 5 MINUTES AS after_pause
        FROM trades WHERE {HAS_SYMBOL_AND_TIME}
    ),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol ORDER BY trade_time, trade_id)
            AS session_no
        FROM paused
    )
    SELECT symbol, min(trade_time) AS session_start, max(trade_time) AS session_end,
        count(*) AS trade_count, sum(quantity) AS total_volume
    FROM numbered GROUP BY symbol, session_no
"""
