"""DuckDB reference SQL for the data quality audits."""

from wickline.plans.common_sql import (
    HAS_SYMBOL_AND_TIME,
    TOPIC_ORDER,
    TOPIC_TRADES_SQL,
    USABLE_KLINES_SQL,
)

INGEST_OUTCOMES_SQL = f"""
    WITH delivered AS (
        SELECT *, row_number() OVER (PARTITION BY topic_partition, topic_offset) AS delivery_no
        FROM trade_topic
    ),
    decoded AS (
        SELECT topic_partition, topic_offset, trade_id,
            row_number() OVER (PARTITION BY trade_id ORDER BY {TOPIC_ORDER}) AS copy_no
        FROM (SELECT DISTINCT * FROM ({TOPIC_TRADES_SQL}))
    )
    SELECT date_trunc('hour', appended_at) AS hour_start, topic_partition,
        CASE WHEN delivery_no > 1 THEN 'redelivered' WHEN copy_no IS NULL THEN 'invalid'
             WHEN trades.trade_id IS NOT NULL THEN 'already_stored'
             WHEN copy_no > 1 THEN 'repeated_id' ELSE 'inserted' END AS outcome,
        count(*) AS record_count
    FROM delivered LEFT JOIN decoded USING (topic_partition, topic_offset)
    LEFT JOIN trades ON trades.trade_id = decoded.trade_id
    GROUP BY ALL
"""

TRADE_ID_COLLISIONS_SQL = f"""
    WITH owned AS (
        SELECT r.trade_id, r.symbol AS lost_symbol, appended_at,
            if(t.trade_id IS NOT NULL, t.symbol,
               first_value(r.symbol) OVER (PARTITION BY r.trade_id ORDER BY {TOPIC_ORDER})) AS kept_symbol,
            if(t.trade_id IS NOT NULL, 'stored', 'topic') AS kept_from
        FROM ({TOPIC_TRADES_SQL}) r LEFT JOIN trades t ON t.trade_id = r.trade_id
    )
    SELECT trade_id, lost_symbol, kept_symbol, kept_from, min(appended_at) AS first_seen
    FROM owned WHERE lost_symbol IS DISTINCT FROM kept_symbol GROUP BY ALL
"""

TOPIC_OFFSET_AUDIT_SQL = """
    WITH offsets AS (
        SELECT topic_partition, topic_offset, count(*) AS copies,
            coalesce(topic_offset - 1
                - lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset), 0) AS gap
        FROM trade_topic GROUP BY topic_partition, topic_offset
    )
    SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
        count(*) AS record_count, sum(copies - 1)::BIGINT AS redelivered_count,
        count(*) FILTER (gap > 0) AS gap_count, sum(gap)::BIGINT AS missing_count,
        max(gap) AS longest_gap, count(*) / sum(count(*)) OVER () AS record_share
    FROM offsets GROUP BY topic_partition
"""

FEED_LATENESS_SQL = f"""
    WITH kept AS (
        FROM ({TOPIC_TRADES_SQL})
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY {TOPIC_ORDER}) = 1
    ),
    timed AS (
        SELECT symbol, epoch_us(appended_at) // 1000 - epoch_ms(trade_time) AS delay,
            max(epoch_ms(trade_time)) OVER (PARTITION BY symbol ORDER BY {TOPIC_ORDER})
                - epoch_ms(trade_time) AS disorder
        FROM kept
    )
    SELECT symbol, count(*) AS trade_count, avg(delay) AS mean_delay_ms, max(delay) AS max_delay_ms,
        count(*) FILTER (delay > 60000) AS over_minute_count,
        count(*) FILTER (delay > 7 * 86400000) AS over_retention_count,
        count(*) FILTER (disorder > 0) AS out_of_order_count, max(disorder) AS max_disorder_ms
    FROM timed GROUP BY symbol
"""

TRADE_ID_GAPS_SQL = """
    SELECT symbol, lag(trade_id) OVER by_id AS after_id, trade_id AS before_id,
        before_id - after_id - 1 AS missing_count, lag(trade_time) OVER by_id AS after_time,
        trade_time AS before_time
    FROM trades WHERE symbol IS NOT NULL
    WINDOW by_id AS (PARTITION BY symbol ORDER BY trade_id)
    QUALIFY missing_count > 0
"""

CANDLE_GAPS_SQL = """
    SELECT symbol,
        lag(candle_time) OVER (PARTITION BY symbol ORDER BY candle_time) + INTERVAL 1 MINUTE AS gap_start,
        candle_time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS missing_minutes,
        ceil(missing_minutes / 1000)::BIGINT AS request_count
    FROM candles_1m QUALIFY missing_minutes > 0
"""

CANDLE_INTEGRITY_AUDIT_SQL = """
    WITH checked AS (
        SELECT candle_time, symbol,
            (open_price + high_price + low_price + close_price + total_volume + trade_count) IS NULL
                AS missing_value,
            high_price < low_price AS high_below_low,
            open_price < low_price OR open_price > high_price AS open_outside_range,
            close_price < low_price OR close_price > high_price AS close_outside_range,
            vwap < low_price OR vwap > high_price AS vwap_outside_range,
            open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 AS non_positive_price,
            total_volume < 0 AS negative_volume
        FROM candles_1m
    )
    SELECT candle_time, symbol, problem
    FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (candle_time, symbol)) INTO NAME problem VALUE is_broken)
    WHERE is_broken
"""

OFF_MARKET_TRADES_SQL = """
    WITH compared AS (
        SELECT trade_id, t.symbol, trade_time, price, max(candle_time) AS reference_time,
            arg_max(close_price, candle_time) AS reference_close
        FROM trades t JOIN candles_1m c ON c.symbol = t.symbol AND close_price > 0
         AND candle_time BETWEEN trade_time - INTERVAL 60 MINUTES AND trade_time - INTERVAL 1 MINUTE
        GROUP BY ALL
    )
    SELECT *, (price - reference_close) / reference_close * 100 AS deviation_pct
    FROM compared WHERE abs(deviation_pct) > 5
"""

RECONCILE_LIVE_BACKFILL_SQL = f"""
    WITH live AS (
        SELECT symbol, date_trunc('minute', trade_time) AS candle_time, count(*) AS live_count,
            sum(quantity) AS live_volume
        FROM trades WHERE {HAS_SYMBOL_AND_TIME} GROUP BY ALL
    ),
    klines AS (
        SELECT symbol, date_trunc('minute', candle_time) AS candle_time,
            last(trade_count ORDER BY page_no, page_id, kline_no) AS kline_count,
            last(total_volume ORDER BY page_no, page_id, kline_no) AS kline_volume
        FROM ({USABLE_KLINES_SQL}) GROUP BY 1, 2
    ),
    spans AS (SELECT symbol, min(candle_time) AS low, max(candle_time) AS high FROM klines GROUP BY 1)
    SELECT symbol, candle_time, live_count, kline_count, live_volume, kline_volume,
        CASE WHEN kline_count IS NULL THEN 'live_only' WHEN live_count IS NULL THEN 'kline_only'
             WHEN live_count < kline_count THEN 'partial' WHEN live_count = kline_count THEN 'equal'
             ELSE 'excess' END AS status
    FROM (FROM live FULL JOIN klines USING (symbol, candle_time)) JOIN spans USING (symbol)
    WHERE candle_time BETWEEN low AND high
"""
