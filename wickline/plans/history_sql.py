"""DuckDB reference SQL for the historical backfill queries."""

from wickline.plans.common_sql import (
    AS_OF_SQL,
    CUTOFF_SQL,
    JUDGED_PAGES_SQL,
    USABLE_KLINES_SQL,
    json_integer,
    upsert_sql,
    with_history_sql,
)

PLAN_BACKFILL_SQL = f"""
    WITH pages AS (SELECT symbol, unnest(range(ceil(7 * 1440 / 1000)::INT)) AS page FROM symbols)
    SELECT symbol, page::INT AS page_no, epoch_ms({CUTOFF_SQL}) + page * 60000000 AS start_ms,
        least(start_ms + 60000000, epoch_ms({AS_OF_SQL})) AS end_ms,
        '1m' AS kline_interval, 1000 AS row_limit
    FROM pages
"""

PARSE_KLINES_SQL = USABLE_KLINES_SQL

_LATEST_KLINES = f"""
    SELECT * EXCLUDE (page_no, page_id, kline_no) FROM ({USABLE_KLINES_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY symbol, candle_time ORDER BY page_no DESC, page_id DESC, kline_no DESC) = 1
"""

CANDLES_FROM_KLINES_SQL = f"""
    SELECT * EXCLUDE (prev_close, mean_volume),
        (open_price + close_price + high_price + low_price) / 4 AS vwap,
        high_price - low_price AS price_range,
        if(prev_close > 0, round_even((close_price - prev_close) / prev_close * 100, 4), 0)
            AS price_change_pct,
        false AS is_high_volume
    FROM ({with_history_sql(_LATEST_KLINES)})
"""

BACKFILL_RESUME_REPORT_SQL = f"""
    WITH pages AS (
        SELECT symbol, count(*) FILTER (is_used) AS pages_used,
            greatest(count(*) FILTER (NOT is_used) - 1, 0) AS pages_ignored,
            first(fault ORDER BY page_no, page_id) FILTER (NOT is_used) AS fault,
            first({json_integer("(answer -> '$.code')")} ORDER BY page_no, page_id)
                FILTER (NOT is_used) AS error_code,
            first(start_ms ORDER BY page_no, page_id) AS start_ms
        FROM ({JUDGED_PAGES_SQL}) GROUP BY symbol
    ),
    minutes AS (
        SELECT symbol, count(DISTINCT candle_time) AS known, epoch_ms(max(candle_time)) AS last_ms
        FROM ({USABLE_KLINES_SQL}) GROUP BY symbol
    )
    SELECT symbol, pages_used, pages_ignored, coalesce(fault, 'none') AS stop_reason, error_code,
        coalesce(known, 0) AS minute_count, coalesce(last_ms + 1, start_ms) AS resume_ms
    FROM pages LEFT JOIN minutes USING (symbol)
"""


def reflag_sql(candles: str) -> str:
    return f"""
        SELECT * REPLACE (coalesce(
            total_volume > 2 * avg(total_volume) OVER (PARTITION BY symbol), false) AS is_high_volume)
        FROM ({candles})
    """


RUN_BACKFILL_SQL = reflag_sql(upsert_sql("FROM candles_1m", CANDLES_FROM_KLINES_SQL))
