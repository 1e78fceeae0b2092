"""DuckDB reference SQL for the candle queries."""

from wickline.plans.common_sql import (
    CUTOFF_SQL,
    ROLLUP_MEASURES,
    apply_writes_sql,
    bars_sql,
    build_candles_sql,
    hourly_view_sql,
    hourly_rollup_sql,
    upsert_sql,
    with_history_sql,
)

CANDLES_FROM_TRADES_SQL = build_candles_sql("FROM trades")

MINUTE_BARS_SQL = bars_sql("FROM trades")

WITH_SYMBOL_HISTORY_SQL = with_history_sql(MINUTE_BARS_SQL)

MEAN_VOLUME_SQL = (
    "SELECT symbol, avg(total_volume) AS mean_volume FROM candles_1m GROUP BY symbol"
)

MERGE_CANDLES_SQL = upsert_sql("FROM candles_1m", CANDLES_FROM_TRADES_SQL)

UPSERT_CANDLES_SQL = apply_writes_sql("""
    SELECT *, [0, 0] AS write_no FROM candles_1m
    UNION ALL
    SELECT * EXCLUDE (update_id), [1, update_id] FROM candle_updates
    WHERE candle_time IS NOT NULL AND symbol IS NOT NULL
    """)

REFLAG_HIGH_VOLUME_SQL = """
    WITH judged AS (
        SELECT *, avg(total_volume) OVER (PARTITION BY symbol) AS mean_volume,
            coalesce(total_volume > 2 * mean_volume, false) AS is_spike
        FROM candles_1m
    )
    SELECT candle_time, symbol, total_volume, mean_volume, is_spike AS is_high_volume,
        is_spike IS DISTINCT FROM judged.is_high_volume AS was_changed
    FROM judged
"""

EXPIRE_CANDLES_SQL = f"SELECT * FROM candles_1m WHERE candle_time >= {CUTOFF_SQL}"

HOURLY_CANDLES_SQL = hourly_rollup_sql("FROM candles_1m")

ARCHIVE_EXPIRED_CANDLES_SQL = (
    f"SELECT * FROM ({HOURLY_CANDLES_SQL}) WHERE candle_time < {CUTOFF_SQL}"
)

PUBLISH_HOURLY_VIEW_SQL = hourly_view_sql("FROM candles_1m")

CANDLES_BY_GRAIN_SQL = f"""
    SELECT grain, date_trunc(grain, candle_time) AS period_start, symbol, display_name, icon_url,
        {ROLLUP_MEASURES}
    FROM (SELECT *, unnest(['hour', 'day', 'month', 'year']) AS grain FROM ({HOURLY_CANDLES_SQL}))
    LEFT JOIN symbols USING (symbol)
    GROUP BY ALL
"""

RESAMPLE_TRUE_OHLC_SQL = """
    WITH fanned AS (
        SELECT *, unnest([5, 15, 60, 240, 1440]) AS interval_minutes,
            if(vwap IS NOT NULL AND total_volume > 0, total_volume, NULL) AS weight
        FROM candles_1m
    )
    SELECT interval_minutes,
        to_timestamp(floor(epoch(candle_time) / (60 * interval_minutes)) * 60 * interval_minutes)
            AS bar_time,
        symbol, arg_min(open_price, candle_time) AS open_price, max(high_price) AS high_price,
        min(low_price) AS low_price, arg_max(close_price, candle_time) AS close_price,
        sum(total_volume) AS total_volume, sum(trade_count)::BIGINT AS trade_count,
        sum(vwap * weight) / sum(weight) AS vwap, count(*) AS minute_count
    FROM fanned GROUP BY ALL
"""

FILL_HOURLY_GAPS_SQL = """
    WITH traded AS (
        SELECT symbol, date_trunc('hour', candle_time) AS hour_start,
            arg_max(close_price, candle_time) AS last_close, sum(total_volume) AS volume, true AS is_known
        FROM candles_1m GROUP BY ALL
    ),
    every_hour AS (
        SELECT symbol, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
            AS hour_start
        FROM traded GROUP BY symbol
    )
    SELECT symbol, hour_start,
        last_value(last_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY hour_start) AS close_price,
        coalesce(volume, 0) AS total_volume, is_known IS NULL AS is_filled
    FROM every_hour LEFT JOIN traded USING (symbol, hour_start)
"""
