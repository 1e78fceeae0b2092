"""DuckDB SQL reference queries for the store operations."""

from wickline.plans.candles_sql import (
    ARCHIVE_EXPIRED_CANDLES_SQL,
    EXPIRE_CANDLES_SQL,
    UPSERT_CANDLES_SQL,
)
from wickline.plans.common_sql import (
    AS_OF_SQL,
    CUTOFF_SQL,
    FRAME_TRADES_SQL,
    JUDGED_PAGES_SQL,
    ROLLUP_MEASURES,
    TOPIC_TRADES_SQL,
    TRADE_COLUMNS,
    build_candles_sql,
    first_per_key_sql,
    hourly_view_sql,
    hourly_rollup_sql,
    upsert_sql,
)
from wickline.plans.history_sql import CANDLES_FROM_KLINES_SQL, reflag_sql
from wickline.plans.ingest_sql import STREAM_INGEST_SQL

INIT_MARKET_STORE_SQL = """
    SELECT symbol, display_name, icon_url FROM symbols
    UNION ALL
    SELECT symbol, first(display_name ORDER BY listing_id), NULL
    FROM symbol_listings ANTI JOIN symbols USING (symbol)
    WHERE length(symbol) <= 20 AND coalesce(length(display_name), 0) <= 50
    GROUP BY symbol
"""

EXPIRE_TRADES_SQL = (
    f"SELECT * FROM trades WHERE trade_time IS NULL OR trade_time >= {CUTOFF_SQL}"
)

RUN_REFRESH_SQL = upsert_sql(EXPIRE_CANDLES_SQL, build_candles_sql(EXPIRE_TRADES_SQL))

SERVE_DASHBOARD_HOURS_SQL = hourly_view_sql(UPSERT_CANDLES_SQL)

SERVE_ARCHIVED_HISTORY_SQL = f"""
    WITH archive AS ({ARCHIVE_EXPIRED_CANDLES_SQL}),
    history AS (
        FROM archive UNION ALL FROM ({hourly_rollup_sql(RUN_REFRESH_SQL)}) ANTI JOIN archive USING (candle_time, symbol)
    )
    SELECT grain, date_trunc(grain, candle_time) AS period_start, symbol, display_name, icon_url,
        {ROLLUP_MEASURES}, count(*) AS hour_count
    FROM (SELECT *, unnest(['hour', 'day', 'month', 'year']) AS grain FROM history)
    LEFT JOIN symbols USING (symbol)
    GROUP BY ALL
"""

_WATCHED_FRAMES = f"""
    FROM ({FRAME_TRADES_SQL})
    WHERE trade_time >= {CUTOFF_SQL} AND upper(symbol) IN (SELECT upper(symbol) FROM watchlist WHERE feed = 'live')
"""

_LIVE_TRADES = f"""
    WITH kept AS ({EXPIRE_TRADES_SQL})
    FROM kept
    UNION ALL
    SELECT {TRADE_COLUMNS}
    FROM ({first_per_key_sql("trade_id", _WATCHED_FRAMES, "received_at, frame_id")}) ANTI JOIN kept USING (trade_id)
"""

# A new candle's open price depends on which trades the refresh saw first while running concurrently with ingestion.
LIVE_CANDLES_WITHOUT_OPEN_SQL = f"""
    SELECT * EXCLUDE (open_price) FROM ({upsert_sql(EXPIRE_CANDLES_SQL, build_candles_sql(_LIVE_TRADES))})
"""

RUN_MARKET_CYCLE_SQL = hourly_view_sql(
    upsert_sql(
        f"FROM ({reflag_sql(CANDLES_FROM_KLINES_SQL)}) WHERE candle_time >= {CUTOFF_SQL}",
        build_candles_sql(
            f"FROM ({STREAM_INGEST_SQL}) WHERE trade_time >= {CUTOFF_SQL}"
        ),
    )
)


def _turn(cycle: int, since: str, as_of: str) -> str:
    """Build the trade and candle CTEs for one consume-and-refresh cycle from the previous cycle's CTEs."""
    cutoff = f"{as_of} - INTERVAL 7 DAYS"
    incoming_trades = (
        f"FROM topic WHERE appended_at > {since} AND appended_at <= {as_of}"
    )
    retained_candles = f"FROM candles_{cycle - 1} WHERE candle_time >= {cutoff}"
    return f"""
        trades_{cycle} AS (
            FROM (
                FROM trades_{cycle - 1}
                UNION ALL
                SELECT {TRADE_COLUMNS}
                FROM ({first_per_key_sql("trade_id", incoming_trades)}) ANTI JOIN trades_{cycle - 1} USING (trade_id)
            ) WHERE trade_time >= {cutoff}
        ),
        candles_{cycle} AS ({upsert_sql(retained_candles, build_candles_sql(f"FROM trades_{cycle}"))})
    """


_FIRST_TURN, _SECOND_TURN = (f"({AS_OF_SQL} - INTERVAL {days} DAYS)" for days in (6, 3))

RUN_SCHEDULED_REFRESHES_SQL = f"""
    WITH topic AS MATERIALIZED ({TOPIC_TRADES_SQL}),
    trades_0 AS (SELECT {TRADE_COLUMNS} FROM topic WHERE false),
    candles_0 AS ({build_candles_sql("FROM trades_0")}),
    {_turn(1, "TIMESTAMPTZ '-infinity'", _FIRST_TURN)},
    {_turn(2, _FIRST_TURN, _SECOND_TURN)},
    {_turn(3, _SECOND_TURN, AS_OF_SQL)}
    SELECT * FROM candles_3
"""

RUN_METRICS_SQL = f"""
    SELECT 'frames_published' AS step, '*' AS scope, count(*) AS row_count FROM ({FRAME_TRADES_SQL})
    UNION ALL SELECT 'records_consumed', '*', count(*) FROM ({TOPIC_TRADES_SQL})
    UNION ALL SELECT 'trades_expired', '*', count(*) FROM trades WHERE trade_time < {CUTOFF_SQL}
    UNION ALL SELECT 'candles_expired', '*', count(*) FROM candles_1m WHERE candle_time < {CUTOFF_SQL}
    UNION ALL SELECT 'candles_upserted', '*', count(*) FROM ({build_candles_sql(EXPIRE_TRADES_SQL)})
    UNION ALL
    SELECT 'klines_fetched', symbol, sum(if(is_used, json_array_length(answer), 0))::BIGINT
    FROM ({JUDGED_PAGES_SQL}) GROUP BY symbol
"""

SCAN_TRADE_RANGE_SQL = """
    SELECT * FROM trades
    WHERE trade_time >= TIMESTAMPTZ '2024-12-31 18:00:00+00'
      AND trade_time < TIMESTAMPTZ '2025-01-02 06:00:00+00'
      AND symbol IN (SELECT symbol FROM watchlist WHERE feed = 'history')
"""

FILTER_SYMBOLS_SQL = (
    "SELECT * FROM trades WHERE upper(symbol) IN (SELECT upper(symbol) FROM watchlist)"
)

ENRICH_SYMBOLS_SQL = """
    SELECT candle_time, symbol, display_name, icon_url, candles_1m.* EXCLUDE (candle_time, symbol)
    FROM candles_1m LEFT JOIN symbols USING (symbol)
"""

SYMBOL_COVERAGE_SQL = """
    WITH known AS (
        SELECT symbol FROM symbols UNION SELECT symbol FROM trades UNION SELECT symbol FROM candles_1m
    ),
    traded AS (SELECT symbol, count(*) AS n, max(trade_time) AS latest FROM trades GROUP BY symbol),
    charted AS (
        SELECT symbol, count(*) AS n, max(candle_time) AS latest, avg(total_volume) AS mean_volume
        FROM candles_1m GROUP BY symbol
    )
    SELECT known.symbol, display_name, icon_url, symbols.symbol IS NOT NULL AS is_listed,
        coalesce(traded.n, 0) AS trade_count, coalesce(charted.n, 0) AS candle_count,
        traded.latest AS last_trade_time, charted.latest AS last_candle_time, mean_volume
    FROM known LEFT JOIN symbols USING (symbol) LEFT JOIN traded USING (symbol)
    LEFT JOIN charted USING (symbol)
    WHERE known.symbol IS NOT NULL
"""

EXPORT_DASHBOARD_DATABASE_SQL = """
    SELECT candles_1m.*, display_name FROM candles_1m LEFT JOIN symbols USING (symbol)
"""
