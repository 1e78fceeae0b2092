"""DuckDB SQL reference queries for price series. Recursive CTEs evaluate recurrences row by row."""

_CLOSES_CTE = """
    closes AS MATERIALIZED (
        SELECT symbol, candle_time, close_price,
            row_number() OVER (PARTITION BY symbol ORDER BY candle_time) AS n
        FROM candles_1m WHERE close_price > 0
    )
"""

_RETURNS_CTE = f"""
    {_CLOSES_CTE},
    minute_returns AS (
        SELECT b.symbol, b.candle_time, ln(b.close_price / a.close_price) AS r
        FROM closes a JOIN closes b
          ON a.symbol = b.symbol AND b.candle_time = a.candle_time + INTERVAL 1 MINUTE
    )
"""

MOVING_AVERAGE_BANDS_SQL = f"""
    WITH {_CLOSES_CTE}
    SELECT symbol, candle_time, close_price, if(n >= 20, avg(close_price) OVER span, NULL) AS moving_average,
        moving_average + 2 * stddev_pop(close_price) OVER span AS upper_band,
        moving_average - 2 * stddev_pop(close_price) OVER span AS lower_band
    FROM closes WINDOW span AS (PARTITION BY symbol ORDER BY n ROWS 19 PRECEDING)
"""

EMA_MACD_SQL = f"""
    WITH RECURSIVE {_CLOSES_CTE},
    walk AS (
        SELECT symbol, n, candle_time, close_price AS ema_12, close_price AS ema_26, 0::DOUBLE AS macd_signal
        FROM closes WHERE n = 1
        UNION ALL
        SELECT c.symbol, c.n, c.candle_time, ema_12 + 2 / 13 * (close_price - ema_12) AS fast,
            ema_26 + 2 / 27 * (close_price - ema_26) AS slow,
            macd_signal + 2 / 10 * (fast - slow - macd_signal)
        FROM walk JOIN closes c ON c.symbol = walk.symbol AND c.n = walk.n + 1
    )
    SELECT symbol, candle_time, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM walk
"""

RELATIVE_STRENGTH_SQL = f"""
    WITH RECURSIVE {_CLOSES_CTE},
    walk AS (
        SELECT *, 0::DOUBLE AS gain, 0::DOUBLE AS loss FROM closes WHERE n = 1
        UNION ALL
        SELECT c.*, (if(c.n > 15, 13, 14) * gain + greatest(c.close_price - walk.close_price, 0)) / 14,
            (if(c.n > 15, 13, 14) * loss + greatest(walk.close_price - c.close_price, 0)) / 14
        FROM walk JOIN closes c ON c.symbol = walk.symbol AND c.n = walk.n + 1
    )
    SELECT symbol, candle_time,
        CASE WHEN n < 15 THEN NULL WHEN gain + loss = 0 THEN 50 ELSE 100 * gain / (gain + loss) END AS rsi
    FROM walk
"""

REALIZED_VOLATILITY_SQL = f"""
    WITH {_RETURNS_CTE}
    SELECT symbol, date_trunc('day', candle_time) AS day_start, count(*) AS return_count,
        sqrt(sum(r * r)) AS volatility, min(r) AS worst_return,
        list(r ORDER BY r)[ceil(count(*) / 20)::INT] AS tail_return
    FROM minute_returns GROUP BY 1, 2
"""

MAX_DRAWDOWN_SQL = f"""
    WITH {_CLOSES_CTE},
    falls AS (
        SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY n) AS peak_price,
            (peak_price - close_price) / peak_price * 100 AS drawdown_pct
        FROM closes
    ),
    deepest AS (FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown_pct DESC, n) = 1)
    SELECT symbol, drawdown_pct, min(c.candle_time) FILTER (c.close_price = peak_price) AS peak_time,
        peak_price, d.candle_time AS trough_time, d.close_price AS trough_price,
        min(c.candle_time) FILTER (c.n > d.n AND c.close_price >= peak_price) AS recovery_time
    FROM deepest d JOIN closes c USING (symbol) GROUP BY ALL
"""

PRICE_SWINGS_SQL = f"""
    WITH RECURSIVE {_CLOSES_CTE},
    walk AS (
        SELECT symbol, n, candle_time, false AS turned, true AS rising,
            {{'at': candle_time, 'price': close_price}} AS extreme, extreme AS left_behind
        FROM closes WHERE n = 1
        UNION ALL
        SELECT c.symbol, c.n, c.candle_time,
            if(rising, close_price <= 0.99 * extreme.price, close_price >= 1.01 * extreme.price) AS turns,
            rising <> turns,
            if(turns OR if(rising, close_price > extreme.price, close_price < extreme.price),
               {{'at': c.candle_time, 'price': close_price}}, extreme),
            extreme
        FROM walk JOIN closes c ON c.symbol = walk.symbol AND c.n = walk.n + 1
    )
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY n) AS swing_no,
        if(rising, 'trough', 'peak') AS kind, left_behind['at'] AS turn_time,
        left_behind.price AS turn_price, candle_time AS confirmed_time
    FROM walk WHERE turned
"""

RETURN_CORRELATIONS_SQL = f"""
    WITH {_RETURNS_CTE}
    SELECT a.symbol, b.symbol AS benchmark, count(*) AS minute_count,
        if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation,
        if(min(b.r) < max(b.r), regr_slope(a.r, b.r), NULL) AS beta
    FROM minute_returns a JOIN minute_returns b ON a.candle_time = b.candle_time AND a.symbol <> b.symbol
    WHERE b.symbol IN (SELECT symbol FROM watchlist WHERE feed = 'history')
    GROUP BY 1, 2 HAVING count(*) >= 10
"""

COMOVEMENT_GROUPS_SQL = f"""
    WITH RECURSIVE strong AS (
        FROM ({RETURN_CORRELATIONS_SQL}) WHERE minute_count >= 30 AND correlation >= 0.6
    ),
    links AS MATERIALIZED (
        SELECT symbol, benchmark AS peer FROM strong UNION SELECT benchmark, symbol FROM strong
    ),
    reached AS (
        SELECT DISTINCT symbol, symbol AS member FROM candles_1m
        UNION
        SELECT reached.symbol, peer FROM reached JOIN links ON links.symbol = member
    )
    SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS link_count
    FROM reached GROUP BY symbol
"""

_RULE_WINDOW = "WINDOW rule AS (PARTITION BY symbol, fast_span, slow_span ORDER BY n)"

BACKTEST_TREND_RULES_SQL = f"""
    WITH {_CLOSES_CTE},
    fast AS (SELECT *, unnest([5, 10, 20]) AS fast_span FROM closes),
    rules AS (SELECT *, unnest([30, 60, 120]) AS slow_span FROM fast),
    signals AS (
        SELECT *, n >= slow_span AND avg(close_price) OVER (rule ROWS fast_span - 1 PRECEDING)
            > avg(close_price) OVER (rule ROWS slow_span - 1 PRECEDING) * (1 + 1e-9) AS is_on
        FROM rules {_RULE_WINDOW}
    ),
    steps AS (
        SELECT *, lag(is_on, 1, false) OVER rule <> lag(is_on, 2, false) OVER rule AS is_order,
            if(lag(is_on, 2, false) OVER rule, close_price / lag(close_price) OVER rule, 1) AS gain
        FROM signals {_RULE_WINDOW}
    ),
    valued AS (SELECT *, product(gain * if(is_order, 0.999, 1)) OVER rule AS equity FROM steps {_RULE_WINDOW}),
    fallen AS (SELECT *, 1 - equity / max(equity) OVER rule AS fall FROM valued {_RULE_WINDOW})
    SELECT symbol, fast_span, slow_span, count(*) FILTER (is_order) AS order_count, arg_max(equity, n) AS final_equity,
        max(fall) AS max_drawdown, arg_max(close_price, n) / arg_min(close_price, n) AS hold_equity
    FROM fallen GROUP BY ALL
"""
