"""DuckDB reference SQL for the trading activity queries."""

from wickline.plans.common_sql import (
    AS_OF_SQL,
    OHLCV_MEASURES,
    HAS_SYMBOL_AND_TIME,
    IS_PRICED_TRADE,
)

TICKER_24H_SQL = f"""
    WITH last_day AS (
        SELECT symbol, {OHLCV_MEASURES}, sum(price * quantity) AS turnover
        FROM trades
        WHERE {IS_PRICED_TRADE} AND trade_time > {AS_OF_SQL} - INTERVAL 24 HOURS AND trade_time <= {AS_OF_SQL}
        GROUP BY symbol
    )
    SELECT symbol, display_name, open_price, high_price, low_price, close_price AS last_price,
        (close_price - open_price) / open_price * 100 AS change_pct, trade_count, total_volume,
        turnover, turnover / sum(turnover) OVER () AS turnover_share
    FROM last_day LEFT JOIN symbols USING (symbol)
"""

TOP_MOVERS_DAILY_SQL = """
    WITH days AS (
        SELECT symbol, date_trunc('day', candle_time) AS day_start,
            arg_min(open_price, candle_time) AS open_price, arg_max(close_price, candle_time) AS close_price
        FROM candles_1m WHERE open_price > 0 AND close_price > 0 GROUP BY ALL
    ),
    moves AS (SELECT *, (close_price - open_price) / open_price * 100 AS change_pct FROM days)
    SELECT day_start, if(change_pct > 0, 'up', 'down') AS direction,
        row_number() OVER (PARTITION BY day_start, direction ORDER BY abs(change_pct) DESC, symbol)::INT
            AS mover_rank,
        symbol, display_name, open_price, close_price, change_pct
    FROM moves LEFT JOIN symbols USING (symbol) WHERE change_pct <> 0 QUALIFY mover_rank <= 5
"""

MARKET_INDEX_SQL = """
    WITH hourly AS (
        SELECT symbol, date_trunc('hour', candle_time) AS hour_start,
            arg_max(close_price, candle_time) AS price, sum(close_price * total_volume) AS turnover
        FROM candles_1m WHERE close_price > 0 AND total_volume > 0 GROUP BY ALL
    ),
    steps AS (
        SELECT b.hour_start, count(*) AS member_count, count(*) FILTER (b.price > a.price) AS rising_count,
            count(*) FILTER (b.price < a.price) AS falling_count,
            sum((b.price / a.price - 1) * a.turnover) / sum(a.turnover) AS index_return
        FROM hourly a JOIN hourly b ON a.symbol = b.symbol AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
        GROUP BY ALL
    )
    SELECT *, 100 * product(1 + index_return) OVER (ORDER BY hour_start) AS index_level FROM steps
"""

TAKER_FLOW_SQL = f"""
    WITH hourly AS (
        SELECT symbol, date_trunc('hour', trade_time) AS hour_start,
            sum(if(is_buyer_maker, 0, quantity)) AS buy_volume,
            sum(if(is_buyer_maker, quantity, 0)) AS sell_volume
        FROM trades WHERE {HAS_SYMBOL_AND_TIME} AND is_buyer_maker IS NOT NULL AND quantity > 0 GROUP BY ALL
    )
    SELECT *, (buy_volume - sell_volume) / (buy_volume + sell_volume) AS imbalance,
        sum(buy_volume - sell_volume) OVER (PARTITION BY symbol ORDER BY hour_start) AS cumulative_delta
    FROM hourly
"""

RUNNING_VWAP_SQL = f"""
    SELECT trade_id, symbol, trade_time, price, sum(quantity) OVER so_far AS running_volume,
        sum(price * quantity) OVER so_far / running_volume AS running_vwap
    FROM trades WHERE {IS_PRICED_TRADE}
    WINDOW so_far AS (PARTITION BY symbol, date_trunc('day', trade_time) ORDER BY trade_time, trade_id)
"""

LARGEST_TAKER_ORDERS_SQL = f"""
    WITH taker_orders AS (
        SELECT symbol, trade_time, if(is_buyer_maker, 'sell', 'buy') AS side,
            min(trade_id) AS first_trade_id, count(*) AS fill_count, sum(quantity) AS total_volume,
            sum(price * quantity) AS turnover, min(price) AS low_price, max(price) AS high_price
        FROM trades WHERE {IS_PRICED_TRADE} AND is_buyer_maker IS NOT NULL GROUP BY ALL
    )
    SELECT symbol,
        row_number() OVER (PARTITION BY symbol ORDER BY turnover DESC, first_trade_id)::INT AS order_rank,
        * EXCLUDE (symbol)
    FROM taker_orders QUALIFY order_rank <= 10
"""

VOLUME_PROFILE_SQL = f"""
    WITH levels AS (
        SELECT symbol, date_trunc('day', trade_time) AS day_start,
            floor(1000 * ln(price))::BIGINT AS price_level, count(*) AS trade_count,
            sum(quantity) AS total_volume
        FROM trades WHERE {IS_PRICED_TRADE} GROUP BY ALL
    ),
    days AS (
        SELECT symbol, day_start, sum(total_volume) AS whole, max(total_volume) AS most
        FROM levels GROUP BY ALL
    )
    SELECT levels.*, total_volume / whole AS volume_share,
        price_level = min(price_level) FILTER (total_volume >= most * (1 - 1e-9))
            OVER (PARTITION BY symbol, day_start) AS is_peak
    FROM levels JOIN days USING (symbol, day_start)
"""

TICK_BARS_SQL = f"""
    WITH numbered AS (
        SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY trade_time, trade_id) - 1) // 100 AS bar_no
        FROM trades WHERE {IS_PRICED_TRADE}
    )
    SELECT symbol, bar_no, min(trade_time) AS start_time, max(trade_time) AS end_time, {OHLCV_MEASURES},
        sum(price * quantity) / sum(quantity) AS vwap
    FROM numbered GROUP BY ALL
"""

INTRADAY_SEASONALITY_SQL = """
    WITH used AS (
        SELECT *, avg(total_volume) OVER (PARTITION BY symbol) AS overall
        FROM candles_1m WHERE total_volume >= 0
    )
    SELECT symbol, hour(candle_time)::INT AS hour_of_day, count(*) AS candle_count,
        avg(total_volume) AS mean_volume, median(total_volume) AS median_volume,
        avg(total_volume) / nullif(max(overall), 0) AS relative_volume,
        count(*) FILTER (is_high_volume) / count(*) AS spike_share
    FROM used GROUP BY ALL
"""

SPIKE_EPISODES_SQL = """
    WITH flagged AS (
        SELECT *, candle_time - to_minutes(row_number() OVER (PARTITION BY symbol ORDER BY candle_time))
            AS episode
        FROM candles_1m WHERE is_high_volume
    ),
    episodes AS (
        SELECT symbol, min(candle_time) AS start_time, max(candle_time) AS end_time,
            count(*) AS minute_count, sum(total_volume) AS total_volume, max(total_volume) AS peak_volume,
            first(open_price ORDER BY candle_time) AS opened, last(close_price ORDER BY candle_time) AS closed
        FROM flagged GROUP BY symbol, episode
    )
    SELECT * EXCLUDE (opened, closed), if(opened > 0, (closed - opened) / opened * 100, NULL) AS change_pct
    FROM episodes
"""

TRAILING_VOLUME_SPIKES_SQL = """
    SELECT symbol, candle_time, total_volume, count(total_volume) OVER day_before AS baseline_count,
        avg(total_volume) OVER day_before AS baseline_volume,
        coalesce(total_volume > 2 * baseline_volume, false) AS is_spike
    FROM candles_1m
    WINDOW day_before AS (PARTITION BY symbol ORDER BY candle_time
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

MARKET_WIDE_SPIKES_SQL = """
    WITH valued AS (SELECT *, close_price * total_volume AS turnover FROM candles_1m)
    SELECT candle_time, count(*) AS symbol_count, count(*) FILTER (is_high_volume) AS spike_count,
        spike_count / symbol_count AS spike_share,
        first(symbol ORDER BY turnover DESC NULLS LAST, symbol) FILTER (is_high_volume) AS lead_symbol,
        max(turnover) FILTER (is_high_volume) AS lead_turnover
    FROM valued GROUP BY candle_time HAVING spike_count >= 3 AND 4 * spike_count >= symbol_count
"""

SPIKE_FORWARD_RETURNS_SQL = """
    WITH used AS (FROM candles_1m WHERE close_price > 0),
    pairs AS (
        SELECT a.symbol, horizon_minutes, coalesce(a.is_high_volume, false) AS is_high_volume,
            (b.close_price - a.close_price) / a.close_price * 100 AS change
        FROM (SELECT *, unnest([1, 5, 15, 60]) AS horizon_minutes FROM used) a
        JOIN used b ON b.symbol = a.symbol AND b.candle_time = a.candle_time + to_minutes(horizon_minutes)
    )
    SELECT symbol, horizon_minutes, is_high_volume, count(*) AS pair_count, avg(change) AS mean_return_pct,
        avg(abs(change)) AS mean_abs_return_pct, count(*) FILTER (change > 0) / count(*) AS up_share
    FROM pairs GROUP BY ALL
"""

SPIKE_FREE_BASELINE_SQL = """
    WITH RECURSIVE volumes AS (SELECT symbol, total_volume AS volume FROM candles_1m WHERE total_volume > 0),
    clipping AS (
        SELECT symbol, 0 AS round_count, count(*) AS kept_count, avg(volume) AS mean,
            stddev_pop(volume) AS deviation, min(volume) AS low, max(volume) AS high
        FROM volumes GROUP BY symbol
        UNION ALL
        SELECT symbol, round_count + 1, count(*), avg(volume), stddev_pop(volume), min(volume), max(volume)
        FROM clipping JOIN volumes USING (symbol)
        WHERE low < high AND high > mean + 3 * deviation AND volume <= mean + 3 * deviation
        GROUP BY symbol, round_count
    ),
    settled AS (FROM clipping QUALIFY round_count = max(round_count) OVER (PARTITION BY symbol))
    SELECT symbol, count(*) AS candle_count, kept_count, round_count, avg(volume) AS plain_mean,
        mean AS baseline_volume, count(*) FILTER (volume > 2 * mean) AS spike_count
    FROM settled JOIN volumes USING (symbol) GROUP BY ALL
"""
