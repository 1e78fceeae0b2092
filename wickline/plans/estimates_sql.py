"""DuckDB reference SQL for the estimates that have an exact solution."""

from wickline.plans.common_sql import IS_PRICED_TRADE

FIT_PRICE_IMPACT_SQL = f"""
    WITH points AS (
        SELECT symbol, sum(if(is_buyer_maker, -quantity, quantity)) / sum(quantity) AS x,
            10000 * ln(last(price ORDER BY trade_time, trade_id)
                       / first(price ORDER BY trade_time, trade_id)) AS y
        FROM trades WHERE {IS_PRICED_TRADE} AND is_buyer_maker IS NOT NULL
        GROUP BY symbol, date_trunc('minute', trade_time) HAVING count(*) >= 2
    )
    SELECT symbol, count(*) AS minute_count, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
        if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
        if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
    FROM points GROUP BY symbol HAVING count(*) >= 10
"""
