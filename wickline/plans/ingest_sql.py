"""DuckDB reference SQL for the ingestion queries."""

from wickline.plans.common_sql import (
    DECODED_FRAMES_SQL,
    FRAME_TRADES_SQL,
    TOPIC_ORDER,
    TOPIC_TRADES_SQL,
    TRADE_COLUMNS,
    first_per_key_sql,
)

NORMALIZE_TRADES_SQL = FRAME_TRADES_SQL

DECODE_TRADES_SQL = TOPIC_TRADES_SQL

TAKE_MESSAGES_SQL = (
    f"SELECT DISTINCT * FROM ({TOPIC_TRADES_SQL}) ORDER BY {TOPIC_ORDER} LIMIT 500"
)

STREAM_RESUME_SQL = (
    f"SELECT {TRADE_COLUMNS} {first_per_key_sql('trade_id', TOPIC_TRADES_SQL)}"
)

INSERT_IF_ABSENT_SQL = (
    f"SELECT * FROM ({STREAM_RESUME_SQL}) ANTI JOIN trades USING (trade_id)"
)

CONSUME_TRADE_TOPIC_SQL = (
    f"SELECT {TRADE_COLUMNS} FROM trades UNION ALL {INSERT_IF_ABSENT_SQL}"
)

STREAM_INGEST_SQL = f"""
    SELECT {TRADE_COLUMNS} {first_per_key_sql("trade_id", FRAME_TRADES_SQL, "received_at, frame_id")}
"""

APPEND_TRADES_PER_SYMBOL_SQL = f"""
    SELECT {TRADE_COLUMNS}
    FROM ({first_per_key_sql("symbol, trade_id", TOPIC_TRADES_SQL)}) ANTI JOIN trades USING (symbol, trade_id)
"""

QUARANTINE_FRAMES_SQL = f"""
    WITH faults AS (
        SELECT *, json_type(whole) IS DISTINCT FROM 'OBJECT' AS is_broken,
            [key FOR key IN ['t', 's', 'p', 'q', 'T', 'm']
                 IF coalesce(json_type(trade, '$.' || key), 'NULL') = 'NULL'][1] AS absent,
            CASE WHEN trade_id IS NULL THEN 't' WHEN symbol IS NULL THEN 's'
                 WHEN price IS NULL THEN 'p' WHEN quantity IS NULL THEN 'q'
                 WHEN trade_time IS NULL THEN 'T' WHEN is_buyer_maker IS NULL THEN 'm' END AS unread
        FROM ({DECODED_FRAMES_SQL})
    )
    SELECT frame_id, received_at,
        CASE WHEN is_broken THEN 'not_json' WHEN absent IS NOT NULL THEN 'missing_field'
             ELSE 'bad_value' END AS reason,
        if(is_broken, NULL, coalesce(absent, unread)) AS bad_field, frame_text
    FROM faults WHERE unread IS NOT NULL
"""

_PAYLOAD_COLUMNS = """
    symbol AS record_key, trade_id, symbol, price, quantity,
    epoch_us(trade_time) // 1000 AS trade_time, is_buyer_maker
"""

PUBLISH_TRADE_TOPIC_SQL = f"SELECT {_PAYLOAD_COLUMNS} FROM ({FRAME_TRADES_SQL})"

REPLAY_TRADES_TO_TOPIC_SQL = f"SELECT {_PAYLOAD_COLUMNS}, 6 AS member_count FROM trades"

STREAM_BOUNDED_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (ORDER BY {TOPIC_ORDER}) - 1 AS place
        FROM (SELECT DISTINCT * FROM ({TOPIC_TRADES_SQL}))
    )
    SELECT (place // 500 + 1)::INT AS run_no, (place % 500 + 1)::INT AS message_no,
        topic_partition, topic_offset, trade_id, symbol
    FROM numbered WHERE place < 2 * 500
"""
