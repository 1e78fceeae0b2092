"""Append-only minute bars, emitted once when final, for consumers that can't handle updates.

A minute closes based on the topic's append time. A Spark watermark advances only between batches, so the records
it drops would depend on batch boundaries. Here lateness is determined per record, from its trade time and append
time. Every valid record is stored, either as counted or as late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wickline.functions.clock import (
    EPOCH,
    MINUTE,
    RETENTION_DAYS,
    collect_timestamp,
    lookback_cutoff,
    shift,
    time_bucket,
)
from wickline.functions.measures import ohlcv
from wickline.operators.keyed import first_by
from wickline.operators.messages import filter_accepted, decode_records
from wickline.schemas import (
    CANDLE_KEY,
    OHLCV,
    TIMESTAMP,
    TOPIC_ARRIVAL_ORDER,
    TOPIC_POSITION,
    TRADES,
    schema,
)
from wickline.sources.store import MarketStore
from wickline.sources.table import TableSpec
from wickline.streaming.runner import NO_LIMITS, RunLimits, run_feed

_RECORD_SCHEMA = schema(TOPIC_POSITION, TRADES)
CLOSED_BARS = TableSpec("closed_bars", OHLCV, CANDLE_KEY, time="candle_time")
LATE_RECORDS = TableSpec(
    "late_records", _RECORD_SCHEMA, key=TOPIC_ARRIVAL_ORDER, time="appended_at"
)
COUNTED_RECORDS = TableSpec(
    "counted_records",
    _RECORD_SCHEMA,
    key=("trade_time", *TOPIC_ARRIVAL_ORDER),
    time="trade_time",
)
# Single-row table: all minutes before this one are closed.
FIRST_OPEN_MINUTE = TableSpec(
    "first_open_minute", schema(minute=TIMESTAMP), key=("minute",)
)


def emit_closed_bars(
    records: DataFrame,
    store: MarketStore,
    limits: RunLimits = NO_LIMITS,
    wait: timedelta = 10 * MINUTE,
) -> dict[str, int]:
    """Append each minute's bar to ``closed_bars`` once ``wait`` has elapsed since the end of that minute.

    Records appended after this grace period go to ``late_records``, as do records that only become visible after
    their minute has closed. On-time duplicates of a trade are counted once.
    """
    bars_table, late_table, counted_table, progress_table = map(
        store.table, (CLOSED_BARS, LATE_RECORDS, COUNTED_RECORDS, FIRST_OPEN_MINUTE)
    )
    minute = time_bucket("trade_time", MINUTE)
    lateness_cutoff = time_bucket(
        shift("appended_at", -wait - timedelta(microseconds=1)), MINUTE
    )

    def process_batch(decoded: DataFrame) -> dict[str, int]:
        prev_open_minute = (
            EPOCH
            if progress_table.is_blank()
            else collect_timestamp(progress_table.read(), F.max("minute"))
        )
        open_minute = (
            collect_timestamp(decoded, F.max(lateness_cutoff)) or prev_open_minute
        )
        trades = filter_accepted(decoded).select(_RECORD_SCHEMA.names)
        on_time = trades.filter(minute >= lateness_cutoff)
        late = trades.filter(minute < lateness_cutoff)
        if (
            uncounted := counted_table.absent(on_time.filter(minute < prev_open_minute))
        ) is not None:
            late = late.unionByName(uncounted)
        counts = {"records_late": late_table.insert_absent(late)}
        counted_table.insert_absent(on_time.filter(minute >= prev_open_minute))
        if open_minute > prev_open_minute:
            finalized = counted_table.read(prev_open_minute, open_minute).withColumn(
                "candle_time", minute
            )
            deduplicated = first_by(
                finalized, [*CANDLE_KEY, "trade_id"], TOPIC_ARRIVAL_ORDER
            )
            counts["bars_closed"] = bars_table.insert_absent(
                deduplicated.groupBy(*CANDLE_KEY).agg(*ohlcv())
            )
            progress_table.replace(
                progress_table.read(),
                store.spark.range(1).select(lit(open_minute).alias("minute")),
            )
            counted_table.delete_before(
                lookback_cutoff(prev_open_minute, RETENTION_DAYS).replace(
                    hour=0, minute=0
                )
            )
        return counts

    totals = run_feed(
        records,
        decode_records,
        TOPIC_ARRIVAL_ORDER,
        process_batch,
        store.checkpoint(CLOSED_BARS.name),
        limits,
    )
    return {"bars_closed": 0, "records_late": 0} | totals
