"""Check that every trade in the raw feed reached the topic on time.

A stream-stream join would pair every duplicate of a trade with every other and withhold frames that
are still unmatched at the end. Instead, both streams are unioned into one event series per trade, in
which each frame looks up the next record. Both are persisted, so either may be read in any order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, unix_micros, when

from wickline.functions.clock import (
    MILLISECOND,
    MINUTE,
    collect_timestamp,
    micros,
    shift,
)
from wickline.operators.keyed import KeySet
from wickline.operators.messages import filter_accepted, decode_frames, decode_records
from wickline.operators.series import with_bounded_windows
from wickline.schemas import LONG, STRING, TIMESTAMP, schema
from wickline.scratch import cached
from wickline.sources.store import MarketStore
from wickline.sources.table import MUTABLE_PARTITION_HOURS, TableSpec
from wickline.streaming.runner import NO_LIMITS, RunLimits, run_stream

_RECORD_SCHEMA = schema(trade_id=LONG, symbol=STRING, seen_at=TIMESTAMP)
# An event is a frame or, if frame_id is null, a topic record.
_EVENT_SCHEMA = schema(schema(frame_id=LONG), _RECORD_SCHEMA)
DELIVERIES = TableSpec(
    "deliveries",
    schema(_EVENT_SCHEMA, published_at=TIMESTAMP),
    ("seen_at", "frame_id"),
    time="seen_at",
    hours=MUTABLE_PARTITION_HOURS,
)
SEEN_RECORDS = TableSpec(
    "seen_records",
    _RECORD_SCHEMA,
    key=("seen_at", "trade_id", "symbol"),
    time="seen_at",
)


def check_delivery(
    frames: DataFrame,
    records: DataFrame,
    store: MarketStore,
    limits: RunLimits = NO_LIMITS,
    max_delay: timedelta = 10 * MINUTE,
) -> dict[str, int]:
    """Upsert each frame into ``deliveries``, matched to the first record of its trade within ``max_delay``.

    A batch re-evaluates only the stored frames of its own trades, and reads only the days it spans.
    """
    deliveries = store.table(DELIVERIES)
    seen_records = store.table(SEEN_RECORDS)
    frame_events = filter_accepted(decode_frames(frames)).withColumnRenamed(
        "received_at", "seen_at"
    )
    record_events = filter_accepted(decode_records(records)).withColumns(
        {"frame_id": lit(None).cast("long"), "seen_at": col("appended_at")}
    )

    def process_batch(batch: DataFrame, _: int) -> dict[str, int]:
        with cached(batch):
            min_seen_at, max_seen_at = (
                collect_timestamp(batch, agg_fn("seen_at")) for agg_fn in (F.min, F.max)
            )
            if min_seen_at is None:
                return {}
            time_range = min_seen_at - max_delay, max_seen_at + max_delay + MILLISECOND
            stored = deliveries.read(*time_range).unionByName(
                seen_records.read(*time_range), allowMissingColumns=True
            )
            matching = (
                KeySet.of(batch, ["trade_id", "symbol"])
                .find_in(stored)
                .select(_EVENT_SCHEMA.names)
            )
            with cached(batch.union(matching).distinct()) as events:
                upserted_count = deliveries.upsert(match_deliveries(events, max_delay))
            seen_records.insert_absent(batch.filter(col("frame_id").isNull()))
        return {"frames_judged": upserted_count}

    event_stream = frame_events.select(_EVENT_SCHEMA.names).unionByName(
        record_events.select(_EVENT_SCHEMA.names)
    )
    return run_stream(
        event_stream, process_batch, store.checkpoint(DELIVERIES.name), limits
    )


def match_deliveries(events: DataFrame, max_delay: timedelta) -> DataFrame:
    """Add ``published_at`` to each frame: the time its trade next reached the topic, if within ``max_delay``.

    Events with the same trade and timestamp are aggregated first. They are then scanned in descending
    time order, in slices, so that the next record's time is a running minimum.
    """
    is_frame = col("frame_id").isNotNull()
    event_key = ["trade_id", "symbol", "seen_at"]
    next_record_time = F.min(when(col("has_record"), col("seen_at")))
    grouped_events = events.groupBy(event_key).agg(
        bool_or(~is_frame).alias("has_record"), count("frame_id").alias("frames")
    )
    with_publish_time = with_bounded_windows(
        grouped_events,
        -unix_micros("seen_at"),
        lambda window: {"published_at": next_record_time.over(window)},
        keys=["trade_id", "symbol"],
        width=6 * micros(max_delay),
        behind=micros(max_delay),
    )
    on_time = with_publish_time.filter(
        (col("frames") > 0) & (col("published_at") <= shift("seen_at", max_delay))
    )
    return events.filter(is_frame).join(
        on_time.select(*event_key, "published_at"), event_key, "left"
    )


def build_delivery_report(store: MarketStore) -> DataFrame:
    """Return the delivery status of every valid frame so far. Frames still awaiting a record count as undelivered."""
    is_delivered = col("published_at").isNotNull().alias("is_delivered")
    return (
        store.table(DELIVERIES)
        .read()
        .select("frame_id", "trade_id", "symbol", "published_at", is_delivered)
    )
