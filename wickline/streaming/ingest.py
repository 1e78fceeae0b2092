"""Live ingestion from the raw feed into the trade table, either through the topic or directly.

Deduplication keeps the first copy of a trade to arrive and never overwrites a stored trade. Messages
are processed in arrival order, so the result doesn't depend on batch boundaries.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from wickline.operators.messages import (
    filter_accepted,
    decode_frames,
    decode_records,
    encode_records,
    filter_rejected,
)
from wickline.operators.selections import retained
from wickline.operators.series import MAX_SLICE_ROWS, TRADE_SLICES, Series
from wickline.operators.symbols import filter_symbols
from wickline.schemas import (
    FRAME_ARRIVAL_ORDER,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    TOPIC_ARRIVAL_ORDER,
    TRADE_TOPIC,
    schema,
)
from wickline.sources.store import MarketStore
from wickline.sources.table import TableSpec
from wickline.sources.topic import Topic
from wickline.streaming.runner import NO_LIMITS, TRIAL_RUN, Counts, RunLimits, run_feed

_RECORD_KEY = ("topic_offset", "topic_partition")

REJECTED_FRAMES = TableSpec(
    "rejected_frames",
    schema(
        frame_id=LONG,
        received_at=TIMESTAMP,
        reason=STRING,
        bad_field=STRING,
        frame_text=STRING,
    ),
    key=FRAME_ARRIVAL_ORDER,
)
REJECTED_RECORDS = TableSpec(
    "rejected_records",
    schema(TRADE_TOPIC, reason=STRING, bad_field=STRING),
    key=TOPIC_ARRIVAL_ORDER,
)
CONSUMED_RECORDS = TableSpec(
    "taken_records",
    schema(
        run_no=INT,
        message_no=INT,
        topic_partition=LONG,
        topic_offset=LONG,
        trade_id=LONG,
        symbol=STRING,
    ),
    key=_RECORD_KEY,
)

# In a folder-backed topic, the live feed is a single partition (any number of files) that uses the frame id
# as the offset. Records therefore preserve the arrival order of their frames.
LIVE_PARTITION = 0


def publish_trades(
    frames: DataFrame,
    topic: Topic,
    store: MarketStore,
    limits: RunLimits = NO_LIMITS,
    symbols: DataFrame | None = None,
) -> dict[str, int]:
    """Run the producer: publish one record per valid frame and quarantine invalid frames.

    If ``symbols`` is given, only their trades are published. The store holds the quarantine table and the checkpoint.
    """
    position_columns = {
        "topic_partition": lit(LIVE_PARTITION).cast("long"),
        "topic_offset": col("frame_id"),
        "appended_at": col("received_at"),
    }

    def process_batch(decoded: DataFrame) -> Counts:
        rejected_count = quarantine_frames(store, decoded)
        trades = (
            filter_accepted(decoded)
            if symbols is None
            else filter_symbols(filter_accepted(decoded), symbols)
        )
        topic.publish(encode_records(trades).withColumns(position_columns))
        return {"frames_published": trades.count(), "frames_rejected": rejected_count}

    totals = run_feed(
        frames,
        decode_frames,
        FRAME_ARRIVAL_ORDER,
        process_batch,
        store.checkpoint("publish"),
        limits,
    )
    return {"frames_published": 0, "frames_rejected": 0} | totals


def consume_trades(
    records: DataFrame, store: MarketStore, limits: RunLimits = NO_LIMITS
) -> dict[str, int]:
    """Run the consumer: store each trade in the topic once and quarantine invalid records."""
    return _consume(records, partial(store_records, store), store, limits)


def consume_bounded(
    records: DataFrame, store: MarketStore, limits: RunLimits = TRIAL_RUN
) -> dict[str, int]:
    """Run the consumer once within ``limits``, logging each accepted record to ``taken_records``."""
    log_table = store.table(CONSUMED_RECORDS)
    run_no = (
        1
        if log_table.is_blank()
        else log_table.read().agg(zeroifnull(F.max("run_no")) + 1).first()[0]
    )
    # A low message limit already bounds the rows numbered at once; otherwise assign row numbers in slices.
    slices = (
        ()
        if limits.max_messages and limits.max_messages <= MAX_SLICE_ROWS
        else TRADE_SLICES
    )
    arrival_series = Series.by_time(
        *TOPIC_ARRIVAL_ORDER, slices=slices, keys=["run_no"]
    )
    logged_count = 0

    def process_batch(decoded: DataFrame) -> Counts:
        nonlocal logged_count
        counts = store_records(store, decoded)
        key_columns = list(_RECORD_KEY)
        unlogged = (
            filter_accepted(decoded)
            .dropDuplicates(key_columns)
            .join(log_table.read(), key_columns, "left_anti")
        )
        numbered = arrival_series.numbered(unlogged.withColumn("run_no", lit(run_no)))
        logged_count += log_table.append(
            numbered.withColumn(
                "message_no", (col("row_no") + logged_count + 1).cast("int")
            )
        )
        return counts

    return _consume(records, process_batch, store, limits) | {
        "records_taken": logged_count
    }


def ingest_frames(
    frames: DataFrame,
    store: MarketStore,
    limits: RunLimits = NO_LIMITS,
    symbols: DataFrame | None = None,
    cutoff: Callable[[], datetime] | None = None,
) -> dict[str, int]:
    """Ingest frames directly into the trade table, for setups without a broker.

    If ``symbols`` is given, only their trades are stored. ``cutoff``, if given, is called per batch; older trades, new
    or stored, are excluded from deduplication. The result then doesn't depend on when a refresh expires them.
    """

    def process_batch(decoded: DataFrame) -> Counts:
        rejected_count = quarantine_frames(store, decoded)
        trades = (
            filter_accepted(decoded)
            if symbols is None
            else filter_symbols(filter_accepted(decoded), symbols)
        )
        if cutoff_time := cutoff and cutoff():
            trades = retained(trades, "trade_time", cutoff_time)
        return {
            "frames_rejected": rejected_count,
            "trades_added": store.trades.insert_absent(
                trades, FRAME_ARRIVAL_ORDER, cutoff_time
            ),
        }

    totals = run_feed(
        frames,
        decode_frames,
        FRAME_ARRIVAL_ORDER,
        process_batch,
        store.checkpoint("ingest"),
        limits,
    )
    return {"trades_added": 0, "frames_rejected": 0} | totals


def quarantine_frames(store: MarketStore, decoded: DataFrame) -> int:
    """Store each rejected frame with its raw text and rejection reason. Return the number of new rows."""
    return store.table(REJECTED_FRAMES).insert_absent(filter_rejected(decoded))


def store_records(store: MarketStore, decoded: DataFrame) -> dict[str, int]:
    """Quarantine a batch's rejected records and insert its new trades into the trade table."""
    return {
        "records_rejected": store.table(REJECTED_RECORDS).insert_absent(
            filter_rejected(decoded)
        ),
        "trades_added": store.trades.insert_absent(
            filter_accepted(decoded), TOPIC_ARRIVAL_ORDER
        ),
    }


def _consume(
    records: DataFrame,
    handler: Callable[[DataFrame], Counts],
    store: MarketStore,
    limits: RunLimits,
) -> dict[str, int]:
    totals = run_feed(
        records,
        decode_records,
        TOPIC_ARRIVAL_ORDER,
        handler,
        store.checkpoint("consume"),
        limits,
    )
    return {"trades_added": 0, "records_rejected": 0} | totals
