"""Batch jobs for the trades table: backlog loading, expiry and replay."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from wickline.functions.clock import EPOCH
from wickline.jobs.metrics import record_counts
from wickline.operators.messages import (
    filter_accepted,
    decode_records,
    encode_records,
    filter_rejected,
)
from wickline.schemas import TOPIC_ARRIVAL_ORDER
from wickline.scratch import cached, materialize
from wickline.sources.store import MarketStore
from wickline.sources.topic import Topic
from wickline.streaming.ingest import LIVE_PARTITION, REJECTED_RECORDS


def load_backlog(store: MarketStore, records: DataFrame) -> DataFrame:
    """Insert the new trades from a batch of topic records and return the inserted rows."""
    with cached(decode_records(records)) as decoded:
        store.table(REJECTED_RECORDS).insert_absent(filter_rejected(decoded))
        new_trades = store.trades.absent(filter_accepted(decoded), TOPIC_ARRIVAL_ORDER)
        if new_trades is None:
            return store.trades.read().limit(0)
        inserted_trades = materialize(new_trades)
    store.trades.append(inserted_trades)
    return inserted_trades


def expire_trades(store: MarketStore, cutoff: datetime) -> dict[str, int]:
    """Delete trades older than ``cutoff``. Trades with a null timestamp are retained."""
    return record_counts(
        store, "expire", {"trades_expired": store.trades.delete_before(cutoff)}
    )


def replay_trades(trades: DataFrame, topic: Topic) -> None:
    """Republish all trades, including those with null fields, to rebuild a lost topic or backfill a new consumer.

    Replay to a folder topic is idempotent because each record's position is derived from its trade: the
    timestamp is the trade time, the partition is based on the symbol and the offset is the trade ID.
    """
    position_columns = {
        "topic_partition": LIVE_PARTITION + 1 + pmod(xxhash64("symbol"), lit(2**62)),
        "topic_offset": col("trade_id"),
        "appended_at": coalesce("trade_time", lit(EPOCH)),
    }
    topic.publish(encode_records(trades).withColumns(position_columns))
