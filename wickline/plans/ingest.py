"""Queries that ingest trades from the raw feed and the topic into the store."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.trades import load_backlog, replay_trades
from wickline.operators import arrival, keyed
from wickline.operators.messages import (
    filter_accepted,
    decode_frames,
    decode_records,
    inspect_records,
)
from wickline.plans.snapshot import Snapshot
from wickline.schemas import TOPIC_ARRIVAL_ORDER
from wickline.sources.store import TRADE_ID_SYMBOL_KEY, TRADE_ID_KEY
from wickline.streaming import ingest
from wickline.streaming.runner import TRIAL_RUN


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid raw frames into typed trades with their frame ID and arrival time."""
    return filter_accepted(decode_frames(Snapshot(spark, data_dir)["trade_frames"]))


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid topic records into typed trades with their partition and offset."""
    return filter_accepted(decode_records(Snapshot(spark, data_dir)["trade_topic"]))


def take_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 valid records, as a trial run of the consumer would read them."""
    records_df = Snapshot(spark, data_dir)["trade_topic"]
    return arrival.take_messages(
        records_df, decode_records, TOPIC_ARRIVAL_ORDER, TRIAL_RUN.max_messages
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new trades the consumer would insert from the topic, without writing them."""
    stored_df = Snapshot(spark, data_dir)["trades"]
    return keyed.insert_if_absent(
        stored_df, decode_trades(spark, data_dir), TRADE_ID_KEY, TOPIC_ARRIVAL_ORDER
    )


def quarantine_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw feed and return the quarantined frames with their rejection reasons."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    ingest.quarantine_frames(store, decode_frames(snapshot["trade_frames"]))
    return store.table(ingest.REJECTED_FRAMES).read()


def publish_trade_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the raw feed and return the published records, decoded."""
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.working_topic()
    ingest.publish_trades(
        snapshot.stream("trade_frames"), topic, snapshot.working_store()
    )
    return inspect_records(topic.read(spark)).drop("member_count")


def consume_trade_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the existing trade table and return the updated table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store("trades")
    ingest.consume_trades(snapshot.stream("trade_topic"), store)
    return store.trades.read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed directly into an empty trade table and return the table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    ingest.ingest_frames(snapshot.stream("trade_frames"), store)
    return store.trades.read()


def stream_bounded(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Consume in successive runs of at most 500 messages or 300 seconds and return each run's records."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    for _ in range(runs):
        ingest.consume_bounded(snapshot.stream("trade_topic"), store)
    return store.table(ingest.CONSUMED_RECORDS).read()


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the consumer after a trial run, resume to the end of the topic and return the trade table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    ingest.consume_trades(snapshot.stream("trade_topic"), store, TRIAL_RUN)
    ingest.consume_trades(snapshot.stream("trade_topic"), store)
    return store.trades.read()


def append_trades_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic backlog into a trade table keyed by symbol and ID and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store("trades", trade_key=TRADE_ID_SYMBOL_KEY)
    return load_backlog(store, snapshot["trade_topic"])


def replay_trades_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored trades to a new topic and return the decoded records with JSON field counts."""
    snapshot = Snapshot(spark, data_dir)
    topic = snapshot.working_topic()
    replay_trades(snapshot["trades"], topic)
    return inspect_records(topic.read(spark))
