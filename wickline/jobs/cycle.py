"""The end-to-end market data pipeline as a single resumable job."""

from datetime import datetime

from pyspark.sql import DataFrame

from wickline.functions.clock import RETENTION_DAYS
from wickline.jobs.backfill import run_backfill
from wickline.jobs.metrics import finished_jobs, record_counts, run_id_for
from wickline.jobs.refresh import run_refresh
from wickline.jobs.setup import init_store
from wickline.sources.store import MarketStore
from wickline.sources.topic import FolderTopic, Topic
from wickline.streaming.ingest import consume_trades, publish_trades


def run_market_cycle(
    store: MarketStore,
    listings: DataFrame | None,
    pages: DataFrame,
    frames: DataFrame,
    as_of: datetime,
    days: int = RETENTION_DAYS,
    topic: Topic | None = None,
    symbols: DataFrame | None = None,
) -> dict[str, int]:
    """Initialize the store, backfill history, ingest the ``frames`` stream through the topic and refresh.

    A step is complete once its counts are in the metrics table. A rerun with the same ``as_of``
    resumes from the first incomplete step. The topic defaults to a folder in the store. Live trades
    are filtered to ``symbols`` if given. Returns the counts of the steps that ran.
    """
    topic = topic or FolderTopic((store.root / "trade_topic").uri)
    run_id = f"cycle {run_id_for(as_of)}"

    def publish() -> dict[str, int]:
        return record_counts(
            store,
            "publish",
            publish_trades(frames, topic, store, symbols=symbols),
            run_id,
        )

    def consume() -> dict[str, int]:
        return record_counts(
            store, "consume", consume_trades(topic.stream(store.spark), store), run_id
        )

    steps = {
        "init": lambda: init_store(store, listings, run_id),
        "backfill": lambda: run_backfill(store, pages, run_id),
        "publish": publish,
        "consume": consume,
        "refresh": lambda: run_refresh(store, as_of, days, run_id),
    }
    completed_steps = finished_jobs(store, run_id)
    counts: dict[str, int] = {}
    for name, step in steps.items():
        if name not in completed_steps:
            counts |= step()
    return counts
