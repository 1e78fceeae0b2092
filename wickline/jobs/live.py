"""Live job: streaming ingestion with a concurrent periodic refresh."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from wickline.functions.clock import RETENTION_DAYS, lookback_cutoff
from wickline.jobs.metrics import record_counts
from wickline.jobs.refresh import run_refresh
from wickline.sources.store import MarketStore
from wickline.streaming.ingest import ingest_frames
from wickline.streaming.runner import NO_LIMITS, RunLimits, stoppable


def ingest_with_concurrent_refresh(
    store: MarketStore,
    frames: DataFrame,
    symbols: DataFrame | None = None,
    limits: RunLimits = NO_LIMITS,
    as_of: datetime | None = None,
    days: int = RETENTION_DAYS,
    pause_seconds: float = 60,
) -> dict[str, int]:
    """Ingest ``frames`` while refreshing periodically, then run a final refresh after the stream ends.

    Both use ``as_of`` as the reference time, defaulting to now. They can also run as separate jobs: in either case,
    per-table leases serialize their access. Returns the counts from ingestion and the final refresh.
    """

    def now() -> datetime:
        return as_of or datetime.now(UTC)

    store.create_tables()
    with ThreadPoolExecutor(1) as pool, stoppable(limits) as limits:
        ingest_future = pool.submit(
            ingest_frames,
            frames,
            store,
            limits,
            symbols,
            lambda: lookback_cutoff(now(), days),
        )
        while not ingest_future.done():
            run_refresh(store, now(), days)
            wait([ingest_future], pause_seconds)
    return record_counts(store, "ingest", ingest_future.result()) | run_refresh(
        store, now(), days
    )
