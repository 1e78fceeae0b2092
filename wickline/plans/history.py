"""Queries that plan history requests, parse downloaded kline pages and run the backfill."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.clock import lookback_cutoff
from wickline.jobs import backfill
from wickline.operators import klines
from wickline.plans.snapshot import AS_OF, Snapshot


def plan_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate paginated requests covering the last seven days for every listed symbol."""
    return klines.plan_backfill(
        Snapshot(spark, data_dir)["symbols"], lookback_cutoff(as_of), as_of
    )


def parse_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid klines from usable pages into typed bars with their source page and position."""
    return klines.filter_usable_klines(Snapshot(spark, data_dir).downloads())


def candles_from_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute candles from the downloaded kline pages without modifying the stored table."""
    return klines.candles_from_klines(Snapshot(spark, data_dir).downloads())


def backfill_resume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's download progress, stop reason and resume timestamp."""
    return klines.build_download_report(Snapshot(spark, data_dir).downloads()).drop(
        "klines_fetched"
    )


def run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill candles from the downloaded pages, recompute all spike flags and return the table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store("candles_1m")
    backfill.run_backfill(store, snapshot["kline_pages"])
    return store.candles.read()
