"""Read a snapshot of exchange data and create temporary stores seeded from it."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.klines import read_downloads
from wickline.operators.symbols import get_watchlist_symbols
from wickline.scratch import create_scratch_folder
from wickline.sources.landed import read_landed, stream_landed
from wickline.sources.store import TRADE_ID_KEY, MarketStore
from wickline.sources.topic import FolderTopic

# Snapshot timestamp, used as the default as-of time for queries.
AS_OF = datetime(2025, 1, 4, 12, 30, 20, tzinfo=UTC)


@dataclass(frozen=True)
class Snapshot:
    """Reader for the input tables in ``folder``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_landed(self.spark, name, f"{self.folder}/{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        return stream_landed(self.spark, name, f"{self.folder}/{name}.parquet")

    def downloads(self) -> DataFrame:
        """Read and parse the landed kline pages."""
        return read_downloads(self["kline_pages"])

    def major_pairs(self) -> DataFrame:
        """Return the watchlist pairs in the symbol format used by the history service and the candles."""
        return get_watchlist_symbols(self["watchlist"], "history")

    def working_store(
        self, *table_names: str, trade_key: tuple[str, ...] = TRADE_ID_KEY
    ) -> MarketStore:
        """Create a store in scratch space, seeded with copies of the tables in ``table_names``."""
        store_uri = create_scratch_folder(self.spark, "store").uri
        store = MarketStore(self.spark, store_uri, trade_key=trade_key, writable=True)
        for name in table_names:
            store.table(store.core_tables[name]).append(self[name])
        return store

    def working_topic(self) -> FolderTopic:
        """Create an empty topic in scratch space."""
        return FolderTopic(create_scratch_folder(self.spark, "topic").uri)
