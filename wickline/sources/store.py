"""The market store: a folder of tables, their catalog database and the dashboard view."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.operators.candles import merge_candles, revisions
from wickline.operators.rollups import hourly_view_query
from wickline.schemas import CANDLE_KEY
from wickline.session import configure
from wickline.sources.files import Location
from wickline.sources.table import (
    MUTABLE_PARTITION_HOURS,
    Table,
    TableSpec,
    to_sql_literal,
)

# Deduplication keys for trades. Deduplicating by id alone drops a trade if another symbol has used its id,
# so feeds that number trades per symbol should use the composite key.
TRADE_ID_KEY = ("trade_id",)
TRADE_ID_SYMBOL_KEY = ("trade_id", "symbol")

CANDLES = TableSpec(
    "candles_1m",
    schemas.CANDLES,
    CANDLE_KEY,
    time="candle_time",
    hours=MUTABLE_PARTITION_HOURS,
)
SYMBOLS = TableSpec("symbols", schemas.SYMBOLS, ("symbol",))
HOURLY_VIEW = "candles_1h"


class MarketStore:
    """A set of tables under one location, each registered in the catalog on first use.

    ``database`` defaults to a name derived from the location. Only a ``writable`` store can modify tables.
    Any number of writable stores may be open at once; they serialize their writes and complete any write
    interrupted by a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        trade_key: tuple[str, ...] = TRADE_ID_KEY,
        writable: bool = False,
    ):
        self.spark = configure(spark)
        self.root = Location(spark, location)
        self.database = (
            database
            or "market_" + hashlib.sha256(self.root.uri.encode()).hexdigest()[:12]
        )
        trades_spec = TableSpec("trades", schemas.TRADES, trade_key, time="trade_time")
        self.core_tables = {spec.name: spec for spec in (trades_spec, CANDLES, SYMBOLS)}
        self._writable = writable
        self._tables: dict[str, Table] = {}
        database_location = to_sql_literal((self.root / "_database").uri)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {database_location}"
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, registering it in the catalog if needed."""
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(
                self.spark, spec, self.database, self.root, self._writable
            )
        return self._tables[spec.name]

    @property
    def trades(self) -> Table:
        return self.table(self.core_tables["trades"])

    @property
    def candles(self) -> Table:
        return self.table(CANDLES)

    @property
    def symbols(self) -> Table:
        return self.table(SYMBOLS)

    def create_tables(self) -> None:
        """Register the trade, minute-candle and symbol tables, preserving any existing rows."""
        for spec in self.core_tables.values():
            self.table(spec)

    def upsert_candles(self, candles: DataFrame) -> int:
        """Upsert minute candles, preserving stored open prices. Returns the input count, including unchanged rows."""
        return self.candles.upsert(candles, merge_candles, revisions)

    def publish_hourly_view(self) -> None:
        """Create or replace the hourly view. It is not materialized, so it is always up to date."""
        query = hourly_view_query(self.candles.name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self.database}`.{HOURLY_VIEW} AS {query}"
        )

    def hourly_view(self) -> DataFrame:
        """Read the published hourly view."""
        return self.spark.table(f"`{self.database}`.{HOURLY_VIEW}")

    def checkpoint(self, job_name: str) -> Location:
        """Return the checkpoint location for a streaming job."""
        return self.root / f"_checkpoints/{job_name}"
