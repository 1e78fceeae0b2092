"""The symbol dimension and the watchlist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, length, lit, upper, when

from wickline.schemas import MAX_NAME_LENGTH, MAX_SYMBOL_LENGTH, SYMBOL_LISTINGS

# The default trading pairs and display names used to seed a new store.
MAJOR_PAIRS = {
    "BTCUSDT": "Bitcoin",
    "ETHUSDT": "Ethereum",
    "SOLUSDT": "Solana",
    "BNBUSDT": "BNB",
    "ADAUSDT": "Cardano",
    "XRPUSDT": "XRP",
    "DOGEUSDT": "Dogecoin",
    "AVAXUSDT": "Avalanche",
    "LINKUSDT": "Chainlink",
    "DOTUSDT": "Polkadot",
}


def default_listings(spark: SparkSession) -> DataFrame:
    """Return ``MAJOR_PAIRS`` as a listings DataFrame."""
    rows = [(index, *pair) for index, pair in enumerate(MAJOR_PAIRS.items())]
    return spark.createDataFrame(rows, SYMBOL_LISTINGS)


def validate_listings(listings: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, which is null for listings that are valid for the dimension."""
    reason = (
        when(col("symbol").isNull(), "missing_symbol")
        .when(length("symbol") > MAX_SYMBOL_LENGTH, "symbol_too_long")
        .when(length("display_name") > MAX_NAME_LENGTH, "name_too_long")
    )
    return listings.withColumn("reason", reason)


def get_watchlist_symbols(watchlist: DataFrame, feed: str) -> DataFrame:
    """Return the distinct symbols configured for ``feed``, without normalizing them."""
    return watchlist.filter(col("feed") == feed).select("symbol").distinct()


def filter_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return rows whose symbol is in ``symbols``, ignoring case but not whitespace."""
    allowed_symbols = symbols.select(upper("symbol").alias("_wanted"))
    return df.join(allowed_symbols, upper("symbol") == col("_wanted"), "left_semi")


def enrich_symbols(df: DataFrame, symbols: DataFrame, *attributes: str) -> DataFrame:
    """Add the dimension's ``attributes`` (all by default) after ``symbol``; null for unlisted symbols."""
    attributes = attributes or ("display_name", "icon_url")
    insert_index = df.columns.index("symbol") + 1
    return df.join(symbols.select("symbol", *attributes), "symbol", "left").select(
        *df.columns[:insert_index], *attributes, *df.columns[insert_index:]
    )


def symbol_coverage(
    symbols: DataFrame, trades: DataFrame, candles: DataFrame
) -> DataFrame:
    """Report the listing, row counts, freshness and mean volume of every symbol found in any input."""
    trade_stats = (
        trades.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("trade_count"),
            F.max("trade_time").alias("last_trade_time"),
        )
    )
    candle_stats = candles.groupBy("symbol").agg(
        count("*").alias("candle_count"),
        F.max("candle_time").alias("last_candle_time"),
        avg("total_volume").alias("mean_volume"),
    )
    return (
        symbols.withColumn("is_listed", lit(True))
        .join(trade_stats, "symbol", "full_outer")
        .join(candle_stats, "symbol", "full_outer")
        .fillna({"is_listed": False, "trade_count": 0, "candle_count": 0})
        .select(
            *symbols.columns,
            "is_listed",
            "trade_count",
            "candle_count",
            "last_trade_time",
            "last_candle_time",
            "mean_volume",
        )
    )
