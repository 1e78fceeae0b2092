"""Historical backfill: plan paginated requests and convert the responses to candles.

A kline is the exchange's own minute bar, sent as a JSON array. A page is the response to one request.
A symbol's download ends at its first page that is not a non-empty array; later pages are ignored.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    to_json,
    unix_millis,
    when,
)

from wickline.functions import measures
from wickline.functions.clock import MILLISECOND, MINUTE, epoch_ms
from wickline.functions.json_values import (
    get_array_item,
    json_instant,
    json_integer,
    json_number,
    get_field,
)
from wickline.functions.numbers import round_float
from wickline.operators.keyed import last_by
from wickline.operators.parsing import with_pushdown_barrier, with_parsed_json
from wickline.operators.series import Previous, Series
from wickline.operators.summaries import with_symbol_summary
from wickline.schemas import CANDLE_KEY, DOWNLOAD_REPORT, OHLCV
from wickline.scratch import materialize

# The bar interval requested from the history API, and its maximum number of klines per page.
KLINE_INTERVAL = "1m"
PAGE_ROWS = 1000

# The array index and parser for each kline field.
_KLINE_FIELDS = {
    "candle_time": (0, json_instant),
    "open_price": (1, json_number),
    "high_price": (2, json_number),
    "low_price": (3, json_number),
    "close_price": (4, json_number),
    "total_volume": (5, json_number),
    "trade_count": (8, json_integer),
}

# The order in which a symbol's klines were received.
KLINE_ARRIVAL_ORDER = ("page_no", "page_id", "kline_no")


def plan_backfill(
    symbols: DataFrame, start: datetime, end: datetime, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Build requests covering ``start`` to ``end`` for each symbol, in disjoint half-open pages.

    No request depends on another's response, so all can be sent concurrently.
    """
    start_ms, end_ms = epoch_ms(start), epoch_ms(end)
    if start_ms >= end_ms or page_rows < 1:
        raise ValueError(
            "a backfill needs a start before its end and at least one row per page"
        )
    page_span_ms = page_rows * (MINUTE // MILLISECOND)
    page_starts = sequence(
        lit(start_ms).cast("long"), lit(end_ms - 1), lit(page_span_ms)
    )
    return symbols.select(
        "symbol", posexplode(page_starts).alias("page_no", "start_ms")
    ).withColumns(
        {
            "end_ms": least(col("start_ms") + page_span_ms, lit(end_ms)),
            "kline_interval": lit(KLINE_INTERVAL),
            "row_limit": lit(page_rows),
        }
    )


def with_failure_flag(pages: DataFrame) -> DataFrame:
    """Add ``has_failed``: the body is null or isn't one complete JSON array. An empty array is not a failure."""
    parsed = with_parsed_json(pages, col("body"))
    return parsed.select(
        *pages.columns,
        col("document").try_cast("array<variant>").isNull().alias("has_failed"),
    )


def read_downloads(pages: DataFrame) -> DataFrame:
    """Parse landed pages once and materialize the result for the filters and reports below.

    Each row is a typed kline or a placeholder for a page with no klines, along with its
    download's ``first_start_ms`` and ``stop``.
    """
    parsed = materialize(parse_klines(explode_pages(pages)))
    stop = struct(_page_key().alias("page"), "stop_reason", "error_code")
    download_bounds = (
        parsed.filter(_is_page_start())
        .groupBy("symbol")
        .agg(
            min_by("start_ms", _page_key()).alias("first_start_ms"),
            F.min(when(col("stop_reason").isNotNull(), stop)).alias("stop"),
        )
    )
    return with_symbol_summary(
        parsed.drop("start_ms", "stop_reason", "error_code"), download_bounds
    )


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per ``kline``. A page with no klines keeps one row with its ``stop_reason``."""
    kline_count = size("klines")
    stop_reason = (
        when(col("is_object"), "api_error")
        .when(col("klines").isNull(), "unreadable")
        .when(kline_count == 0, "empty")
    )
    parsed = (
        with_parsed_json(pages, col("body"))
        .withColumn("klines", col("document").try_cast("array<variant>"))
        .withColumn("code", get_field("document", "code"))
        .select(
            "page_id",
            "symbol",
            "page_no",
            "start_ms",
            stop_reason.alias("stop_reason"),
            json_integer("code").alias("error_code"),
            "klines",
        )
    )
    exploded = parsed.select("*", posexplode_outer("klines").alias("kline_no", "kline"))
    return exploded.drop("klines")


def parse_klines(klines: DataFrame) -> DataFrame:
    """Parse each ``kline`` into OHLCV columns. Malformed klines keep their JSON in ``malformed_text``."""
    extracted = klines.withColumns(
        {
            name: get_array_item("kline", index)
            for name, (index, _) in _KLINE_FIELDS.items()
        }
    )
    typed = extracted.withColumns(
        {name: parser(name) for name, (_, parser) in _KLINE_FIELDS.items()}
    )
    has_null_field = greatest(*(isnull(name) for name in _KLINE_FIELDS))
    bar = struct(
        *_KLINE_FIELDS, when(has_null_field, to_json("kline")).alias("malformed_text")
    )
    return typed.select(*klines.drop("kline").columns, with_pushdown_barrier(bar))


def filter_valid_pages(downloads: DataFrame) -> DataFrame:
    """Return all klines, including malformed ones, from pages before each symbol's stop page."""
    return downloads.filter(_is_before_stop())


def filter_usable_klines(downloads: DataFrame) -> DataFrame:
    """Return well-formed klines from valid pages, with their arrival columns. Minutes are not deduplicated."""
    well_formed = filter_valid_pages(downloads).filter(col("malformed_text").isNull())
    return well_formed.select(*OHLCV.names, *KLINE_ARRIVAL_ORDER)


def filter_malformed_klines(downloads: DataFrame) -> DataFrame:
    """Return the klines from valid pages that failed to parse."""
    return filter_valid_pages(downloads).filter(col("malformed_text").isNotNull())


def candles_from_klines(downloads: DataFrame) -> DataFrame:
    """Build candles from downloaded klines, keeping the last received per symbol and open time.

    Individual trades are unavailable, so ``vwap`` is the mean of the four OHLC prices.
    ``is_high_volume`` is always false here; it is computed later against the full stored table.
    """
    bars = last_by(
        filter_usable_klines(downloads), CANDLE_KEY, KLINE_ARRIVAL_ORDER
    ).select(OHLCV.names)
    close = col("close_price")
    change_pct = measures.price_change_pct(close, col("prev_close"), round_float)
    return (
        Series.of_candles()
        .scan(bars, prev_close=Previous(close))
        .select(
            *OHLCV.names,
            measures.ohlc4().alias("vwap"),
            measures.price_range().alias("price_range"),
            change_pct.alias("price_change_pct"),
            lit(False).alias("is_high_volume"),
        )
    )


def build_download_report(downloads: DataFrame) -> DataFrame:
    """Summarize each symbol's download: page and kline counts, stop reason and resume time."""
    is_used = _is_before_stop()
    open_ms = when(is_used & col("malformed_text").isNull(), unix_millis("candle_time"))
    stop_reason = coalesce("stop.stop_reason", lit("none")).alias("stop_reason")
    return (
        downloads.groupBy("symbol", stop_reason, "stop.error_code")
        .agg(
            count_if(_is_page_start() & is_used).alias("pages_used"),
            count_if(_is_page_start() & (_page_key() > col("stop.page"))).alias(
                "pages_ignored"
            ),
            count_distinct(open_ms).alias("minute_count"),
            coalesce(F.max(open_ms) + 1, F.max("first_start_ms")).alias("resume_ms"),
            count_if(is_used).alias("klines_fetched"),
        )
        .select(DOWNLOAD_REPORT.names)
    )


def _is_page_start() -> Column:
    return col("kline_no").isNull() | (col("kline_no") == 0)


def _page_key() -> Column:
    return struct("page_no", "page_id")


def _is_before_stop() -> Column:
    return col("stop").isNull() | (_page_key() < col("stop.page"))
