"""Command-line interface with one subcommand per job. Jobs print their row counts as one line of JSON."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.clock import RETENTION_DAYS, lookback_cutoff
from wickline.jobs import backfill, candles, cycle, export, live, refresh, setup, trades
from wickline.jobs.metrics import record_counts
from wickline.operators.rollups import GRAINS
from wickline.operators.symbols import get_watchlist_symbols
from wickline.plans.catalog import QUERIES
from wickline.scratch import scratch_scope
from wickline.session import build_session
from wickline.sources.database import SETTINGS_PREFIX, Database
from wickline.sources.history import HistoryService
from wickline.sources.landed import read_landed, stream_frame_lines, stream_landed
from wickline.sources.store import TRADE_ID_SYMBOL_KEY, TRADE_ID_KEY, MarketStore
from wickline.sources.topic import KafkaTopic, Topic, open_topic
from wickline.streaming import (
    aggregates,
    alerts,
    closed_bars,
    dedup,
    delivery,
    ingest,
    sessions,
)
from wickline.streaming.candles import maintain_candles, maintain_hourly_rollup
from wickline.streaming.runner import RunLimits

Result = Mapping[str, int] | DataFrame
Command = Callable[[SparkSession, Namespace], Result]

_OPTIONS: dict[str, dict] = {
    "store": {"help": "folder of the market store"},
    "database": {
        "help": "the store's catalog database; by default named after its folder"
    },
    "ids-per-symbol": {
        "action": "store_true",
        "help": "key trades by symbol and id, not by id",
    },
    "listings": {"help": "Parquet symbol listings; by default the major pairs"},
    "pages": {"help": "Parquet kline pages"},
    "frames": {"help": "landed frames of the raw feed, as Parquet"},
    "lines": {
        "action": "store_true",
        "help": "the frames are text files with one per line",
    },
    "watchlist": {
        "help": "Parquet watchlist; only the symbols of its live feed are taken"
    },
    "retained": {
        "action": "store_true",
        "help": "trades past retention are neither stored nor claim an id",
    },
    "pause-seconds": {
        "type": float,
        "default": 60,
        "help": "time between two refreshes",
    },
    "grain": {"choices": GRAINS, "help": "the length of a period"},
    "candles": {
        "action": "store_true",
        "help": "read minute candles instead of trades",
    },
    "day": {"type": date.fromisoformat, "help": "ISO date"},
    "trades": {"help": "folder in which Parquet trades land"},
    "updates": {"help": "Parquet candle updates"},
    "topic": {
        "help": "kafka://SERVERS/NAME, or a folder that stands in for the broker"
    },
    "url": {"help": "the exchange's kline endpoint"},
    "connections": {"type": int, "default": 8, "help": "most requests at once"},
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless stated; default now",
    },
    "days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "days of data to keep or fetch",
    },
    "follow": {"action": "store_true", "help": "keep waiting for new input"},
    "files-per-batch": {
        "type": int,
        "help": "take a backlog of landed files in batches of this many",
    },
    "max-seconds": {"type": float, "help": "end the run after this long"},
    "max-messages": {
        "type": int,
        "help": "end the run after so many well-formed messages",
    },
    "start": {"type": datetime.fromisoformat, "help": "first time to include"},
    "end": {"type": datetime.fromisoformat, "help": "first time to exclude"},
    "symbols": {"nargs": "+", "help": "exact symbols to include"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder with one <table>.parquet per input table"},
    "output": {"help": "new folder for the rows as Parquet; by default some are shown"},
}
_STORE_OPTIONS = ("store", "database?", "ids-per-symbol?")
_STREAM_OPTIONS = (*_STORE_OPTIONS, "follow?", "files-per-batch?", "max-seconds?")
_FEED_OPTIONS = (*_STREAM_OPTIONS, "max-messages?")
_FRAME_OPTIONS = ("frames", "lines?")
_RETENTION_OPTIONS = ("as-of?", "days?")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    # Py4J would log an error when a run stops at its limit. Real failures still propagate to the caller.
    logging.getLogger("py4j").setLevel(logging.CRITICAL)
    with scratch_scope():
        result = args.run(build_session(), args)
        if not isinstance(result, DataFrame):
            print(json.dumps(result))
        elif args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a subcommand with its options. Options ending in ``?`` are optional."""

    def register(handler: Command) -> Command:
        _commands[name] = handler, options
        return handler

    return register


@_command("init", *_STORE_OPTIONS, "listings?")
def _init(spark: SparkSession, args: Namespace) -> Result:
    """Create the tables, insert missing symbols and publish the hourly view."""
    return setup.init_store(_open_store(spark, args), _read_listings(spark, args))


@_command("download", *_STORE_OPTIONS, "url", "connections?", "as-of", "days?")
def _download(spark: SparkSession, args: Namespace) -> Result:
    """Download and backfill recent klines for every listed symbol; a rerun retries failed pages."""
    service = HistoryService(args.url, args.connections)
    return backfill.load_history(
        _open_store(spark, args), service, args.as_of, args.days
    )


@_command("backfill", *_STORE_OPTIONS, "pages")
def _backfill(spark: SparkSession, args: Namespace) -> Result:
    """Load a folder of kline pages into the candle table and recompute all spike flags."""
    return backfill.run_backfill(
        _open_store(spark, args), read_landed(spark, "kline_pages", args.pages)
    )


@_command("produce", *_FEED_OPTIONS, *_FRAME_OPTIONS, "topic", "watchlist?")
def _produce(spark: SparkSession, args: Namespace) -> Result:
    """Publish trades from the raw feed to the topic."""
    store = _open_store(spark, args)
    topic = _open_topic(spark, args)
    counts = ingest.publish_trades(
        _read_frame_stream(spark, args),
        topic,
        store,
        _get_run_limits(args),
        _read_watchlist(spark, args),
    )
    return record_counts(store, "publish", counts)


@_command("consume", *_FEED_OPTIONS, "topic")
def _consume(spark: SparkSession, args: Namespace) -> Result:
    """Deduplicate and store trades from the topic."""
    store = _open_store(spark, args)
    counts = ingest.consume_trades(_records(spark, args), store, _get_run_limits(args))
    return record_counts(store, "consume", counts)


@_command(
    "ingest",
    *_FEED_OPTIONS,
    *_FRAME_OPTIONS,
    "watchlist?",
    "retained?",
    *_RETENTION_OPTIONS,
)
def _ingest(spark: SparkSession, args: Namespace) -> Result:
    """Deduplicate and store trades directly from the raw feed, bypassing the topic."""
    store = _open_store(spark, args)
    get_cutoff = (
        (lambda: lookback_cutoff(_resolve_as_of(args), args.days))
        if args.retained
        else None
    )
    counts = ingest.ingest_frames(
        _read_frame_stream(spark, args),
        store,
        _get_run_limits(args),
        _read_watchlist(spark, args),
        get_cutoff,
    )
    return record_counts(store, "ingest", counts)


@_command(
    "live",
    *_FEED_OPTIONS,
    *_FRAME_OPTIONS,
    "watchlist?",
    "pause-seconds?",
    *_RETENTION_OPTIONS,
)
def _ingest_and_refresh(spark: SparkSession, args: Namespace) -> Result:
    """Ingest the raw feed while running periodic refreshes concurrently."""
    feed_args = (
        _read_frame_stream(spark, args),
        _read_watchlist(spark, args),
        _get_run_limits(args),
    )
    return live.ingest_with_concurrent_refresh(
        _open_store(spark, args), *feed_args, args.as_of, args.days, args.pause_seconds
    )


@_command("refresh", *_STORE_OPTIONS, "topic?", *_RETENTION_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> Result:
    """Expire old data and rebuild candles; if a topic is given, first consume it up to the as-of time."""
    store = _open_store(spark, args)
    if args.topic:
        return refresh.consume_and_refresh(
            store, _records(spark, args), _resolve_as_of(args), args.days
        )
    return refresh.run_refresh(store, _resolve_as_of(args), args.days)


@_command(
    "cycle",
    *_STORE_OPTIONS,
    "pages",
    *_FRAME_OPTIONS,
    "as-of",
    "days?",
    "listings?",
    "topic?",
    "watchlist?",
)
def _cycle(spark: SparkSession, args: Namespace) -> Result:
    """Initialize, backfill, ingest and refresh; a rerun resumes from the first incomplete step."""
    pages = read_landed(spark, "kline_pages", args.pages)
    inputs = _read_listings(spark, args), pages, _read_frame_stream(spark, args)
    topic = _open_topic(spark, args) if args.topic else None
    return cycle.run_market_cycle(
        _open_store(spark, args),
        *inputs,
        args.as_of,
        args.days,
        topic,
        _read_watchlist(spark, args),
    )


@_command("upsert", *_STORE_OPTIONS, "updates")
def _upsert(spark: SparkSession, args: Namespace) -> Result:
    """Upsert pending candle updates."""
    store = _open_store(spark, args)
    counts = candles.apply_updates(
        store, read_landed(spark, "candle_updates", args.updates)
    )
    return record_counts(store, "upsert", counts)


@_command("reflag", *_STORE_OPTIONS)
def _reflag(spark: SparkSession, args: Namespace) -> Result:
    """Recompute the spike flag of every stored candle."""
    store = _open_store(spark, args)
    changed_count = candles.reflag_store(store).filter("was_changed").count()
    return record_counts(store, "reflag", {"flags_changed": changed_count})


@_command("expire", *_STORE_OPTIONS, *_RETENTION_OPTIONS)
def _expire(spark: SparkSession, args: Namespace) -> Result:
    """Delete trades older than the retention period."""
    return trades.expire_trades(
        _open_store(spark, args), lookback_cutoff(_resolve_as_of(args), args.days)
    )


@_command("compact", *_STORE_OPTIONS, "day")
def _compact(spark: SparkSession, args: Namespace) -> Result:
    """Compact the small files in one daily partition of trades."""
    table = _open_store(spark, args).trades
    days = [args.day.isoformat()]
    table.compact(days)
    return {"trades_compacted": table.read_days(days).count()}


@_command("archive", *_STORE_OPTIONS, *_RETENTION_OPTIONS)
def _archive(spark: SparkSession, args: Namespace) -> Result:
    """Archive hourly rollups of candles older than the retention period, then delete those candles."""
    return candles.archive_and_expire(
        _open_store(spark, args), lookback_cutoff(_resolve_as_of(args), args.days)
    )


@_command("replay", *_STORE_OPTIONS, "topic", "start?", "end?", "symbols?")
def _replay(spark: SparkSession, args: Namespace) -> Result:
    """Republish stored trades to a topic."""
    selected_trades = _scan(spark, args)
    trades.replay_trades(selected_trades, _open_topic(spark, args))
    return {"trades_replayed": selected_trades.count()}


@_command("scan", *_STORE_OPTIONS, "start?", "end?", "symbols?", "candles?", "output?")
def _scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up stored trades or candles by time range and symbol."""
    store = _open_store(spark, args, writable=False)
    table = store.candles if args.candles else store.trades
    return table.read(args.start, args.end, args.symbols)


@_command("hourly", *_STORE_OPTIONS, "output?")
def _hourly(spark: SparkSession, args: Namespace) -> Result:
    """Publish the hourly view and read it."""
    store = _open_store(spark, args, writable=False)
    store.publish_hourly_view()
    return store.hourly_view()


@_command("history", *_STORE_OPTIONS, "grain", "output?")
def _history(spark: SparkSession, args: Namespace) -> Result:
    """Roll up archived and live hourly data by hour, day, month or year."""
    return candles.history_by_grain(
        _open_store(spark, args, writable=False), [args.grain]
    )


@_command("export", *_STORE_OPTIONS)
def _export(spark: SparkSession, args: Namespace) -> Result:
    """Export minute candles, hourly rollups and symbols to the dashboard database."""
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(
            f"set {SETTINGS_PREFIX}url, and any credentials, in Spark's configuration"
        )
    store = _open_store(spark, args, writable=False)
    return export.export_dashboard(database, store.candles.read(), store.symbols.read())


@_command("live-candles", *_FEED_OPTIONS, "topic", *_RETENTION_OPTIONS)
def _live_candles(spark: SparkSession, args: Namespace) -> Result:
    """Store trades from the topic and keep the candle table up to date."""
    store = _open_store(spark, args)
    return maintain_candles(
        _records(spark, args), store, _get_run_limits(args), args.as_of, args.days
    )


@_command("live-delivery", *_STREAM_OPTIONS, *_FRAME_OPTIONS, "topic")
def _live_delivery(spark: SparkSession, args: Namespace) -> Result:
    """Check that trades from the raw feed reach the topic on time."""
    topic = _open_topic(spark, args)
    if isinstance(topic, KafkaTopic):
        topic = replace(topic, broker_positions=True)
    streams = _read_frame_stream(spark, args), topic.stream(spark)
    return delivery.check_delivery(
        *streams, _open_store(spark, args), _get_run_limits(args)
    )


def _register_streaming_command(
    name: str, job: Callable[..., Result], source: str
) -> None:
    """Register a streaming job that reads one source and maintains one table."""

    def run(spark: SparkSession, args: Namespace) -> Result:
        if source == "topic":
            stream = _records(spark, args)
        else:
            table_name = "trades" if source == "trades" else "candle_updates"
            stream = stream_landed(
                spark, table_name, getattr(args, source), args.files_per_batch
            )
        return job(stream, _open_store(spark, args), _get_run_limits(args))

    run.__doc__ = job.__doc__
    _command(name, *_STREAM_OPTIONS, source)(run)


_register_streaming_command("live-hourly", maintain_hourly_rollup, "updates")
_register_streaming_command("live-dedup", dedup.suppress_replays, "topic")
_register_streaming_command("live-closed-bars", closed_bars.emit_closed_bars, "topic")
_register_streaming_command("live-bars", aggregates.maintain_minute_bars, "trades")
_register_streaming_command("live-vwap", aggregates.maintain_sliding_vwap, "trades")
_register_streaming_command("live-quotes", aggregates.maintain_quote_board, "trades")
_register_streaming_command("live-alerts", alerts.maintain_spike_alerts, "trades")
_register_streaming_command("live-sessions", sessions.maintain_sessions, "trades")


@_command("query", "name", "data", "output?")
def _query(spark: SparkSession, args: Namespace) -> Result:
    """Run a predefined query on a snapshot."""
    return QUERIES[args.name](spark, args.data)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wickline", description="Market data jobs on Spark.")
    parser.set_defaults(files_per_batch=None, max_messages=None, candles=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _commands.items():
        summary = handler.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options:
            flag = option.removesuffix("?")
            subparser.add_argument(
                f"--{flag}", required=flag == option, **_OPTIONS[flag]
            )
    return parser


def _open_store(
    spark: SparkSession, args: Namespace, writable: bool = True
) -> MarketStore:
    trade_key = TRADE_ID_SYMBOL_KEY if args.ids_per_symbol else TRADE_ID_KEY
    return MarketStore(spark, args.store, args.database, trade_key, writable)


def _read_listings(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        read_landed(spark, "symbol_listings", args.listings) if args.listings else None
    )


def _read_watchlist(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        get_watchlist_symbols(read_landed(spark, "watchlist", args.watchlist), "live")
        if args.watchlist
        else None
    )


def _read_frame_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.lines:
        return stream_frame_lines(spark, args.frames, args.files_per_batch)
    return stream_landed(spark, "trade_frames", args.frames, args.files_per_batch)


def _open_topic(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, args.files_per_batch)


def _records(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_topic(spark, args).stream(spark)


def _get_run_limits(args: Namespace) -> RunLimits:
    return RunLimits(args.follow, args.max_seconds, args.max_messages)


def _resolve_as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now(UTC)
