"""Incremental maintenance of stored candles from streams of trades or candle updates.

Each micro-batch first writes its own rows, then recomputes the affected periods from the stored data.
Periods are derived from the whole batch, not just its new rows, so replaying a batch that was interrupted
between the two writes still recomputes them.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from wickline.functions.clock import (
    HOUR,
    MINUTE,
    RETENTION_DAYS,
    lookback_cutoff,
    time_bucket,
)
from wickline.functions.measures import is_high_volume
from wickline.jobs.candles import REJECTED_UPDATES
from wickline.operators.candles import (
    collapse_updates,
    with_change_and_spike_flag,
    has_candle_key,
    minute_bars,
)
from wickline.operators.keyed import KeySet, get_affected_periods
from wickline.operators.messages import filter_accepted, decode_records
from wickline.operators.rollups import hourly_candles
from wickline.operators.selections import retained
from wickline.schemas import (
    BARS,
    CANDLE_KEY,
    CANDLES,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TOPIC_ARRIVAL_ORDER,
    schema,
)
from wickline.scratch import cached, materialize
from wickline.sources.store import MarketStore
from wickline.sources.table import MUTABLE_PARTITION_HOURS, TableSpec
from wickline.streaming.ingest import store_records
from wickline.streaming.runner import (
    NO_LIMITS,
    RunLimits,
    initialize_once,
    run_feed,
    run_stream,
)

# Bars built only from trades. They are stored separately from the candle table so that backfilled
# candles affect neither the previous close nor the mean volume.
TRADE_BARS = TableSpec(
    "trade_bars", BARS, CANDLE_KEY, time="candle_time", hours=MUTABLE_PARTITION_HOURS
)
# A summary of those bars per symbol and hour. ``built`` is used to detect stale candles: they stay valid while
# the previous close is unchanged and the spike threshold lies between the hour's highest non-spike volume and
# its lowest spike volume. It is null while a rebuild is pending.
_BUILD_STATE_SCHEMA = schema(
    close_before=DOUBLE, highest_calm=DOUBLE, lowest_spike=DOUBLE
)
BAR_HOURS = TableSpec(
    "trade_bar_hours",
    schema(
        period_start=TIMESTAMP,
        symbol=STRING,
        volume=DOUBLE,
        minutes=LONG,
        last_close=DOUBLE,
        built=_BUILD_STATE_SCHEMA,
    ),
    key=("period_start", "symbol"),
    time="period_start",
)
_HOUR_KEY = list(BAR_HOURS.key)
HOURLY_ROLLUP = TableSpec("candles_1h_stored", CANDLES, CANDLE_KEY, time="candle_time")
# The merged result of all updates so far, with one row per updated candle.
CANDLE_WRITES = TableSpec(
    "candle_writes",
    schema(CANDLES, first_update=LONG, last_update=LONG),
    CANDLE_KEY,
    "candle_time",
    MUTABLE_PARTITION_HOURS,
)


def maintain_candles(
    records: DataFrame,
    store: MarketStore,
    limits: RunLimits = NO_LIMITS,
    as_of: datetime | None = None,
    retention_days: int = RETENTION_DAYS,
) -> dict[str, int]:
    """Ingest the topic's trades, including late ones, and update the affected candles.

    A trade updates its own candle, the next candle's price change and its symbol's high-volume flags, but never a
    stored open price. Trades past retention at ``as_of`` (by default, each batch's processing time) are ignored.
    A batch reads one summary row per hour for its symbols, and reads bars only for the affected hours.
    """
    bars_table = store.table(TRADE_BARS)
    checkpoint = store.checkpoint("candles")

    def process_batch(decoded_df: DataFrame) -> dict[str, int]:
        cutoff = lookback_cutoff(as_of or datetime.now(UTC), retention_days)
        retained_df = decoded_df.filter(
            col("reason").isNotNull() | (col("trade_time") >= cutoff)
        )
        counts = store_records(store, retained_df)
        for table in (bars_table, store.table(BAR_HOURS)):
            table.delete_before(
                cutoff.replace(hour=0, minute=0, second=0, microsecond=0)
            )
        with cached(
            get_affected_periods(filter_accepted(retained_df), "trade_time", MINUTE)
        ) as minutes:
            trades = retained(
                store.trades.read_periods(minutes, MINUTE), "trade_time", cutoff
            )
            bars_table.upsert(minute_bars(trades))
            stale_hours = materialize(_find_stale_hours(store, minutes, cutoff))
        return counts | {"candles_upserted": _rebuild_hours(store, stale_hours, cutoff)}

    def bootstrap_from_stored_trades() -> None:
        if not store.trades.is_blank():
            bars_table.upsert(minute_bars(store.trades.read()))
            store.table(BAR_HOURS).upsert(_summarize_bars_by_hour(bars_table.read()))

    initialize_once(checkpoint, bootstrap_from_stored_trades)
    return run_feed(
        records, decode_records, TOPIC_ARRIVAL_ORDER, process_batch, checkpoint, limits
    )


def maintain_hourly_rollup(
    updates: DataFrame, store: MarketStore, limits: RunLimits = NO_LIMITS
) -> dict[str, int]:
    """Upsert a stream of candle updates and keep ``candles_1h_stored`` in sync with the hourly view.

    Updates are applied in ``update_id`` order, regardless of arrival order.
    """
    hourly_table = store.table(HOURLY_ROLLUP)
    writes_table = store.table(CANDLE_WRITES)
    checkpoint = store.checkpoint("hourly_rollup")

    def process_batch(batch_df: DataFrame, _: int) -> dict[str, int]:
        with cached(batch_df):
            rejected_count = store.table(REJECTED_UPDATES).insert_absent(
                batch_df.filter(~has_candle_key())
            )
            keys = KeySet.of(batch_df.filter(has_candle_key()), CANDLE_KEY)
            prior_writes = keys.find_in(writes_table.read_days(keys.days))
            base_df = keys.find_in(store.candles.read_days(keys.days)).join(
                prior_writes, list(CANDLE_KEY), "left_anti"
            )
            sentinel_ids = dict.fromkeys(("first_update", "last_update"), lit(-(2**63)))
            merged_df = materialize(
                collapse_updates(
                    batch_df,
                    prior_writes.unionByName(base_df.withColumns(sentinel_ids)),
                )
            )
        writes_table.upsert(merged_df)
        counts = {
            "updates_rejected": rejected_count,
            "candles_upserted": store.candles.upsert(merged_df),
        }
        hourly_df = hourly_candles(
            store.candles.read_periods(
                get_affected_periods(merged_df, "candle_time", HOUR), HOUR
            )
        )
        return counts | {"hours_upserted": hourly_table.upsert(hourly_df)}

    initialize_once(
        checkpoint, lambda: hourly_table.upsert(hourly_candles(store.candles.read()))
    )
    return run_stream(updates, process_batch, checkpoint, limits)


def _find_stale_hours(
    store: MarketStore, minutes: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the hours invalidated by the updated ``minutes``, with ``close_before`` and per-symbol ``mean_volume``.

    The hour containing the cutoff is always treated as updated, since its minutes expire over time.
    """
    cutoff_hour = cutoff.replace(minute=0, second=0, microsecond=0)
    symbols = minutes.select("symbol").distinct()
    updated_hours = get_affected_periods(minutes, "period_start", HOUR).union(
        symbols.select(lit(cutoff_hour), "symbol")
    )
    other_hours = (
        store.table(BAR_HOURS)
        .read(cutoff_hour, symbols=symbols)
        .join(updated_hours, _HOUR_KEY, "left_anti")
    )
    symbol_window = Window.partitionBy("symbol")
    hours = other_hours.unionByName(
        _summarize_bars_by_hour(_read_bars_for_hours(store, updated_hours, cutoff))
    ).withColumns(
        {
            "close_before": lag("last_close").over(
                symbol_window.orderBy("period_start")
            ),
            "mean_volume": try_divide(
                F.sum("volume").over(symbol_window),
                F.sum("minutes").over(symbol_window),
            ),
        }
    )
    build_state = col("built")
    mean_volume = col("mean_volume")
    return hours.filter(
        build_state.isNull()
        | ~build_state["close_before"].eqNullSafe(col("close_before"))
        | is_high_volume(build_state["highest_calm"], mean_volume)
        | (
            build_state["lowest_spike"].isNotNull()
            & ~is_high_volume(build_state["lowest_spike"], mean_volume)
        )
    )


def _rebuild_hours(store: MarketStore, stale_hours: DataFrame, cutoff: datetime) -> int:
    """Recompute and upsert the candles for ``stale_hours``, marking the hours as pending until the upsert completes."""
    hours_table = store.table(BAR_HOURS)
    hours_table.upsert(
        stale_hours.withColumn("built", lit(None).cast(_BUILD_STATE_SCHEMA))
    )
    hour_window = Window.partitionBy(_HOUR_KEY).orderBy("candle_time")
    prev_close = when(
        row_number().over(hour_window) > 1, lag("close_price").over(hour_window)
    )
    bars = _read_bars_for_hours(store, stale_hours, cutoff).join(
        stale_hours.select(*_HOUR_KEY, "close_before", "mean_volume"), _HOUR_KEY
    )
    with cached(
        with_change_and_spike_flag(
            bars.withColumn("prev_close", prev_close.otherwise(col("close_before")))
        )
    ) as candles:
        count = store.upsert_candles(candles)
        volume = col("total_volume")
        is_spike = col("is_high_volume")
        build_state = struct(
            first("close_before"),
            F.max(when(~is_spike, volume)),
            F.min(when(is_spike, volume)),
        )
        hours_table.upsert(_summarize_bars_by_hour(candles, build_state))
    return count


def _read_bars_for_hours(
    store: MarketStore, hours: DataFrame, cutoff: datetime
) -> DataFrame:
    bars = store.table(TRADE_BARS).read_periods(hours, HOUR)
    retained_bars = bars.filter(
        col("candle_time") >= cutoff.replace(second=0, microsecond=0)
    )
    return retained_bars.withColumn("period_start", time_bucket("candle_time", HOUR))


def _summarize_bars_by_hour(
    bars: DataFrame, build_state: Column | None = None
) -> DataFrame:
    return bars.groupBy(
        time_bucket("candle_time", HOUR).alias("period_start"), "symbol"
    ).agg(
        F.sum("total_volume").alias("volume"),
        F.count("total_volume").alias("minutes"),
        max_by("close_price", "candle_time").alias("last_close"),
        lit(build_state).cast(_BUILD_STATE_SCHEMA).alias("built"),
    )
