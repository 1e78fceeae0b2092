"""Sessionize trades per symbol to expose inactivity gaps and feed outages.

Spark's session windows send all of a symbol's trades to one task and can't emit updates. Here trades
are pre-aggregated into bursts: tumbling windows as long as the session gap, so that no burst can span
two sessions. The much smaller set of bursts is then merged into sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wickline.functions.clock import DAY, MINUTE, collect_timestamp, shift
from wickline.operators.selections import filter_with_symbol_and_time
from wickline.operators.series import merge_runs
from wickline.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from wickline.scratch import materialize
from wickline.sources.store import MarketStore
from wickline.sources.table import MUTABLE_PARTITION_HOURS, TableSpec
from wickline.streaming.runner import NO_LIMITS, RunLimits
from wickline.streaming.windows import (
    Measure,
    WindowAggregation,
    count_and_volume_measures,
)

_TOTALS_SCHEMA = schema(trade_count=LONG, total_volume=DOUBLE)
BURSTS = TableSpec(
    "trading_bursts",
    schema(
        schema(
            symbol=STRING,
            window_start=TIMESTAMP,
            start_time=TIMESTAMP,
            end_time=TIMESTAMP,
        ),
        _TOTALS_SCHEMA,
        batch_id=LONG,
    ),
    key=("window_start", "symbol"),
    time="window_start",
    hours=MUTABLE_PARTITION_HOURS,
)
SESSIONS = TableSpec(
    "feed_sessions",
    schema(
        schema(symbol=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP),
        _TOTALS_SCHEMA,
    ),
    key=("session_end", "symbol"),
    time="session_end",
)


def maintain_sessions(
    trades: DataFrame,
    store: MarketStore,
    limits: RunLimits = NO_LIMITS,
    lateness: timedelta | None = None,
    max_pause: timedelta = 5 * MINUTE,
) -> dict[str, int]:
    """Incrementally update ``feed_sessions``, including open sessions. A late trade can merge two sessions."""
    if DAY % max_pause:
        raise ValueError("max_pause must divide a day")
    bursts = store.table(BURSTS)
    sessions = store.table(SESSIONS)

    def rebuild_sessions(
        changed_bursts: DataFrame, upserted_count: int
    ) -> dict[str, int]:
        if not upserted_count:
            return {}
        candidate_sessions = sessions.read(
            start=collect_timestamp(changed_bursts, F.min("start_time")) - max_pause
        )
        affected_starts = materialize(
            _find_earliest_affected_starts(
                changed_bursts, candidate_sessions, max_pause
            )
        )
        min_start = collect_timestamp(affected_starts, F.min("since"))
        recent_bursts = (
            bursts.read(start=min_start - max_pause)
            .join(affected_starts, "symbol")
            .filter("start_time >= since")
        )
        stale_sessions = (
            sessions.read(start=min_start)
            .join(affected_starts, "symbol")
            .filter("session_start >= since")
        )
        sessions.replace(stale_sessions, _sessionize_bursts(recent_bursts, max_pause))
        return {"bursts_upserted": upserted_count}

    trade_time = col("trade_time")
    measures = count_and_volume_measures() | {
        "start_time": Measure(trade_time, F.min),
        "end_time": Measure(trade_time, F.max),
    }
    return WindowAggregation(BURSTS, measures, max_pause).maintain(
        filter_with_symbol_and_time(trades), store, limits, lateness, rebuild_sessions
    )


def _find_earliest_affected_starts(
    changed_bursts: DataFrame, sessions: DataFrame, max_pause: timedelta
) -> DataFrame:
    """For each changed symbol, return the start of the earliest session that a changed burst can affect."""
    burst_starts = changed_bursts.groupBy("symbol").agg(
        F.min("start_time").alias("since")
    )
    affected_sessions = sessions.join(burst_starts, "symbol").filter(
        shift("session_end", max_pause) >= col("since")
    )
    starts = burst_starts.union(affected_sessions.select("symbol", "session_start"))
    return starts.groupBy("symbol").agg(F.min("since").alias("since"))


def _sessionize_bursts(bursts: DataFrame, max_pause: timedelta) -> DataFrame:
    sessions = merge_runs(
        bursts, max_pause, *(F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names)
    )
    return sessions.withColumnsRenamed(
        {"start_time": "session_start", "end_time": "session_end"}
    )
