"""Streaming alerts for per-minute volume spikes relative to the preceding hour."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from wickline.functions.clock import HOUR, MINUTE, shift, time_bucket
from wickline.functions.measures import is_high_volume
from wickline.operators.keyed import get_affected_periods
from wickline.operators.selections import filter_with_symbol_and_time, filter_positive
from wickline.operators.series import with_trailing_volume
from wickline.schemas import CANDLE_KEY, DOUBLE, LONG, STRING, TIMESTAMP, schema
from wickline.scratch import materialize
from wickline.sources.store import MarketStore
from wickline.sources.table import MUTABLE_PARTITION_HOURS, TableSpec
from wickline.streaming.runner import NO_LIMITS, RunLimits
from wickline.streaming.windows import Measure, WindowAggregation

# The baseline must contain at least this many minutes with trades to raise an alert.
MIN_BASELINE_MINUTES = 5

_VOLUME_SCHEMA = schema(symbol=STRING, candle_time=TIMESTAMP, total_volume=DOUBLE)
MINUTE_VOLUMES = TableSpec(
    "minute_volumes",
    schema(_VOLUME_SCHEMA, batch_id=LONG),
    CANDLE_KEY,
    time="candle_time",
    hours=MUTABLE_PARTITION_HOURS,
)
SPIKE_ALERTS = TableSpec(
    "spike_alerts",
    schema(_VOLUME_SCHEMA, baseline_volume=DOUBLE, baseline_minutes=LONG),
    CANDLE_KEY,
    time="candle_time",
    hours=MUTABLE_PARTITION_HOURS,
)


def spike_alerts(volumes: DataFrame) -> DataFrame:
    """Return the minutes whose volume exceeds twice the mean of the preceding hour's minutes with trades."""
    return (
        with_trailing_volume(volumes, HOUR)
        .withColumnRenamed("baseline_count", "baseline_minutes")
        .filter(col("baseline_minutes") >= MIN_BASELINE_MINUTES)
        .filter(is_high_volume(col("total_volume"), col("baseline_volume")))
    )


def maintain_spike_alerts(
    trades: DataFrame,
    store: MarketStore,
    limits: RunLimits = NO_LIMITS,
    lateness: timedelta | None = None,
) -> dict[str, int]:
    """Incrementally update ``spike_alerts``. A late trade can raise or retract an alert.

    An updated minute affects only the same hour and the next for its symbol, so only those are re-evaluated.
    """
    volumes_table = store.table(MINUTE_VOLUMES)
    alerts_table = store.table(SPIKE_ALERTS)

    def refresh_alerts(changed_df: DataFrame, changed_count: int) -> dict[str, int]:
        hours = materialize(
            _with_adjacent_hours(
                get_affected_periods(changed_df, "candle_time", HOUR), HOUR
            )
        )
        new_alerts = spike_alerts(
            volumes_table.read_periods(_with_adjacent_hours(hours, -HOUR), HOUR)
        )
        alerts_table.replace(
            alerts_table.read_periods(hours, HOUR), _filter_to_hours(new_alerts, hours)
        )
        return {"minutes_judged": changed_count}

    aggregation = WindowAggregation(
        MINUTE_VOLUMES, {"total_volume": Measure(col("quantity"))}, MINUTE
    )
    return aggregation.maintain(
        filter_positive(filter_with_symbol_and_time(trades), "quantity"),
        store,
        limits,
        lateness,
        refresh_alerts,
    )


def _with_adjacent_hours(hours: DataFrame, offset: timedelta) -> DataFrame:
    period_starts = array("period_start", shift("period_start", offset))
    return hours.select(explode(period_starts).alias("period_start"), "symbol")


def _filter_to_hours(df: DataFrame, hours: DataFrame) -> DataFrame:
    with_period_df = df.withColumn("period_start", time_bucket("candle_time", HOUR))
    return with_period_df.join(hours, ["period_start", "symbol"], "left_semi").drop(
        "period_start"
    )
