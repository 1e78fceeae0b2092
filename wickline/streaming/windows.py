"""Aggregates per symbol and event-time window, stored in a table instead of Spark's state store.

With unbounded lateness, a state store could never evict a window, so each batch is aggregated separately and merged
into the stored rows. Each row records the id of the last batch merged into it, which makes replays idempotent.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wickline.functions.clock import micros
from wickline.scratch import cached
from wickline.sources.store import MarketStore
from wickline.sources.table import TableSpec
from wickline.streaming.runner import Counts, RunLimits, initialize_once, run_stream


@dataclass(frozen=True)
class Measure:
    """A per-trade ``value`` and a ``combine`` aggregate that accepts both raw values and its own partial results."""

    value: Column
    combine: Callable[[str], Column] = F.sum


def count_and_volume_measures() -> dict[str, Measure]:
    """Return measures for the trade count and total quantity."""
    return {"trade_count": Measure(lit(1)), "total_volume": Measure(col("quantity"))}


@dataclass(frozen=True)
class WindowAggregation:
    """An aggregation of ``totals`` and ``derived`` columns over windows of ``length`` that start every ``slide``.

    The ``spec`` table is keyed by symbol and its time column, the window start. It also has a ``batch_id`` column.
    """

    spec: TableSpec
    totals: Mapping[str, Measure]
    length: timedelta
    slide: timedelta | None = None
    derived: Mapping[str, Column] = field(default_factory=dict)

    def maintain(
        self,
        trades: DataFrame,
        store: MarketStore,
        limits: RunLimits,
        lateness: timedelta | None = None,
        on_upsert: Callable[[DataFrame, int], Counts] = lambda _, count: {
            "rows_upserted": count
        },
    ) -> dict[str, int]:
        """Incrementally update the table from a stream of ``trades``, and sum the counts ``on_upsert`` returns.

        ``on_upsert`` is called after each write with the batch's windows and their count. With ``lateness``, trades
        behind the watermark are dropped; Spark then keeps the few open windows in state, and they replace the stored rows.
        """
        table = store.table(self.spec)
        checkpoint = store.checkpoint(self.spec.name)

        def require_empty_table() -> None:
            if not table.is_blank():
                raise ValueError(
                    f"{table.name} has rows but no checkpoint, so trades would be counted twice"
                )

        def process_batch(batch: DataFrame, batch_id: int) -> Counts:
            if lateness is None:
                windows = self._per_window(batch)
                merge = partial(self._added, batch_id)
            else:
                windows, merge = batch, None
            with cached(
                windows.withColumns(
                    {**self.derived, "batch_id": lit(batch_id).cast("long")}
                )
            ) as updates:
                return on_upsert(updates, table.upsert(updates, merge))

        initialize_once(checkpoint, require_empty_table)
        if lateness is None:
            return run_stream(self._values(trades), process_batch, checkpoint, limits)
        watermarked = self._values(trades).withWatermark(
            "trade_time", _format_interval(lateness)
        )
        return run_stream(
            self._per_window(watermarked), process_batch, checkpoint, limits, "update"
        )

    def _values(self, trades: DataFrame) -> DataFrame:
        return trades.select(
            "symbol",
            "trade_time",
            *(measure.value.alias(name) for name, measure in self.totals.items()),
        )

    def _combined(self) -> list[Column]:
        return [
            measure.combine(name).alias(name) for name, measure in self.totals.items()
        ]

    def _per_window(self, values: DataFrame) -> DataFrame:
        window = F.window(
            "trade_time",
            _format_interval(self.length),
            _format_interval(self.slide or self.length),
        )
        windows = values.groupBy(window, "symbol").agg(*self._combined())
        return windows.select(
            col("window.start").alias(self.spec.time), "symbol", *self.totals
        )

    def _added(self, batch_id: int, stored: DataFrame, updates: DataFrame) -> DataFrame:
        key_columns = list(self.spec.key)
        unapplied = updates.join(
            stored.filter(col("batch_id") >= batch_id), key_columns, "left_anti"
        )
        merged = (
            stored.unionByName(unapplied)
            .groupBy(key_columns)
            .agg(*self._combined(), F.max("batch_id").alias("batch_id"))
        )
        return merged.withColumns(dict(self.derived))


def _format_interval(duration: timedelta) -> str:
    return f"{micros(duration)} microseconds"
