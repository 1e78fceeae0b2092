"""Deduplication and ranking by key, and key lookups of a batch against a much larger table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
)

from wickline.functions.clock import time_bucket, utc_date
from wickline.schemas import TIMESTAMP

# Maximum number of keys to broadcast. A key is at most an id, a timestamp and a symbol: about 50 bytes.
MAX_BROADCAST_KEYS = 1_000_000
# Number of equal-width buckets for a batch's ids, and the maximum number of scan ranges they are merged into.
_ID_BLOCKS, _ID_RANGES = 1 << 14, 16


def first_by(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``. Duplicates are reduced map-side before the shuffle."""
    return _deduplicate_by_key(df, key, order, min_by)


def last_by(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Duplicates are reduced map-side before the shuffle."""
    return _deduplicate_by_key(df, key, order, max_by)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, numbered from 1 in ``rank_col``.

    Spark pushes the row-number limit down to each map task, so a large group is never shuffled in full.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= count
    )


def find_new_or_changed(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in ``stored`` or whose ``value_cols`` differ."""
    same_key = [col(f"old.{name}") == col(f"new.{name}") for name in key]
    same_values = [
        col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
        for name in value_cols
        if name not in key
    ]
    return incoming.alias("new").join(
        stored.alias("old"), same_key + same_values, "left_anti"
    )


def get_affected_periods(df: DataFrame, time: str, length: timedelta) -> DataFrame:
    """Return the distinct (``period_start``, ``symbol``) pairs covered by ``df``."""
    return df.select(
        time_bucket(time, length).alias("period_start"), "symbol"
    ).distinct()


@dataclass(frozen=True)
class KeySet:
    """A batch's join keys, with their count and range.

    Scans of a stored table are pruned to the range, also skipping the largest gaps between sparse ids. Small key
    sets are broadcast to avoid shuffling the table; otherwise both sides are shuffled by key.
    """

    keys: DataFrame
    count: int
    low: Column
    high: Column
    days: list[str] | None
    id_ranges: Sequence[tuple[int, int]] = ()

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str]) -> "KeySet":
        """Build a key set from ``key_cols`` of ``df``. The range and any days come from the leading column."""
        leading_col = key_cols[0]
        is_timestamp = df.schema[leading_col].dataType == TIMESTAMP
        value = unix_micros(leading_col) if is_timestamp else col(leading_col)
        days = (
            collect_set(utc_date(leading_col)).cast("array<string>")
            if is_timestamp
            else lit(None)
        )
        count, low, high, days = df.agg(
            F.count("*"), F.min(value), F.max(value), days
        ).first()
        bounds = [
            timestamp_micros(lit(x)) if is_timestamp else lit(x) for x in (low, high)
        ]
        is_sparse = leading_col == "trade_id" and count and high - low > 16 * count
        return cls(
            df.select(*key_cols),
            count,
            *bounds,
            days,
            _id_ranges(df, low, high) if is_sparse else (),
        )

    def find_in(self, stored: DataFrame) -> DataFrame:
        """Return the rows of ``stored`` that match one of the keys."""
        keys = broadcast(self.keys) if self._is_small else self.keys.distinct()
        return self._in_range(stored).join(keys, self.keys.columns, "left_semi")

    def without_stored(self, batch: DataFrame, stored: DataFrame) -> DataFrame:
        """Return the rows of ``batch`` whose key is not in ``stored``. Assumes stored keys are unique."""
        if self._is_small:
            existing = broadcast(self.find_in(stored).select(self.keys.columns))
        else:
            existing = self._in_range(stored)
        return batch.join(existing, self.keys.columns, "left_anti").select(
            batch.columns
        )

    @property
    def _is_small(self) -> bool:
        return self.count <= MAX_BROADCAST_KEYS

    def _in_range(self, stored: DataFrame) -> DataFrame:
        leading_col = col(self.keys.columns[0])
        return stored.filter(
            reduce(
                or_,
                (
                    leading_col.between(*bounds)
                    for bounds in self.id_ranges or [(self.low, self.high)]
                ),
            )
        )


def insert_if_absent(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], arrival: Sequence[str]
) -> DataFrame:
    """Return the rows to insert into a first-write-wins table: the earliest arrival for each new key."""
    return (
        first_by(incoming, key, arrival)
        .join(stored, list(key), "left_anti")
        .select(stored.columns)
    )


def _id_ranges(trades: DataFrame, low: int, high: int) -> list[tuple[int, int]]:
    """Return a few ranges covering all trade ids, split at the largest gaps (e.g. between symbols' id sequences)."""
    bucket = expr(f"trade_id div {(high - low) // _ID_BLOCKS + 1}")
    buckets = sorted(
        row[1:]
        for row in trades.groupBy(bucket)
        .agg(F.min("trade_id"), F.max("trade_id"))
        .collect()
    )
    gaps = sorted(
        ((left[1], right[0]) for left, right in pairwise(buckets)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = [
        low,
        *sorted(bound for gap in gaps[: _ID_RANGES - 1] for bound in gap),
        high,
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row")
    )
    return deduplicated.select(*key, "_row.*").select(df.columns)
