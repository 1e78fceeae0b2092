"""Ordered computations that never put a whole series into one task.

A window partitioned by symbol alone sends a dominant symbol to a single task. The operators here
cut each series into slices along its order, such as days or ranges of ids, work on the slices in
parallel and pass only a summary row, or a narrow overlap, from one slice to the next.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from wickline.functions.clock import DAY, HOUR, MINUTE, micros, shift, time_bucket
from wickline.functions.numbers import floor_to, log_scale
from wickline.scratch import materialize, materialize_and_measure

# Slice widths for series with at most one row per minute or hour, and for raw trades.
MINUTE_SLICES = (DAY,)
HOUR_SLICES = (1000 * HOUR,)
TRADE_SLICES = (MINUTE, DAY)

# A slice with more rows than this is crowded, and is cut more finely.
MAX_SLICE_ROWS = 500_000

_ID_BLOCK_SIZE = 2**20
_DECAY_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class SeriesAggregate(ABC):
    """Something to know about the other rows of a series, which can be put together from its slices."""

    value: Column

    @abstractmethod
    def of_slice(self, order: Column) -> Column:
        """The aggregate that stands for a whole slice."""

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """The result for a series that is all inside ``window``."""

    @abstractmethod
    def continued(self, window: WindowSpec, carried: Column) -> Column:
        """The result inside a slice, given what is ``carried`` in from the other slices."""


class Sum(SeriesAggregate):
    """The sum of a value over all earlier rows; 0 without any."""

    def of_slice(self, order: Column) -> Column:
        return F.sum(self.value)

    def over(self, window: WindowSpec) -> Column:
        return coalesce(F.sum(self.value).over(_earlier(window)), lit(0))

    def continued(self, window: WindowSpec, carried: Column) -> Column:
        return carried + self.over(window)


class Max(SeriesAggregate):
    """The greatest value among all earlier rows; null without any."""

    def of_slice(self, order: Column) -> Column:
        return F.max(self.value)

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(_earlier(window))

    def continued(self, window: WindowSpec, carried: Column) -> Column:
        return greatest(carried, self.over(window))


class Previous(SeriesAggregate):
    """The value of the row just before, even if it is null."""

    def of_slice(self, order: Column) -> Column:
        return max_by(self.value, order)

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def continued(self, window: WindowSpec, carried: Column) -> Column:
        return when(row_number().over(window) == 1, carried).otherwise(
            self.over(window)
        )


class LastKnown(SeriesAggregate):
    """The latest non-null value among all earlier rows."""

    def of_slice(self, order: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), order))

    def over(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(_earlier(window))

    def continued(self, window: WindowSpec, carried: Column) -> Column:
        return coalesce(self.over(window), carried)


class Total(SeriesAggregate):
    """The sum of a value over the whole series, this row and later ones included."""

    def of_slice(self, order: Column) -> Column:
        return F.sum(self.value)

    def over(self, window: WindowSpec) -> Column:
        whole = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return F.sum(self.value).over(whole)

    def continued(self, window: WindowSpec, carried: Column) -> Column:
        return carried


@dataclass(frozen=True)
class Series:
    """How rows form ordered series, and how those are sliced.

    ``keys`` name a series and ``order`` sorts it without ties; neither may be null. ``position``
    is an integer that never falls along that order. It is cut at multiples of ``widths[0]``, the
    summaries of those slices are cut at multiples of ``widths[1]``, and so on.

    If ``order`` has tie-breakers, any number of rows can share a position, so no width bounds a
    slice. Slices are then measured, and those with over ``max_rows`` are cut further: by exact
    position and by ``tie_cuts``, ranges of the tie-breakers.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    position: Column
    widths: tuple[int, ...]
    max_rows: int | None = MAX_SLICE_ROWS
    tie_cuts: tuple[Column, ...] = ()

    @classmethod
    def by_time(
        cls, *order: str, slices: Sequence[timedelta], keys: Sequence[str] = ("symbol",)
    ) -> "Series":
        """Ordered by a timestamp column and any integer tie-breakers after it."""
        return cls(
            tuple(keys), order, unix_micros(order[0]), tuple(map(micros, slices))
        )

    @classmethod
    def by_number(cls, number: str, keys: Sequence[str] = ("symbol",)) -> "Series":
        """Ordered by distinct 64-bit integers, however dense or sparse."""
        return cls(
            tuple(keys), (number,), col(number), (_ID_BLOCK_SIZE, _ID_BLOCK_SIZE**2)
        )

    @classmethod
    def by_amount(cls, amount: str, keys: Sequence[str] = ("symbol",)) -> "Series":
        """Ordered by distinct non-negative doubles, in slices about nine percent wide."""
        return cls(tuple(keys), (amount,), log_scale(amount), (2**29,))

    @classmethod
    def of_candles(cls) -> "Series":
        """Each symbol's minute candles in time order."""
        return cls.by_time("candle_time", slices=MINUTE_SLICES)

    def scan(self, rows: DataFrame, **folds: SeriesAggregate) -> DataFrame:
        """Add one column per fold, equal to what a window over the unsliced series would give."""
        if not self.widths:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {name: fold.over(window) for name, fold in folds.items()}
            )

        # A cut that can't be null gets no inferred filter from the join below. Both sides then
        # keep the same plan for ``rows`` and can share its last shuffle.
        start = coalesce(floor_to(self.position, self.widths[0]), lit(0))
        cuts = {
            f"_cut{len(self.widths)}_{n}": cut
            for n, cut in enumerate((start, *self.tie_cuts))
        }
        slice_key = [*self.keys, *cuts]
        sliced = rows.withColumns(cuts)
        has_ties = len(self.order) > 1
        order = struct(*self.order) if has_ties else col(self.order[0])
        summaries = sliced.groupBy(*slice_key).agg(
            count("*").alias("_size"),
            *(fold.of_slice(order).alias(name) for name, fold in folds.items()),
        )
        if has_ties and self.max_rows:
            summaries, largest = materialize_and_measure(summaries, F.max("_size"))
            if (largest or 0) > self.max_rows:
                crowded = summaries.filter(col("_size") > self.max_rows).select(
                    *slice_key, "_size"
                )
                marked = sliced.join(materialize(crowded), slice_key, "left")
                finer = self._cut_further(col("_size").isNotNull(), start)
                return finer.scan(marked, **folds).select(*rows.columns, *folds)

        carried = {
            f"_{name}": replace(fold, value=col(name)) for name, fold in folds.items()
        }
        of_slices = Series(
            self.keys, tuple(cuts), col(next(iter(cuts))), self.widths[1:], None
        )
        carries = of_slices.scan(summaries, **carried).select(*slice_key, *carried)
        window = Window.partitionBy(*slice_key).orderBy(*self.order)
        results = [
            fold.continued(window, col(f"_{name}")).alias(name)
            for name, fold in folds.items()
        ]
        return sliced.join(carries, slice_key).select(*rows.columns, *results)

    def numbered(self, rows: DataFrame, name: str = "row_no") -> DataFrame:
        """Add each row's place in its series, counted from 0."""
        return self.scan(rows, **{name: Sum(lit(1))})

    def _cut_further(self, is_crowded: Column, slice_start: Column) -> "Series":
        """This series with one more level of slices, in which those that aren't crowded stay whole."""
        *exact, last = map(col, self.order[1:])
        ranges = (*exact, floor_to(last, math.ceil(self.max_rows / 8)))
        return replace(
            self,
            position=when(is_crowded, self.position).otherwise(slice_start),
            widths=(1, *self.widths),
            max_rows=None,
            tie_cuts=tuple(when(is_crowded, cut).otherwise(0) for cut in ranges),
        )


def with_bounded_windows(
    rows: DataFrame,
    position: Column,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    width: int,
    behind: int = 0,
    ahead: int = 0,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Add window columns that look at most ``behind`` and ``ahead`` along an integer ``position``.

    Rows near the edge of a slice are lent to the next one, so one shuffle is enough. ``columns``
    receives a window ordered by ``position`` and chooses the frames.
    """
    slices = sequence(
        floor_to(position - ahead, width),
        floor_to(position + behind, width),
        lit(width),
    )
    window = Window.partitionBy(*keys, "_slice").orderBy("_position")
    return (
        rows.select("*", position.alias("_position"), explode(slices).alias("_slice"))
        .withColumns(dict(columns(window)))
        .filter(col("_slice") == floor_to(col("_position"), width))
        .drop("_slice", "_position")
    )


def with_nearby_minutes(
    rows: DataFrame,
    columns: Mapping[str, tuple[Column, int, int]],
    time: str = "candle_time",
    slices: Sequence[timedelta] = MINUTE_SLICES,
) -> DataFrame:
    """Add columns given as ``(aggregate, first, last)``, over a symbol's rows near each row.

    ``first`` and ``last`` count minutes from the row's ``time`` and are both included.
    """
    minute = micros(MINUTE)

    def framed(window: WindowSpec) -> dict[str, Column]:
        return {
            name: aggregate.over(window.rangeBetween(first * minute, last * minute))
            for name, (aggregate, first, last) in columns.items()
        }

    offsets = [
        0,
        *(offset * minute for _, *frame in columns.values() for offset in frame),
    ]
    reach = {"behind": -min(offsets), "ahead": max(offsets)}
    return with_bounded_windows(
        rows, unix_micros(time), framed, width=micros(slices[0]), **reach
    )


def with_trailing_volume(candles: DataFrame, span: timedelta) -> DataFrame:
    """Add ``baseline_count`` and ``baseline_volume``: the non-null volumes of the ``span`` before.

    The span includes its start and excludes the candle itself. With time cut into blocks of that
    length, it is the tail of the previous block plus the head of the candle's own. Both are running
    sums, so the cost per row doesn't grow with the span and no sum is ever subtracted from another.
    """
    length = micros(span)
    time = unix_micros("candle_time")
    lent = col("_lent")
    doubled = candles.withColumn(
        "_lent", explode(array(lit(False), lit(True)))
    ).withColumns(
        {
            "_block": floor_to(time, length) + when(lent, length).otherwise(0),
            "_offset": pmod(time, lit(length)),
        }
    )
    block = Window.partitionBy("symbol", "_block")
    head = _earlier(block.orderBy("_offset", "_lent"))
    tail = _earlier(block.orderBy(desc("_offset"), desc("_lent")))
    own = when(~lent, col("total_volume"))
    borrowed = when(lent, col("total_volume"))
    summed = doubled.withColumns(
        {
            "baseline_count": count(own).over(head) + count(borrowed).over(tail),
            "_sum": zeroifnull(F.sum(own).over(head))
            + zeroifnull(F.sum(borrowed).over(tail)),
        }
    )
    mean = try_divide("_sum", "baseline_count").alias("baseline_volume")
    return summed.filter(~lent).select(*candles.columns, "baseline_count", mean)


def with_decayed_sums(numbered: DataFrame, **sums: tuple[Column, float]) -> DataFrame:
    """Solve ``y[n] = decay * y[n - 1] + term[n]`` per symbol, for each ``name=(term, decay)``.

    ``numbered`` has a gapless ``row_no`` from 0. Within a block of rows the recurrence is a running
    sum of rescaled terms. A block's final sum enters later blocks as one more term, for as long as
    its weight is above zero in double precision, so no warm-up period is cut short.
    """
    decays = {name: decay for name, (_, decay) in sums.items()}
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError("a decay must lie strictly between 0 and 1")
    # Blocks are short enough for the rescaling, decay ** -size, to stay below 1e100.
    size = max(1, min(_DECAY_BLOCK_SIZE, int(-100 / math.log10(min(decays.values())))))
    reach = math.ceil(math.log(math.ulp(0.0)) / (size * math.log(max(decays.values()))))

    def decayed(name: str, steps: Column) -> Column:
        return col(name) * F.pow(lit(decays[name]), steps)

    step = col("_step")
    terms = numbered.withColumns(
        {
            "_block": floor_to(col("row_no"), size),
            "_step": col("row_no") % size,
            **{name: term for name, (term, _) in sums.items()},
        }
    )
    inherited = (
        terms.groupBy("symbol", "_block")
        .agg(
            count("*").alias("_rows"),
            *(F.sum(decayed(n, size - 1 - step)).alias(n) for n in sums),
        )
        .filter(col("_rows") == size)
        .withColumn("_skipped", explode(sequence(lit(0), lit(reach))))
        .select(
            "symbol",
            (col("_block") + (col("_skipped") + 1) * size).alias("_block"),
            lit(-1).alias("_step"),
            *(decayed(name, col("_skipped") * size).alias(name) for name in sums),
        )
    )
    block = Window.partitionBy("symbol", "_block").orderBy("_step")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        terms.unionByName(inherited, allowMissingColumns=True)
        .withColumns({name: F.sum(decayed(name, -step)).over(so_far) for name in sums})
        .filter(step >= 0)
        .select(*numbered.columns, *(decayed(name, step).alias(name) for name in sums))
    )


def merge_runs(pieces: DataFrame, gap: timedelta, *measures: Column) -> DataFrame:
    """Merge each symbol's pieces of time that follow one another within ``gap`` into runs.

    Pieces have a ``start_time`` and an ``end_time``, don't overlap and don't cross midnight.
    ``measures`` are named aggregates that can be applied to their own results, such as sums. Days
    are merged on their own first; only runs that reach a midnight then meet those of other days.
    """

    def merge(rows: DataFrame, lane: Column) -> DataFrame:
        window = Window.partitionBy("symbol", "_lane").orderBy("start_time")
        continues = col("start_time") <= shift(lag("end_time").over(window), gap)
        return (
            rows.withColumn("_lane", lane)
            .withColumn("_starts", when(continues, 0).otherwise(1))
            .withColumn("_run", F.sum("_starts").over(window))
            .groupBy("symbol", "_lane", "_run")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                *measures,
            )
            .drop("_lane", "_run")
        )

    day = time_bucket("start_time", DAY)
    is_inside_day = time_bucket(shift("start_time", -gap), DAY) == time_bucket(
        shift("end_time", gap), DAY
    )
    return merge(merge(pieces, day), when(is_inside_day, day))


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
