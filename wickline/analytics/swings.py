"""Turning point detection: peaks and troughs confirmed by a price reversal.

Detection is a fold over close prices whose state is the current swing's direction and extreme. Days
are processed in parallel, so each needs its entry state. That comes from a much shorter fold over
summaries of the preceding days:

* most days are decisive: they contain a move that gives the same end state for every entry state, so
  that end state summarizes them;
* a calm day, whose range is too narrow to contain a reversal, is summarized by its highest and lowest
  close;
* rarely, a day is ambiguous (``is_unclear``) because its range or a rebound is very close to the
  threshold. It is first treated as calm, then folded in full from the resulting entry state, and
  corrected until the states converge.

As a result, no row holds more than one day's closes, or two closes per day.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    inline,
    last,
    least,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    when,
)

from wickline.functions.clock import time_bucket
from wickline.operators.selections import closes
from wickline.operators.series import MINUTE_SLICES, Series
from wickline.scratch import materialize, materialize_and_measure

_SYMBOL_DAY_KEY = ["symbol", "day"]
_STATE_SCHEMA = "struct<rising:boolean,time:timestamp,price:double>"
_TURNING_POINT_SCHEMA = f"struct<extreme:{_STATE_SCHEMA},confirmed_time:timestamp>"


def price_swings(candles: DataFrame, reversal_threshold: float = 0.01) -> DataFrame:
    """Return each symbol's confirmed peaks and troughs, numbered from 1, assuming an initial upswing."""
    rule = _ReversalRule(fall=1 - reversal_threshold, rise=1 + reversal_threshold)
    days, ambiguous_count = materialize_and_measure(
        _summarize_days(closes(candles), rule), count_if("is_unclear")
    )
    entry_states = (
        _resolve_entry_states(days, rule)
        if ambiguous_count
        else _compute_entry_states(days, rule)
    )
    with_entry = days.select("symbol", "day", "points").join(
        entry_states, _SYMBOL_DAY_KEY
    )
    turning_points = materialize(
        with_entry.select("symbol", inline(rule.turns(col("entry"), col("points"))))
    )
    return (
        Series.by_time("confirmed_time", slices=MINUTE_SLICES)
        .numbered(turning_points)
        .select(
            "symbol",
            (col("row_no") + 1).alias("swing_no"),
            when(col("extreme.rising"), "peak").otherwise("trough").alias("kind"),
            col("extreme.time").alias("turn_time"),
            col("extreme.price").alias("turn_price"),
            "confirmed_time",
        )
    )


@dataclass(frozen=True)
class _ReversalRule:
    """State transition rule: a close that reaches ``fall`` or ``rise`` times the extreme reverses the swing."""

    fall: float
    rise: float

    @staticmethod
    def start() -> Column:
        """Return the initial state: an upswing from zero, so the first close becomes the extreme."""
        return struct(lit(True), lit(None), lit(0.0)).cast(_STATE_SCHEMA)

    def step(self, state: Column, point: Column) -> Column:
        price = point["price"]
        extreme = state["price"]
        is_rising = state["rising"]
        is_up_move = when(is_rising, price > extreme).otherwise(
            price >= extreme * self.rise
        )
        is_down_move = when(is_rising, price <= extreme * self.fall).otherwise(
            price < extreme
        )
        next_state = struct(
            is_up_move.alias("rising"),
            point["time"].alias("time"),
            price.alias("price"),
        )
        return when(is_up_move | is_down_move, next_state).otherwise(state)

    def through(self, state: Column, points: Column) -> Column:
        return aggregate(points, state, self.step)

    def turns(self, state: Column, points: Column) -> Column:
        def accumulate_turning_points(acc: Column, point: Column) -> Column:
            previous_state = acc["state"]
            next_state = self.step(previous_state, point)
            turning_point = struct(
                previous_state.alias("extreme"), point["time"].alias("confirmed_time")
            )
            turning_points = when(
                next_state["rising"] == previous_state["rising"], acc["turns"]
            ).otherwise(concat(acc["turns"], array(turning_point)))
            return struct(next_state.alias("state"), turning_points.alias("turns"))

        initial_acc = struct(
            state.alias("state"),
            array().cast(f"array<{_TURNING_POINT_SCHEMA}>").alias("turns"),
        )
        return aggregate(points, initial_acc, accumulate_turning_points)["turns"]


def _summarize_days(close_prices: DataFrame, rule: _ReversalRule) -> DataFrame:
    """Return one row per symbol and day with its ``points``, its two extremes and, if decisive, its ``end`` state."""
    price, time, high, low = map(col, ("close_price", "candle_time", "high", "low"))
    preceding_rows = (
        Window.partitionBy(_SYMBOL_DAY_KEY)
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The lowest close so far at which an intraday upswing could have started.
    rebound = F.min(when(price >= low * rule.rise, price)).over(preceding_rows)
    # A new daily high or low that becomes the extreme regardless of the day's entry state.
    is_decisive = ((price > high) & (low <= price * rule.fall)) | (
        (price < low) & (price <= least(high, rebound) * rule.fall)
    )
    point = struct(time.alias("time"), price.alias("price"))
    days = (
        close_prices.withColumn("day", time_bucket(time, "day"))
        .withColumns(
            {
                "high": F.max(price).over(preceding_rows),
                "low": F.min(price).over(preceding_rows),
            }
        )
        .withColumn("is_decisive", coalesce(is_decisive, lit(False)))
        .groupBy(_SYMBOL_DAY_KEY)
        .agg(
            sort_array(collect_list(point)).alias("points"),
            bool_or("is_decisive").alias("is_decisive"),
            min_by(point, struct(-price, time)).alias("highest"),
            min_by(point, struct(price, time)).alias("lowest"),
        )
    )
    is_calm = col("highest.price") < col("lowest.price") * rule.rise
    return days.select(
        *_SYMBOL_DAY_KEY,
        "points",
        when(col("is_decisive"), rule.through(rule.start(), col("points"))).alias(
            "end"
        ),
        sort_array(array("highest", "lowest")).alias("stand_ins"),
        (~col("is_decisive") & ~is_calm).alias("is_unclear"),
    )


def _compute_entry_states(days: DataFrame, rule: _ReversalRule) -> DataFrame:
    """Compute the ``entry`` state per symbol and day. Each run of days up to a known ``end`` is folded separately."""

    def append_end_state(states: Column, day: Column) -> Column:
        return array_append(
            states, rule.through(element_at(states, -1), day["stand_ins"])
        )

    preceding_days = (
        Window.partitionBy("symbol")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_state = coalesce(
        last("end", ignorenulls=True).over(preceding_days), rule.start()
    )
    return (
        days.withColumns(
            {"run": count("end").over(preceding_days), "origin": initial_state}
        )
        .groupBy("symbol", "run", "origin")
        .agg(sort_array(collect_list(struct("day", "stand_ins"))).alias("days"))
        .withColumns(
            {
                "day": col("days.day"),
                "entry": aggregate("days", array("origin"), append_end_state),
            }
        )
        .select("symbol", inline(arrays_zip("day", "entry")))
    )


def _resolve_entry_states(days: DataFrame, rule: _ReversalRule) -> DataFrame:
    """Recompute entry states until all ambiguous days converge. Each pass resolves at least one day per symbol."""
    estimates = days
    while True:
        entry_states = materialize(_compute_entry_states(estimates, rule))
        actual_end, approx_end = (
            rule.through(col("entry"), col(name)) for name in ("points", "stand_ins")
        )
        checks = {
            "correction": nullif(actual_end, approx_end),
            "wrong": actual_end != coalesce("end", approx_end),
        }
        checked = (
            estimates.filter("is_unclear")
            .join(entry_states, _SYMBOL_DAY_KEY)
            .withColumns(checks)
            .select(*_SYMBOL_DAY_KEY, *checks)
        )
        corrections, mismatch_count = materialize_and_measure(
            checked, count_if("wrong")
        )
        if not mismatch_count:
            return entry_states
        estimates = days.join(corrections, _SYMBOL_DAY_KEY, "left").withColumn(
            "end", coalesce("end", "correction")
        )
