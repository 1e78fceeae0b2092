"""Backtests of moving-average crossover rules.

Equity compounds once per candle, so log equity is a cumulative sum of log returns. Each block of a symbol's candles
is pre-aggregated to its total return, cumulative high and low, and maximum drawdown. Only those summaries are merged.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    expm1,
    greatest,
    inline,
    lit,
    log,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from wickline.functions.numbers import floor_to
from wickline.operators.selections import closes
from wickline.operators.series import Series, with_bounded_windows

_BLOCK_CANDLES = 4096
# The fast average must exceed the slow one by this fraction, so rounding error can't trigger a trade in a flat market.
_MARGIN = 1e-9
_RULE = ("symbol", "fast_span", "slow_span")


def backtest_trend_rules(
    candles: DataFrame,
    fast_spans: Sequence[int] = (5, 10, 20),
    slow_spans: Sequence[int] = (30, 60, 120),
    fee: float = 0.001,
) -> DataFrame:
    """Backtest each symbol and pair of spans against buy-and-hold, starting from an equity of 1.

    The rule is fully invested from the close after the mean of the last ``fast_span`` closes exceeds that of the
    last ``slow_span``, and otherwise holds cash. Each order costs the fraction ``fee`` of equity. A position still
    open at the end is not liquidated.
    """
    step_returns = _compute_step_returns(
        Series.of_candles().numbered(closes(candles)),
        list(product(fast_spans, slow_spans)),
        fee,
    )
    block_window = Window.partitionBy(*_RULE, "block").orderBy("row_no")
    log_equity = col("level")
    block_stats = (
        step_returns.withColumn("block", floor_to(col("row_no"), _BLOCK_CANDLES))
        .withColumn("level", F.sum("growth").over(block_window))
        .withColumn("fall", F.max(log_equity).over(block_window) - log_equity)
        .groupBy(*_RULE, "block")
        .agg(
            count_if("is_order").alias("orders"),
            F.sum("growth").alias("growth"),
            F.max(log_equity).alias("high"),
            F.min(log_equity).alias("low"),
            F.max("fall").alias("fall"),
            min_by("close_price", "row_no").alias("first_close"),
            max_by("close_price", "row_no").alias("last_close"),
        )
    )
    prior_blocks_window = (
        Window.partitionBy(*_RULE)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_block_drawdown = (
        F.max(log_equity + col("high")).over(prior_blocks_window)
        - log_equity
        - col("low")
    )
    return (
        block_stats.withColumn(
            "level", zeroifnull(F.sum("growth").over(prior_blocks_window))
        )
        .withColumn("fall", greatest("fall", cross_block_drawdown))
        .groupBy(*_RULE)
        .agg(
            F.sum("orders").alias("order_count"),
            exp(F.sum("growth")).alias("final_equity"),
            F.abs(expm1(-F.max("fall"))).alias("max_drawdown"),
            (max_by("last_close", "block") / min_by("first_close", "block")).alias(
                "hold_equity"
            ),
        )
    )


def _compute_step_returns(
    numbered_closes: DataFrame, rules: list[tuple[int, int]], fee: float
) -> DataFrame:
    """Compute the log return (``growth``) per candle and rule, and flag orders at the close (``is_order``)."""
    price = col("close_price")

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        moving_averages = {
            f"mean_{span}_{lag}": avg(price).over(
                window.rowsBetween(1 - span - lag, -lag)
            )
            for span, lag in product(spans, (1, 2))
        }
        return moving_averages | {"move": log(price / F.lag(price).over(window))}

    def has_long_signal(fast: int, slow: int, lag: int) -> Column:
        is_above = col(f"mean_{fast}_{lag}") > col(f"mean_{slow}_{lag}") * (1 + _MARGIN)
        return (col("row_no") >= slow - 1 + lag) & is_above

    def build_step_struct(fast: int, slow: int) -> Column:
        is_long = has_long_signal(fast, slow, 1)
        was_long = has_long_signal(fast, slow, 2)
        log_return = when(was_long, col("move")).otherwise(0.0) + when(
            is_long != was_long, math.log1p(-fee)
        ).otherwise(0.0)
        columns = {
            "fast_span": lit(fast),
            "slow_span": lit(slow),
            "is_order": is_long != was_long,
            "growth": log_return,
        }
        return struct(*(value.alias(name) for name, value in columns.items()))

    spans = sorted({span for rule in rules for span in rule})
    rolling_stats = with_bounded_windows(
        numbered_closes,
        col("row_no"),
        build_lookback_columns,
        width=_BLOCK_CANDLES,
        behind=spans[-1] + 1,
    )
    return rolling_stats.select(
        "symbol",
        "row_no",
        price,
        inline(array(*(build_step_struct(*rule) for rule in rules))),
    )
