"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
)

from wickline.functions.clock import time_bucket
from wickline.operators.messages import filter_accepted, decode_records
from wickline.operators.rollups import explode_by_grain
from wickline.operators.selections import filter_positive

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Tracking this many values keeps the error of a count below 0.1 percent of all rows.
_MAX_ITEMS_TRACKED = 3000


def trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate each symbol's median, 90th and 99th percentile trade value, within 0.05 percent in rank."""
    notional = col("price") * col("quantity")
    return (
        filter_positive(trades.filter(col("symbol").isNotNull()), "price", "quantity")
        .groupBy("symbol")
        .agg(
            count("*").alias("trade_count"),
            percentile_approx(
                notional, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("values"),
        )
        .select(
            "symbol",
            "trade_count",
            *(get("values", i).alias(q) for i, q in enumerate(_QUANTILES))
        )
    )


def distinct_trades(records: DataFrame) -> DataFrame:
    """Count valid topic records and estimate their distinct trade ids per hour, day, month and year.

    One HyperLogLog sketch is built per hour; coarser periods are unions of those sketches.
    """
    hourly_sketches = (
        filter_accepted(decode_records(records))
        .groupBy(time_bucket("appended_at", "hour").alias("hour"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("trade_id", _REGISTER_BITS).alias("ids"),
        )
    )
    return (
        explode_by_grain(hourly_sketches, "hour")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("records").alias("record_count"),
            least(hll_sketch_estimate(hll_union_agg("ids")), F.sum("records")).alias(
                "distinct_trades"
            ),
        )
    )


def common_trade_sizes(trades: DataFrame) -> DataFrame:
    """Find each symbol's most frequent trade quantities using a frequent-items sketch.

    Every quantity occurring in at least 1 percent of the symbol's trades is reported, and none below
    0.5 percent. The threshold is the midpoint, whose distance from both exceeds the sketch's error bound.
    """
    most_common = call_function(
        "approx_top_k", col("quantity"), lit(200), lit(_MAX_ITEMS_TRACKED)
    )
    return (
        filter_positive(trades.filter(col("symbol").isNotNull()), "quantity")
        .groupBy("symbol")
        .agg(count("*").alias("symbol_trades"), most_common.alias("sizes"))
        .select(
            "symbol",
            inline("sizes").alias("quantity", "estimated_count"),
            "symbol_trades",
        )
        .filter(col("estimated_count") >= 0.0075 * col("symbol_trades"))
    )
