"""Compare the time-sliced series operators with standard window functions and Python loops."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, zeroifnull

from tests.builders import time_at, candle, collect_sorted_rows, table, trade
from wickline.functions.clock import HOUR
from wickline.operators.graph import connected_components
from wickline.operators.series import (
    TRADE_SLICES,
    LastKnown,
    Max,
    Previous,
    Series,
    Sum,
    Total,
    with_decayed_sums,
    with_trailing_volume,
)


@pytest.mark.parametrize("max_rows", [10_000, 16], ids=["by minute", "crowded"])
def test_sliced_scan_matches_window_over_full_series(spark, max_rows):
    rng = random.Random(2)
    times = (
        [time_at(rng.uniform(-3000, 3000)) for _ in range(60)]
        + [time_at(0, 1)] * 30
        + [time_at(0, 2)] * 5
    )
    quantities = [None, None, -1.0, 2.0, 7.0]
    rows = [
        trade(n - 150, rng.choice("AAB"), n, rng.choice(quantities), rng.choice(times))
        for n in range(400)
    ]
    trades_df = table(spark, "trades", rows)
    price = col("price")
    quantity = col("quantity")

    series = replace(
        Series.by_time("trade_time", "trade_id", slices=TRADE_SLICES), max_rows=max_rows
    )
    actual_df = series.scan(
        trades_df,
        a=Sum(quantity),
        b=Max(price),
        c=LastKnown(quantity),
        d=Total(quantity),
        e=Previous(quantity),
    )

    symbol_window = Window.partitionBy("symbol")
    preceding_window = symbol_window.orderBy("trade_time", "trade_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_columns = {
        "a": zeroifnull(F.sum(quantity).over(preceding_window)),
        "b": F.max("price").over(preceding_window),
        "c": last(quantity, ignorenulls=True).over(preceding_window),
        "d": F.sum(quantity).over(symbol_window),
        "e": last(quantity).over(preceding_window),
    }
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        trades_df.withColumns(expected_columns)
    )


def test_decayed_sums_preserve_tiny_values_across_many_blocks(spark):
    numbered_df = spark.range(5000).select(
        lit("A").alias("symbol"), col("id").alias("row_no")
    )
    impulse = (col("row_no") == 3).cast("double")
    sums_df = with_decayed_sums(
        numbered_df, faint=(impulse, 0.93), steady=(col("row_no") % 7.0, 0.5)
    )
    impulse_sum = periodic_sum = 0.0
    for row_no, *actual in collect_sorted_rows(sums_df, "row_no", "faint", "steady"):
        impulse_sum = 0.93 * impulse_sum + (row_no == 3)
        periodic_sum = 0.5 * periodic_sum + row_no % 7
        assert actual == pytest.approx([impulse_sum, periodic_sum], rel=1e-10, abs=0)
    assert row_no == 4999 and 0 < impulse_sum < 1e-150


def test_trailing_volume_keeps_precision_after_outlier_leaves_window(spark):
    volumes = {0: 1e30, 30: 0.1, 60: None, 61: 5.0, 121: 1.0, 300: 1.0}
    candles_df = table(
        spark,
        "candles_1m",
        [candle(time_at(minute), volume=v) for minute, v in volumes.items()],
    )
    actual = collect_sorted_rows(
        with_trailing_volume(candles_df, HOUR),
        "candle_time",
        "baseline_count",
        "baseline_volume",
    )
    assert [row[1:] for row in actual] == [
        (0, None),
        (1, 1e30),
        (2, 5e29),
        (1, 0.1),
        (1, 5.0),
        (0, None),
    ]


def test_connected_components_finds_one_component_per_long_chain(spark):
    nodes = list(range(80))
    random.Random(3).shuffle(nodes)
    chains = [nodes[:70], nodes[70:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, peer int")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )
