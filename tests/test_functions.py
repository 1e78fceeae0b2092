from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import time_at, collect_sorted_rows, table, trade
from wickline.functions.clock import MINUTE, lookback_cutoff, time_bucket
from wickline.functions.measures import ohlcv
from wickline.functions.numbers import correlation, round_decimal, round_float, slope
from wickline.session import setting


def values(spark, *columns):
    return collect_sorted_rows(
        spark.range(1).select(
            *(column.alias(f"c{n}") for n, column in enumerate(columns))
        )
    )[0]


def test_time_bucket_uses_utc_for_pre_epoch_timestamps_in_non_utc_session(spark):
    timestamp = lit(datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC))
    units = ["minute", 15 * MINUTE, "hour", "day", "month", "year"]
    with setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        actual = values(spark, *(time_bucket(timestamp, unit) for unit in units))
    expected_parts = [
        (12, 31, 23, 59),
        (12, 31, 23, 45),
        (12, 31, 23),
        (12, 31),
        (12, 1),
        (1, 1),
    ]
    assert list(actual) == [
        datetime(1969, *parts, tzinfo=UTC) for parts in expected_parts
    ]


def test_time_bucket_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="fortnight"):
        time_bucket("time", "fortnight")


def test_lookback_cutoff_is_not_truncated_and_treats_naive_datetimes_as_utc():
    expected = datetime(2024, 1, 1, 10, 0, 20, tzinfo=UTC)
    assert lookback_cutoff(datetime(2024, 1, 8, 10, 0, 20)) == expected
    assert (
        lookback_cutoff(
            datetime(2024, 1, 8, 12, 0, 20, tzinfo=timezone(timedelta(hours=2)))
        )
        == expected
    )
    with pytest.raises(ValueError):
        lookback_cutoff(expected, days=-1)


def test_round_decimal_and_round_float_differ_on_ties(spark):
    ties = [lit(0.03125), lit(-0.03125)]
    assert values(spark, *(round_decimal(tie, 4) for tie in ties)) == (0.0313, -0.0313)
    assert values(spark, *(round_float(tie, 4) for tie in ties)) == (0.0312, -0.0312)


def test_round_decimal_tolerates_float_error_and_preserves_out_of_range_values(spark):
    numbers = [1.0049999999999, 1e300, float("inf")]
    assert values(spark, *(round_decimal(lit(x), 2) for x in numbers)) == (
        1.01,
        1e300,
        float("inf"),
    )


def test_ohlcv_orders_trades_correctly_with_extreme_ids(spark):
    one_microsecond_later = time_at(seconds=1e-6)
    trades = [
        trade(2**63 - 2, price=1.0),
        trade(2**63 - 1, price=2.0),
        trade(-(2**63), price=3.0, time=one_microsecond_later),
        trade(-(2**63) + 1, price=4.0, time=one_microsecond_later),
    ]
    assert collect_sorted_rows(
        table(spark, "trades", trades).agg(*ohlcv()), "open_price", "close_price"
    ) == [(1, 4)]


def test_undefined_statistics_of_constant_column_are_null(spark):
    points_df = spark.range(7).select(
        lit(0.1).alias("flat"), (col("id") * 0.3).alias("rising")
    )
    stats_df = points_df.agg(
        correlation("flat", "rising").alias("a"),
        slope("rising", "flat").alias("b"),
        slope("flat", "rising").alias("c"),
        correlation("rising", "rising").alias("d"),
    )
    assert collect_sorted_rows(stats_df) == [
        (None, None, pytest.approx(0), pytest.approx(1))
    ]
