"""Check physical plan properties that determine query performance at scale."""

import re

import pytest

from wickline.plans.catalog import QUERIES


def get_final_plan(spark, data_root, query_name):
    df = QUERIES[query_name](spark, str(data_root / "sf0.001"))
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("candles_from_trades", "price"),
        ("taker_flow", "quantity"),
        ("trade_id_collisions", "record_value"),
    ],
)
def test_large_input_is_scanned_once(spark, data_root, name, column):
    assert (
        len(
            re.findall(
                rf"FileScan parquet \[[^\]]*\b{column}#",
                get_final_plan(spark, data_root, name),
            )
        )
        == 1
    )


def test_minute_bars_need_one_shuffle_and_no_sort(spark, data_root):
    plan = get_final_plan(spark, data_root, "minute_bars")
    assert (
        plan.count("Exchange") == 1
        and "Sort" not in plan
        and "is_buyer_maker" not in plan
    )


@pytest.mark.parametrize("name", ["normalize_trades", "decode_trades"])
def test_messages_are_parsed_once_without_python_udfs(spark, data_root, name):
    plan = get_final_plan(spark, data_root, name)
    assert plan.count("parseJson") == plan.count("regexp_replace") == 1
    assert "Python" not in plan and "Exchange" not in plan
