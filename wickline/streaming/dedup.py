"""Deduplicate replayed trades for as long as their first occurrence is within retention.

Spark's built-in deduplication evicts keys by watermark. Here a key's dedup window lasts until the
emitted trade expires, which depends on its trade time, so the output table serves as the state.
It is partitioned by trade time, and a batch reads only the days that can still have an open window.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    exists,
    size,
    sort_array,
    struct,
    when,
)

from wickline.functions.clock import DAY, RETENTION_DAYS, collect_timestamp, shift
from wickline.operators.keyed import KeySet, top_per_group
from wickline.operators.messages import filter_accepted, decode_records
from wickline.schemas import TOPIC_ARRIVAL_ORDER, TOPIC_POSITION, TRADES, schema
from wickline.scratch import materialize, materialize_and_measure
from wickline.sources.store import MarketStore
from wickline.sources.table import TableSpec
from wickline.streaming.runner import NO_LIMITS, RunLimits, run_feed

# Maximum number of records per trade id scanned sequentially in one task.
DEDUP_CHUNK_SIZE = 1000

DEDUPLICATED_TRADES = TableSpec(
    "passed_trades",
    schema(TOPIC_POSITION, TRADES),
    key=("trade_time", *TOPIC_ARRIVAL_ORDER),
    time="trade_time",
)


def suppress_replays(
    records: DataFrame,
    store: MarketStore,
    limits: RunLimits = NO_LIMITS,
    days: int = RETENTION_DAYS,
) -> dict[str, int]:
    """Append each record to ``passed_trades`` unless it duplicates the id of a trade still within retention."""
    output_table = store.table(DEDUPLICATED_TRADES)
    retention = days * DAY

    def process_batch(decoded: DataFrame) -> dict[str, int]:
        candidates = filter_accepted(decoded)
        if not output_table.is_blank() and (
            first_arrival := collect_timestamp(candidates, F.min("appended_at"))
        ):
            existing = KeySet.of(candidates, ["trade_id"]).find_in(
                output_table.read(start=first_arrival - retention)
            )
            windows = existing.filter(_is_retained(retention)).select(
                "trade_id", _dedup_window(retention)
            )
            candidates = materialize(_drop_suppressed_records(candidates, windows))
        return {
            "trades_passed": output_table.insert_absent(
                deduplicate_records(candidates, retention)
            )
        }

    return run_feed(
        records,
        decode_records,
        TOPIC_ARRIVAL_ORDER,
        process_batch,
        store.checkpoint("dedup"),
        limits,
    )


def deduplicate_records(
    records: DataFrame, retention: timedelta, stretch: int = DEDUP_CHUNK_SIZE
) -> DataFrame:
    """Deduplicate records by trade id, assuming no prior state. Redeliveries of the same row are not collapsed.

    A trade that has expired on arrival opens no dedup window, so only unexpired trades with duplicate ids
    are scanned to find the windows. A join then checks every record against its id's windows. Each pass scans
    up to ``stretch`` records per id; records arriving after the last window found are deferred to the next pass.
    """
    deduplicated = records.limit(0)
    while True:
        chunk_windows = _first_dedup_windows(records, retention, stretch)
        windows, pending_id_count = materialize_and_measure(
            chunk_windows, count_if("goes_on")
        )
        joined = records.join(windows, "trade_id", "left")
        is_deferred = col("goes_on") & (col("appended_at") > array_max("holds.until"))
        should_emit = col("holds").isNull() | ~(
            is_deferred | exists("holds", _is_in_dedup_window)
        )
        deduplicated = deduplicated.unionByName(
            joined.filter(should_emit).select(records.columns)
        )
        if not pending_id_count:
            return deduplicated
        records = materialize(joined.filter(is_deferred).select(records.columns))


def _first_dedup_windows(
    records: DataFrame, retention: timedelta, stretch: int
) -> DataFrame:
    def append_if_disjoint(acc: Column, hold: Column) -> Column:
        is_disjoint = hold["since"]["appended_at"] > element_at(acc, -1)["until"]
        return when(is_disjoint, concat(acc, array(hold))).otherwise(acc)

    duplicate_ids = records.groupBy("trade_id").count().filter(col("count") > 1)
    candidate_windows = records.filter(_is_retained(retention)).select(
        "trade_id", _dedup_window(retention)
    )
    return (
        top_per_group(
            candidate_windows.join(duplicate_ids, "trade_id", "left_semi"),
            ["trade_id"],
            ["hold"],
            stretch,
            "n",
        )
        .groupBy("trade_id")
        .agg(sort_array(collect_list("hold")).alias("claims"))
        .select(
            "trade_id",
            aggregate("claims", F.slice("claims", 1, 1), append_if_disjoint).alias(
                "holds"
            ),
            (size("claims") == stretch).alias("goes_on"),
        )
    )


def _is_retained(retention: timedelta) -> Column:
    return shift("trade_time", retention) >= col("appended_at")


def _dedup_window(retention: timedelta) -> Column:
    """Build an emitted trade's dedup window, which runs from just after its arrival until it expires."""
    window_start = struct(*TOPIC_ARRIVAL_ORDER).alias("since")
    return struct(window_start, shift("trade_time", retention).alias("until")).alias(
        "hold"
    )


def _is_in_dedup_window(hold: Column) -> Column:
    return (struct(*TOPIC_ARRIVAL_ORDER) > hold["since"]) & (
        col("appended_at") <= hold["until"]
    )


def _drop_suppressed_records(records: DataFrame, windows: DataFrame) -> DataFrame:
    is_duplicate = (col("trade_id") == col("held_id")) & _is_in_dedup_window(
        col("hold")
    )
    return records.join(
        windows.withColumnRenamed("trade_id", "held_id"), is_duplicate, "left_anti"
    )
