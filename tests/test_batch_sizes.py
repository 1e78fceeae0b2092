"""Test that streaming an out-of-order backlog one file per micro-batch matches the single-batch result."""

import os
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import (
    time_at,
    candle,
    frame,
    frame_text,
    add_input_file,
    record,
    collect_sorted_rows,
    table,
    trade,
)
from tests.comparison import assert_same_table, run_sql, get_reference_sql
from tests.faults import stopped_at
from wickline.operators import arrival
from wickline.operators.messages import decode_records
from wickline.plans.catalog import QUERIES
from wickline.plans.snapshot import AS_OF, Snapshot
from wickline.schemas import TOPIC_ARRIVAL_ORDER
from wickline.session import setting
from wickline.sources.landed import stream_frame_lines, stream_landed
from wickline.streaming import closed_bars, ingest
from wickline.streaming.runner import RunLimits
from wickline.streaming.waiting import PendingMessageBuffer

STREAMING_QUERIES = """run_scheduled_refreshes stream_candles stream_hourly_rollup stream_closed_bars stream_delivery_check
    stream_dedup consume_trade_topic stream_ingest stream_bounded""".split()


def add_input_files_in_order(data_dir, table_name, batches):
    """Write one file per batch, with modification times one second apart, and return their directory."""
    path = [add_input_file(data_dir, table_name, rows) for rows in batches][0]
    for i, filename in enumerate(sorted(os.listdir(path))):
        os.utime(f"{path}/{filename}", (1e9 + i,) * 2)
    return path


@pytest.fixture(scope="module")
def backlog(tmp_path_factory):
    """Write one file per topic partition, plus shuffled frames and updates, around the snapshot's as-of time."""
    data_dir = tmp_path_factory.mktemp("backlog")
    rng = random.Random(19)
    shift = AS_OF - time_at(45, 20)
    times = [time_at(n // 3) + shift for n in range(180)]
    trades = [
        trade(
            rng.randrange(70),
            rng.choice("AB"),
            n,
            time=time_at(n // 3 - rng.choice([0, 1, 12])) + shift,
        )
        for n in range(180)
    ]
    records = [
        record(n, trades[n], times[n], 0 if n < 30 else rng.randrange(3))
        for n in range(180)
    ]
    frames = rng.sample(
        [frame(n, trades[n], times[max(n - rng.randrange(45), 0)]) for n in range(180)],
        180,
    )
    updates = [
        candle(time_at(rng.randrange(9) * 20), close=float(n), update_id=n)
        for n in rng.sample(range(60), 60)
    ]
    add_input_files_in_order(
        data_dir,
        "trade_topic",
        [[r for r in records if r["topic_partition"] == n] for n in range(3)],
    )
    add_input_files_in_order(data_dir, "trade_frames", [frames[n::3] for n in range(3)])
    add_input_files_in_order(
        data_dir, "candle_updates", [updates[n::3] for n in range(3)]
    )
    add_input_file(data_dir, "candles_1m", [candle(time_at(0)), candle(time_at(1))])
    add_input_file(data_dir, "trades", trades[:1])
    return data_dir


@pytest.fixture(scope="module")
def results(spark, backlog):
    def stream_one_file_per_batch(snapshot, name):
        return stream_landed(
            spark, name, f"{snapshot.folder}/{name}.parquet", files_per_batch=1
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Snapshot, "stream", stream_one_file_per_batch)
        return {
            name: pool.submit(QUERIES[name], spark, str(backlog))
            for name in STREAMING_QUERIES
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_one_file_per_batch_matches_reference_sql(results, backlog, name):
    # Later upserts never overwrite a live candle's open price, so it depends on the batch boundaries.
    ignored_columns = ["open_price"] if name == "stream_candles" else []
    expected = run_sql(get_reference_sql(name), backlog).drop_columns(ignored_columns)
    assert len(expected) > 2
    assert_same_table(results[name].result().drop(*ignored_columns).toArrow(), expected)


def test_buffered_records_survive_interrupted_and_bounded_runs(spark, store, backlog):
    store.trades.append(Snapshot(spark, str(backlog))["trades"])
    topic = stream_landed(
        spark, "trade_topic", f"{backlog}/trade_topic.parquet", files_per_batch=1
    )
    with stopped_at(
        PendingMessageBuffer,
        "mark_handled",
        lambda _, position, batch_id: batch_id == 1,
    ):
        ingest.consume_trades(topic, store)
    assert (
        ingest.consume_bounded(topic, store, RunLimits(max_messages=40))[
            "records_taken"
        ]
        == 40
    )
    ingest.consume_trades(topic, store)
    assert_same_table(
        store.trades.read().toArrow(),
        run_sql(get_reference_sql("consume_trade_topic"), backlog),
    )


def test_record_arriving_after_its_bar_is_emitted_goes_to_late_records(
    spark, store, tmp_path
):
    for records in (
        [record(0, trade(1), time_at(0)), record(1, None, time_at(30))],
        [record(0, trade(2), time_at(1), partition=1)],
    ):
        closed_bars.emit_closed_bars(
            stream_landed(
                spark, "trade_topic", add_input_file(tmp_path, "trade_topic", records)
            ),
            store,
        )
    assert collect_sorted_rows(
        store.table(closed_bars.CLOSED_BARS).read(), "trade_count"
    ) == [(1,)]
    assert collect_sorted_rows(
        store.table(closed_bars.LATE_RECORDS).read(), "trade_id"
    ) == [(2,)]


@pytest.mark.parametrize(
    "limits",
    [RunLimits(), RunLimits(follow=True, max_messages=200)],
    ids=["drained", "idle"],
)
def test_lines_stay_ordered_across_splits_and_are_flushed_at_end_of_input(
    spark, store, tmp_path, limits
):
    lines = ["", *(frame_text(trade(n % 50, price=n)) for n in range(200))]
    (tmp_path / "feed.jsonl").write_text("\n".join(lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        frames = stream_frame_lines(
            spark, str(tmp_path / "feed.jsonl"), files_per_batch=1
        )
        assert ingest.ingest_frames(frames, store, limits) == {
            "trades_added": 50,
            "frames_rejected": 1,
        }
    assert collect_sorted_rows(store.trades.read(), "trade_id", "price") == [
        (n, n) for n in range(50)
    ]


def test_arrival_order_predicates_are_pushed_down(spark, backlog):
    order = arrival.ArrivalOrder(TOPIC_ARRIVAL_ORDER)
    records = Snapshot(spark, str(backlog))["trade_topic"]
    assert "GreaterThanOrEqual(appended_at" in str(
        order.after(records, [1, 2, 3])._jdf.queryExecution()
    )
    assert "LessThanOrEqual(appended_at" in str(
        order.through(records, [1, 2, 3])._jdf.queryExecution()
    )


@pytest.mark.parametrize("head_rows", [0, 1000])
def test_take_messages_is_independent_of_head_row_limit(spark, monkeypatch, head_rows):
    monkeypatch.setattr(arrival, "_MAX_HEAD_ROWS", head_rows)
    records = table(
        spark,
        "trade_topic",
        [record(n, trade(n) if n % 5 else None) for n in (9, 3, 3, 5, 1, 7, 8)],
    )
    assert collect_sorted_rows(
        arrival.take_messages(records, decode_records, TOPIC_ARRIVAL_ORDER, 3),
        "trade_id",
    ) == [(1,), (3,), (7,)]
