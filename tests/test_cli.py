"""End-to-end CLI tests covering a day of pipeline operation."""

import json

import pytest

from tests.builders import (
    TRADES_IN_ARRIVAL_ORDER,
    HISTORY_PAGES,
    time_at,
    candle,
    frame,
    add_input_file,
    collect_sorted_rows,
)
from wickline import cli
from wickline.sources.store import MarketStore


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command against the test store and parses the counts it prints."""

    def run_command(*args):
        cli.main([*map(str, args), "--store", str(tmp_path / "store")])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_daily_workflow_end_to_end(spark, run, tmp_path):
    frames = add_input_file(
        tmp_path,
        "trade_frames",
        [frame(n, row) for n, row in enumerate(TRADES_IN_ARRIVAL_ORDER)],
    )
    updates = add_input_file(
        tmp_path,
        "candle_updates",
        [candle(time_at(0), is_high_volume=True, update_id=1)],
    )
    topic = tmp_path / "topic"
    next_day = time_at(30, days=1).isoformat()

    assert (
        run("produce", "--frames", frames, "--topic", topic)["frames_published"] == 13
    )
    assert run("consume", "--topic", topic, "--ids-per-symbol")["trades_added"] == 12
    assert run("upsert", "--updates", updates)["candles_upserted"] == 1
    assert run("reflag") == {"flags_changed": 1}
    assert run("replay", "--topic", tmp_path / "copy", "--symbols", "CCC") == {
        "trades_replayed": 3
    }
    assert run("expire", "--as-of", next_day, "--days", 1) == {"trades_expired": 11}
    assert run("archive", "--as-of", next_day, "--days", 1) == {
        "hours_archived": 1,
        "candles_expired": 1,
    }
    assert collect_sorted_rows(
        MarketStore(spark, str(tmp_path / "store")).trades.read(), "trade_id"
    ) == [(8,)]


@pytest.mark.parametrize("command", ["ingest", "cycle", "live"])
def test_watchlist_filters_stored_trades(spark, run, tmp_path, command):
    frames = add_input_file(
        tmp_path,
        "trade_frames",
        [frame(n, row) for n, row in enumerate(TRADES_IN_ARRIVAL_ORDER)],
    )
    watchlist = add_input_file(
        tmp_path,
        "watchlist",
        [{"symbol": "bbb", "feed": "live"}, {"symbol": "AAA", "feed": "history"}],
    )
    extra_args = (
        ["--pages", add_input_file(tmp_path, "kline_pages", [])]
        if command == "cycle"
        else []
    )
    run(
        command,
        "--frames",
        frames,
        "--watchlist",
        watchlist,
        "--as-of",
        time_at(200).isoformat(),
        *extra_args
    )
    assert collect_sorted_rows(
        MarketStore(spark, str(tmp_path / "store")).trades.read(), "trade_id", "symbol"
    ) == [(7, "BBB")]


def test_query_output_is_written_before_scratch_table_cleanup(spark, tmp_path):
    add_input_file(tmp_path, "kline_pages", HISTORY_PAGES)
    output = str(tmp_path / "report")
    cli.main(
        [
            "query",
            "--name",
            "backfill_resume_report",
            "--data",
            str(tmp_path),
            "--output",
            output,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output), "symbol", "stop_reason") == [
        ("AAA", "api_error")
    ]


def test_export_reports_missing_jdbc_url(run):
    with pytest.raises(SystemExit, match="jdbc.url"):
        run("export")
