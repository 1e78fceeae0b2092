"""Compare message decoding with Python's JSON parser. The malformed messages are synthetic."""

import json
import math
import random
import re

import pytest

from tests.builders import (
    START,
    frame,
    frame_text,
    record,
    collect_sorted_rows,
    table,
    trade,
)
from wickline.functions.clock import EPOCH, MILLISECOND, epoch_ms
from wickline.operators.messages import (
    FRAME_FORMAT,
    RECORD_FORMAT,
    decode_frames,
    decode_records,
    encode_records,
    inspect_records,
    filter_rejected,
)
from wickline.schemas import TRADES

VALID_TRADE = trade(71, "月AAA", 45430.36, 0.0058)
EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        '"true"',
        "[]",
        "[1]",
        "{}",
        '""',
        '"7"',
        "7",
        "0",
        "-7",
        "7.0",
        "7e2",
        "-0.5",
    ),
    *(
        '"1e-3"',
        '"-0.5"',
        '"NaN"',
        '"Infinity"',
        '"12,5"',
        '" 1"',
        '"1\\n"',
        '"+1"',
        '"1d"',
        '"0x1"',
    ),
    *(
        '"1e999"',
        "1e999",
        "NaN",
        "007",
        "'7'",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        "253402300799999",
        "253402300800000",
        "1704708005000000",
        '"a,b"',
        '"a\\"b"',
        '"\\u6708"',
    ),
    *(
        json.dumps(char * count, ensure_ascii=False)
        for char in "x😀"
        for count in (20, 21)
    ),
]


def reference_decode(text, message_format):
    """Return the six field values of a valid trade, or (reason, bad_field) for an invalid message."""

    def reject_constant(name):
        raise ValueError(name)

    def parse_finite_float(value):
        if isinstance(value, str) and re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
        ):
            value = float(value)
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )

    try:
        message = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        message = None
    if not isinstance(message, dict):
        return "not_json", None
    payload = message.get(message_format.envelope, message)
    keys = list(message_format.keys.values())
    raw_values = [
        payload.get(key) if isinstance(payload, dict) else None for key in keys
    ]
    if None in raw_values:
        return "missing_field", keys[raw_values.index(None)]
    trade_id, symbol, price, quantity, time_ms, is_buyer_maker = raw_values
    parsed_values = [
        trade_id if type(trade_id) is int and -(2**63) <= trade_id < 2**63 else None,
        symbol if type(symbol) is str and len(symbol) <= 20 else None,
        parse_finite_float(price),
        parse_finite_float(quantity),
        (
            EPOCH + time_ms * MILLISECOND
            if type(time_ms) is int and 0 <= time_ms < 253402300800000
            else None
        ),
        is_buyer_maker if type(is_buyer_maker) is bool else None,
    ]
    return (
        ("bad_value", keys[parsed_values.index(None)])
        if None in parsed_values
        else tuple(parsed_values)
    )


def generate_message_variants(text, message_format):
    """Yield a valid message and variants with malformed framing, replaced fields and random mutations."""
    yield from (
        text,
        None,
        "",
        "ping",
        "null",
        "[]",
        "{}",
        f" \n{text}\t",
        f"[{text}]",
        text[:-1],
    )
    yield from (text + suffix for suffix in ("x", "}", "]", ",1", ",1]", text, "\n"))
    yield from (
        text[:-1] + extra + "}"
        for extra in (',"data":null', ',"data":5', ',"x":1,"x":2')
    )
    for key in message_format.keys.values():
        field_match = re.search(f'"{key}": ?([^,}}]+)', text)
        yield text.replace(f'"{key}"', '"other"')
        yield text[: field_match.end()] + f',"{key}":null' + text[field_match.end() :]
        yield from (
            text[: field_match.start(1)] + value + text[field_match.end(1) :]
            for value in EDGE_CASE_VALUES
        )
    rng = random.Random(1)
    for _ in range(1500):
        index = rng.randrange(len(text))
        yield text[:index] + rng.choice(["", *'"\\{}[],:.-+09e \t']) + text[
            index + rng.randrange(2) :
        ]


def collect_decode_results(decoded_df, order_col):
    rows = collect_sorted_rows(
        decoded_df, order_col, "reason", "bad_field", *TRADES.names
    )
    return [row[1:3] if row[1] else row[3:] for row in rows]


@pytest.mark.parametrize("enveloped", [True, False])
def test_decode_frames_matches_reference_parser(spark, enveloped):
    valid_text = frame_text(VALID_TRADE)
    texts = list(
        generate_message_variants(
            valid_text if enveloped else valid_text[valid_text.index('{"e"') : -1],
            FRAME_FORMAT,
        )
    )
    decoded_df = decode_frames(
        table(spark, "trade_frames", [frame(n, text) for n, text in enumerate(texts)])
    )
    for text, actual in zip(
        texts, collect_decode_results(decoded_df, "frame_id"), strict=True
    ):
        assert actual == reference_decode(text, FRAME_FORMAT), text


def test_decode_records_matches_reference_parser(spark):
    valid_text = json.dumps(
        VALID_TRADE | {"trade_time": epoch_ms(START)}, ensure_ascii=False
    )
    texts = list(generate_message_variants(valid_text, RECORD_FORMAT))
    records = [
        record(n, text if text is None else text.encode())
        for n, text in enumerate(texts)
    ]
    decoded_df = decode_records(table(spark, "trade_topic", records))
    for text, actual in zip(
        texts, collect_decode_results(decoded_df, "topic_offset"), strict=True
    ):
        assert actual == reference_decode(text, RECORD_FORMAT), text


def test_invalid_utf8_record_is_rejected_with_raw_bytes(spark):
    value = record(0, trade(1))["record_value"].replace(b"AAA", b"A\xffA")
    decoded_df = decode_records(
        table(spark, "trade_topic", [record(0, value), record(1, trade(1))])
    )
    assert collect_sorted_rows(
        filter_rejected(decoded_df), "topic_offset", "reason", "record_value"
    ) == [(0, "not_json", value)]


def test_encode_records_preserves_values_and_writes_explicit_nulls(spark):
    trades = [
        trade(1, ' "月"\n ', 0.1 + 0.2, 5e-324, EPOCH - MILLISECOND / 2, True),
        trade(2**63 - 1, None, None, None, None, None),
    ]
    assert collect_sorted_rows(
        inspect_records(encode_records(table(spark, "trades", trades)))
    ) == [
        (None, 2**63 - 1, None, None, None, None, None, 6),
        (' "月"\n ', 1, ' "月"\n ', 0.1 + 0.2, 5e-324, -1, True, 6),
    ]
