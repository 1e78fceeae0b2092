"""Trade serialization: decode raw feed frames, and encode and decode topic records.

Decoding never drops rows. Each message is returned with the six trade columns and a ``reason``,
which is null for a well-formed trade and otherwise the first of these that applies:

* ``not_json``: the text is not one complete JSON object in UTF-8;
* ``missing_field``: a field is absent or null;
* ``bad_value``: a field has the wrong type or format.

``bad_field`` names the first such field. Zero and negative amounts are well formed.

Nearly all messages share one layout, which a regex fast path parses about three times as fast as
a strict JSON parse. Any other message, well formed or not, falls back to full JSON parsing.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    json_object_keys,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    try_validate_utf8,
    unix_millis,
    when,
)

from wickline.functions.json_values import (
    is_absent,
    json_boolean,
    json_instant,
    json_integer,
    json_number,
    json_text,
    get_field,
)
from wickline.operators.parsing import with_pushdown_barrier, with_parsed_json
from wickline.schemas import LONG, MAX_SYMBOL_LENGTH, TRADES, schema


@dataclass(frozen=True)
class MessageFormat:
    """The JSON layout of a trade message.

    ``keys`` maps each trade column to its JSON key. ``envelope`` names the field that wraps the
    trade, when present. ``usual`` is the fast-path regex, which matches only well-formed messages
    and is built from the capture groups in ``_FAST_PATH_PATTERNS``.
    """

    keys: Mapping[str, str]
    usual: str
    envelope: str | None = None


# Matching values need no further validation: they have no escapes and too few digits to overflow.
_INTEGER_PATTERN = "(?:0|[1-9][0-9]{0,17}+)"
_FAST_PATH_PATTERNS = {
    "trade_id": f"(?<id>{_INTEGER_PATTERN})",
    "symbol": rf'"(?<symbol>[^",\\\x00-\x1f]{{0,{MAX_SYMBOL_LENGTH}}}+)"',
    "price": rf"(?<price>{_INTEGER_PATTERN}(?:\.[0-9]++)?)",
    "quantity": rf"(?<quantity>{_INTEGER_PATTERN}(?:\.[0-9]++)?)",
    "trade_time": "(?<time>[1-9][0-9]{0,13}+)",
    "is_buyer_maker": "(?<maker>true|false)",
}
_FAST_PATH_GROUPS = "${id},${symbol},${price},${quantity},${time},${maker}"

# The exchange's feed format: the JSON key for each trade column, and the standard frame layout.
FRAME_FORMAT = MessageFormat(
    keys={
        "trade_id": "t",
        "symbol": "s",
        "price": "p",
        "quantity": "q",
        "trade_time": "T",
        "is_buyer_maker": "m",
    },
    usual=(
        r'\{{"stream":"[^"\\\x00-\x1f]*+","data":\{{"e":"trade","E":{whole},"s":{symbol},'
        r'"t":{trade_id},"p":"{price}","q":"{quantity}","T":{trade_time},"m":{is_buyer_maker},'
        r'"M":true\}}\}}'
    ).format(whole=_INTEGER_PATTERN, **_FAST_PATH_PATTERNS),
    envelope="data",
)
RECORD_FORMAT = MessageFormat(
    keys={name: name for name in TRADES.names},
    usual=r"\{"
    + ", ?".join(
        f'"{name}": ?{pattern}' for name, pattern in _FAST_PATH_PATTERNS.items()
    )
    + r"\}",
)

_FIELD_PARSERS = {
    "trade_id": json_integer,
    "symbol": partial(json_text, max_length=MAX_SYMBOL_LENGTH),
    "price": json_number,
    "quantity": json_number,
    "trade_time": json_instant,
    "is_buyer_maker": json_boolean,
}
_PAYLOAD_SCHEMA = schema(
    **{field.name: field.dataType for field in TRADES} | {"trade_time": LONG}
)


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode raw feed frames. Only rejected frames keep their ``frame_text``."""
    decoded = decode_messages(frames, col("frame_text"), FRAME_FORMAT)
    return decoded.withColumn("frame_text", _if_rejected("frame_text"))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode topic records. Only rejected records keep their key and value bytes."""
    text = try_validate_utf8(col("record_value").cast("string"))
    decoded = decode_messages(records, text, RECORD_FORMAT)
    return decoded.withColumns(
        {name: _if_rejected(name) for name in ("record_key", "record_value")}
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded trades, with their arrival columns."""
    unused_cols = ("reason", "bad_field", "frame_text", "record_key", "record_value")
    return decoded.filter(col("reason").isNull()).drop(*unused_cols)


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with their raw payload and rejection reason."""
    return decoded.filter(col("reason").isNotNull()).drop(*TRADES.names)


def decode_messages(
    messages: DataFrame, text: Column, message_format: MessageFormat
) -> DataFrame:
    """Add the trade columns parsed from ``text``, plus ``reason`` and ``bad_field``."""
    captured_groups = regexp_replace(
        text, rf"\A(?:{message_format.usual}\z|(?s:.*))", _FAST_PATH_GROUPS
    )
    matched = messages.withColumn("_plain", split(captured_groups, ","))
    is_fast_path = expr("coalesce(_plain[0] != '', false)")
    parsed = with_parsed_json(matched, when(~is_fast_path, text))
    if message_format.envelope:
        parsed = unwrap_envelope(parsed, message_format.envelope)
    fast_path_trade = expr(
        """struct(bigint(_plain[0]) AS trade_id, _plain[1] AS symbol, double(_plain[2]) AS price,
                  double(_plain[3]) AS quantity, timestamp_millis(bigint(_plain[4])) AS trade_time,
                  _plain[5] = 'true' AS is_buyer_maker, NULL AS reason, NULL AS bad_field)"""
    )
    validated, fallback_trade = _read_trade(parsed, message_format.keys)
    trade = when(is_fast_path, fast_path_trade).otherwise(fallback_trade)
    return validated.select(*messages.columns, with_pushdown_barrier(trade))


def unwrap_envelope(parsed: DataFrame, envelope: str) -> DataFrame:
    """Replace ``document`` with its ``envelope`` field if present, even if that is a JSON null."""
    return parsed.withColumn(
        "document", coalesce(get_field("document", envelope), "document")
    )


def encode_records(trades: DataFrame) -> DataFrame:
    """Add ``record_key`` (the symbol) and ``record_value`` (the six fields as JSON) as UTF-8 bytes.

    The trade time is serialized as epoch milliseconds, and nulls are written rather than omitted.
    """
    payload = struct(*TRADES.names).withField("trade_time", unix_millis("trade_time"))
    return trades.withColumns(
        {
            "record_key": col("symbol").cast("binary"),
            "record_value": to_json(payload, {"ignoreNullFields": "false"}).cast(
                "binary"
            ),
        }
    )


def inspect_records(records: DataFrame) -> DataFrame:
    """Return each record's key, payload fields as sent and JSON member count, without validation."""
    text = col("record_value").cast("string")
    return records.select(
        col("record_key").cast("string"),
        from_json(text, _PAYLOAD_SCHEMA).alias("payload"),
        size(json_object_keys(text)).alias("member_count"),
    ).select("record_key", "payload.*", "member_count")


def _if_rejected(col_name: str) -> Column:
    return when(col("reason").isNotNull(), col(col_name))


def _read_trade(
    parsed: DataFrame, json_keys: Mapping[str, str]
) -> tuple[DataFrame, Column]:
    """Parse trade columns from ``document``.

    Return the extended DataFrame and a struct of the trade columns, ``reason`` and ``bad_field``.
    """
    extracted = parsed.withColumns(
        {f"_{name}": get_field("document", key) for name, key in json_keys.items()}
    )
    extracted = extracted.withColumns(
        {name: _FIELD_PARSERS[name](f"_{name}") for name in json_keys}
    )
    error_cols = {
        "_absent": coalesce(
            *(when(is_absent(f"_{name}"), key) for name, key in json_keys.items())
        ),
        "_unread": coalesce(
            *(when(isnull(name), key) for name, key in json_keys.items())
        ),
    }
    reason = expr(
        """CASE WHEN NOT is_object THEN 'not_json' WHEN _absent IS NOT NULL THEN 'missing_field'
                WHEN _unread IS NOT NULL THEN 'bad_value' END AS reason"""
    )
    bad_field = expr("if(is_object, coalesce(_absent, _unread), NULL) AS bad_field")
    return extracted.withColumns(error_cols), struct(*json_keys, reason, bad_field)
