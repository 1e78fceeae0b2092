"""Strict extractors for parsed JSON columns (Spark's VARIANT type), referenced by name.

Each returns null on a type mismatch instead of coercing the value: ``"7"`` and ``7.0`` are not
integers, and ``1`` is not a boolean.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_millis

_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_LAST_MS_OF_YEAR_9999 = 253_402_300_799_999


def get_field(document: str, key: str) -> Column:
    """Extract a field by case-sensitive key; null if it is missing or the document is not an object."""
    return expr(f"try_variant_get({document}, '$.{key}')")


def get_array_item(document: str, index: int) -> Column:
    """Extract an element by zero-based index; null if it is missing or the document is not an array."""
    return expr(f"try_variant_get({document}, '$[{index}]')")


def is_absent(value: str) -> Column:
    """Return whether a value is missing or JSON null."""
    return expr(f"{value} IS NULL OR is_variant_null({value})")


def json_integer(value: str) -> Column:
    """Extract a JSON integer that fits in 64 bits."""
    return _cast_if_type(value, "BIGINT")


def json_boolean(value: str) -> Column:
    """Extract a JSON boolean."""
    return _cast_if_type(value, "BOOLEAN")


def json_text(value: str, max_length: int) -> Column:
    """Extract a JSON string of at most ``max_length`` characters."""
    return _cast_if_type(
        value, "STRING", f"length(try_cast({value} AS STRING)) <= {max_length}"
    )


def json_instant(value: str) -> Column:
    """Extract a timestamp from a JSON integer of epoch milliseconds within the years 1970 to 9999."""
    in_range = f"try_cast({value} AS BIGINT) BETWEEN 0 AND {_LAST_MS_OF_YEAR_9999}"
    return timestamp_millis(_cast_if_type(value, "BIGINT", in_range))


def json_number(value: str) -> Column:
    """Extract a finite double from a JSON number or a string containing one."""
    text = f"try_cast({value} AS STRING)"
    number = f"try_cast({text} AS DOUBLE)"
    is_finite = f"{number} > double('-inf') AND {number} < double('inf')"
    return expr(f"if({is_finite} AND {text} RLIKE r'{_JSON_NUMBER}', {number}, NULL)")


def _cast_if_type(value: str, data_type: str, condition: str = "true") -> Column:
    is_valid = f"schema_of_variant({value}) = '{data_type}' AND {condition}"
    return expr(f"if({is_valid}, try_cast({value} AS {data_type}), NULL)")
