"""Helpers for parsing a JSON column exactly once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from wickline.functions.json_values import get_array_item


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Add ``document`` (the parsed text, null unless it is exactly one JSON value) and ``is_object``.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel. The sentinel parses as the second element
    only if there is no trailing content.
    """
    sentinel = xxhash64("_text")
    wrapped_text = concat(
        lit("["), "_text", lit(","), sentinel.cast("string"), lit("]")
    )
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    starts_with_brace = expr(r"startswith(trim(LEADING ' \t\r\n' FROM _text), '{')")
    return (
        df.withColumn("_text", text)
        .withColumn("_sealed", try_parse_json(wrapped_text))
        .withColumn("document", when(is_single_value, get_array_item("_sealed", 0)))
        .withColumn("is_object", col("document").isNotNull() & starts_with_brace)
        .drop("_text", "_sealed")
    )


def with_pushdown_barrier(struct_col: Column) -> Column:
    """Expand a struct into columns while blocking predicate pushdown on them.

    A pushed-down filter duplicates the parsing expression for every field reference. Spark can't
    push a filter on a generator's output below it, so a one-row generator acts as a barrier.
    """
    return inline(array(struct_col))
