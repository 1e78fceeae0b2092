"""Helpers for applying vectorized functions to a text column in chunks of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.arrays import slice_by_size
from wickline.session import ship_code

Columns = Mapping[str, Any]

# Texts are processed in chunks of this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20
_SUMS_PER_TASK = 16


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of the text column, without a shuffle."""
    ship_code()
    pa_schema = arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def compute_columns(texts: pa.Array) -> pa.Array:
        tables = [
            to_arrow_table(func(chunk), pa_schema) for chunk in chunk_texts(texts)
        ]
        return (
            pa.concat_tables([pa_schema.empty_table(), *tables])
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    temp_col = unique_column_name(df, "measures")
    df = df.withColumn(
        temp_col, compute_columns.asNondeterministic()(sanitize_utf8(column))
    )
    return df.withColumns({name: col(temp_col)[name] for name in pa_schema.names}).drop(
        temp_col
    )


def summarize_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition and return its output as a DataFrame."""
    ship_code()
    pa_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from to_arrow_table(columns, pa_schema).to_batches()

    return df.mapInArrow(map_partition, schema)


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-``size`` vectors ``func`` returns per batch, first per partition, then by tree aggregation."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(map(func, batches), np.zeros(size))
        if total.any():
            yield {"total": [total.tobytes()]}

    totals = summarize_partitions(df, sum_partition, "total binary").rdd.map(
        lambda row: np.frombuffer(row.total)
    )
    depth = max(2, math.ceil(math.log(totals.getNumPartitions() + 1, _SUMS_PER_TASK)))
    return np.zeros(size) + totals.treeAggregate(0.0, np.add, np.add, depth)


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``chunk_bytes`` bytes, without splitting individual texts."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[chunk_slice] for chunk_slice in slice_by_size(sizes, chunk_bytes))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences in a text column with U+FFFD."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pydict(dict(columns), schema=schema)
