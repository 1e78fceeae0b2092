"""Hash-partition documents into shards that each fit in a task's memory.

Each shard emits one record per distinct key, regardless of how often the key occurs. Even a word or passage
found in a third of all documents reaches its reducer only once per shard, which avoids join skew.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from wickline.llm.arrays import from_binary, mark_run_starts, to_binary
from wickline.llm.tasks import Columns, arrow_schema, to_arrow_table
from wickline.scratch import materialize
from wickline.session import ship_code

SHARD_BYTES = 8 << 20
# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
_ROW_BYTES = 64
_PACKED_RECORDS_SCHEMA = "shard int, bucket int, records binary"


@dataclass(frozen=True)
class Shards:
    """A DataFrame (``rows``) with a ``shard`` column from 0 to ``count - 1`` and one shard per partition."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES, seed: int = 0
    ) -> "Shards":
        """Hash-partition ``docs`` by ``doc_id`` into shards of about ``shard_bytes`` of text.

        Rows with the same id, including null, are co-located unless they exceed the shard size.
        """
        row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
        hashed = docs.withColumn("shard", xxhash64(lit(seed), "doc_id"))
        key_sizes = hashed.groupBy("shard").agg(
            F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("largest")
        )
        is_skewed = col("bytes") - col("largest") > shard_bytes
        total_bytes, has_skew = key_sizes.agg(
            F.sum("bytes"), bool_or(is_skewed)
        ).first()
        if has_skew:
            hashed = _salt_skewed_keys(hashed, materialize(key_sizes.filter(is_skewed)))
        shard_count = math.ceil((total_bytes or 1) / shard_bytes)
        sharded = hashed.withColumn(
            "shard", pmod("shard", lit(shard_count)).cast("int")
        )
        return cls(sharded.repartitionById(shard_count, "shard"), shard_count)

    def apply(
        self,
        func: Callable[..., Columns],
        schema: str | StructType,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each shard's Arrow table, also passing the shard's ``responses`` rows if provided."""
        ship_code()
        pa_schema = arrow_schema(schema)
        grouped = self.rows.groupBy("shard")
        if responses is None:
            return grouped.applyInArrow(
                lambda docs: to_arrow_table(func(docs), pa_schema), schema
            )
        cogrouped = grouped.cogroup(
            responses.repartitionById(self.count, "shard").groupBy("shard")
        )
        return cogrouped.applyInArrow(
            lambda docs, response: to_arrow_table(func(docs, response), pa_schema),
            schema,
        )

    def exchange(
        self,
        map_func: Callable[..., tuple[np.ndarray, np.ndarray]],
        reduce_func: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
        dtype: np.typing.DTypeLike,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle records from all shards by key, reduce them and route responses back to the source shards.

        ``map_func`` is called like ``func`` in ``apply`` and returns ascending 64-bit keys with one ``dtype``
        record per key. ``reduce_func`` receives all records in a key range and returns a mask selecting the
        records to respond to, plus one response per selected record. Records are packed into the binary
        ``records`` column, which makes the shuffle much smaller than one row per record would.
        """
        shard_count = self.count
        pa_schema = arrow_schema(_PACKED_RECORDS_SCHEMA)

        def map_shard(docs: pa.Table, *shard_responses: pa.Table) -> Columns:
            keys, records = map_func(docs, *shard_responses)
            buckets, packed = _pack_records(((keys >> 32) * shard_count) >> 32, records)
            return {
                "shard": pa.repeat(docs["shard"][0], len(packed)),
                "bucket": buckets,
                "records": packed,
            }

        def reduce_bucket(requests: pa.Table) -> pa.Table:
            records, offsets = from_binary(requests["records"], dtype)
            mask, results = reduce_func(records)
            shards, packed = _pack_records(
                np.repeat(requests["shard"].to_numpy(), np.diff(offsets))[mask], results
            )
            bucket = pa.repeat(requests["bucket"][0], len(packed))
            return to_arrow_table(
                {"shard": shards, "bucket": bucket, "records": packed}, pa_schema
            )

        requests = self.apply(
            map_shard, _PACKED_RECORDS_SCHEMA, responses
        ).repartitionById(shard_count, "bucket")
        return requests.groupBy("bucket").applyInArrow(
            reduce_bucket, _PACKED_RECORDS_SCHEMA
        )


def _salt_skewed_keys(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Replace ``skewed_keys`` with per-row hashes, materialized so that task retries see the same values."""
    salt = xxhash64(monotonically_increasing_id())
    salted = materialize(
        df.join(skewed_keys, "shard", "left_semi").withColumn("shard", salt)
    )
    return df.join(skewed_keys, "shard", "left_anti").unionByName(salted)


def _pack_records(
    partition_ids: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack consecutive records with the same target partition into one binary value."""
    starts = np.flatnonzero(mark_run_starts(partition_ids))
    return partition_ids[starts], to_binary(records, np.append(starts, len(records)))
