"""Training data selection: fold assignment, label joins and stratified sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    floor,
    isnotnull,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from wickline.llm.tasks import sanitize_utf8
from wickline.operators.keyed import MAX_BROADCAST_KEYS
from wickline.scratch import materialize, materialize_and_measure

# Hash buckets per doubling of the sampling rate. Log-scale buckets work for any corpus size.
_BUCKETS_PER_OCTAVE = 32


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label_col`` for documents with exactly one distinct non-null label."""
    label_ranges = labels.groupBy("doc_id").agg(
        F.min(label_col).alias("low"), F.max(label_col).alias("high")
    )
    consistent_labels, row_count = materialize_and_measure(
        label_ranges.filter("low = high").select("doc_id", col("low").alias(label_col)),
        count("*"),
    )
    return docs.select("doc_id", "text").join(
        (
            broadcast(consistent_labels)
            if row_count <= MAX_BROADCAST_KEYS
            else consistent_labels
        ),
        "doc_id",
    )


def stratified_sample(docs: DataFrame, label_col: str, max_bytes: int) -> DataFrame:
    """Sample whole texts totaling at most ``max_bytes`` into a materialized table of ``label`` and ``text``.

    Each non-null label gets an equal byte budget, filled in text hash order, so the sample is independent of ids,
    row order and partitioning. Texts are deduplicated within each label. Empty texts and texts larger than the
    per-label budget are excluded.
    """
    texts = docs.select(col(label_col).alias("label"), sanitize_utf8()).filter(
        isnotnull("label")
    )
    bytes_per_label = max_bytes // max(1, texts.select("label").distinct().count())
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    bucketed_df = (
        texts.withColumns({"draw": text_hash, "bytes": octet_length("text")})
        .filter(col("bytes").between(1, bytes_per_label))
        .withColumn("bucket", floor(log2(col("draw") + 1.0) * _BUCKETS_PER_OCTAVE))
    )
    bucket_cutoffs = (
        bucketed_df.drop("text")
        .distinct()
        .groupBy("label", "bucket")
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn(
            "through",
            F.sum("bytes").over(Window.partitionBy("label").orderBy("bucket")),
        )
        .filter(col("through") <= bytes_per_label)
        .groupBy("label")
        .agg(F.max("bucket").alias("last_bucket"))
    )
    sample = bucketed_df.join(materialize(bucket_cutoffs), "label").filter(
        "bucket <= last_bucket"
    )
    return materialize(
        sample.select("label", "text")
        .distinct()
        .repartition(max(1, max_bytes >> 21), "text")
    )
