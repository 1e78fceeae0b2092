"""Corpus preparation pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the snapshot directory containing ``documents.parquet``
and ``labels.parquet``. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from wickline.llm import mixing, near_duplicates, substrings, toxicity
from wickline.llm.queries import (
    build_production_mix_plan,
    read_table,
    train_toxicity_model,
    pack_training_documents,
)
from wickline.scratch import materialize_and_clean_up


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the snapshot's labels. Null and empty texts are kept."""
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        toxicity.score_toxicity(_wrap_rows(docs), model)
        .filter(~col("is_toxic"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group. Texts with no words are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars`` and drop documents that lose all words."""
    row_without_text = struct("*").withField("text", lit(""))
    deduped_df = substrings.remove_repeats(
        docs.select("doc_id", "text", row_without_text.alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(col("n_removed") > 0, length("text")).otherwise(row["n_chars"]),
        )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice produces two identical rows."""
    return mixing.apply_mix(
        docs, build_production_mix_plan(mixing.document_sizes(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces into sequences; ``row_id`` distinguishes copies of a document."""
    return pack_training_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, lambda: stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct so they cannot collide with operator-added columns."""
    return docs.select("text", struct("*").alias("row"))
